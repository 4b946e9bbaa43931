"""Table operators: projections, filters, counts, deduplication, snapshots,
merges, graph components, sketches and sampling."""
