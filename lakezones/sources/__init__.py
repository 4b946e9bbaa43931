"""Readers and writers of the lake zones: CSV, Parquet, JDBC and zone listings."""
from lakezones.sources.paths import paths_overlap
from lakezones.sources.sinks import write_csv, write_parquet

__all__ = [
    "paths_overlap",
    "write_csv",
    "write_parquet",
]
