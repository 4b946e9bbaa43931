"""Connected components and influence in undirected graphs.

Components are found by alternating star operations.  Every round hangs the
neighbours of a node under the smallest node among them, first the larger
neighbours, then the smaller ones.  The edge set never grows, and after a few
rounds each component is a star around its smallest node.  A
hub costs no task more than its share: rounds are joins, whose hot keys
adaptive execution splits, and minimum aggregations, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.session import ensure_checkpoint_dir, stored

ROUNDS = 5


def _under_smallest(edges: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
    """Hang the ``v`` of every ``u`` that pass ``keep`` under u's smallest node."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(lowest, "u").where(keep).select(F.col("v").alias("u"), F.col("low").alias("v")), lowest


def _numbered(edges: DataFrame, src: str, dst: str) -> tuple[DataFrame, DataFrame]:
    """Edges between numbers in the place of nodes, and the (node, number) of every node.

    Numbers are in the order of the nodes.  Each round moves all edges, and
    numbers are much shorter than most ids.
    """
    edges = stored(edges, "edges")
    ends = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    nodes = stored(ends.orderBy("node").select("node", F.monotonically_increasing_id().alias("number")), "nodes")
    for end in (src, dst):
        edges = edges.join(nodes.select(F.col("node").alias(end), F.col("number").alias(f"_{end}")), end).drop(end)
        edges = edges.withColumnRenamed(f"_{end}", end)
    return edges, nodes


def connected_components(spark: SparkSession, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): the smallest node connected to each node of an edge.

    An edge from a node to itself only adds the node; edges with a null end
    are left out.  The edges of each round are checkpointed to the shared
    folder, so a lost executor costs one round, not the job.
    """
    ensure_checkpoint_dir(spark)
    pairs = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).where("s IS NOT NULL AND d IS NOT NULL")
    pairs, nodes = _numbered(pairs, "s", "d")
    # Self-loops ride along as their own component until the end.
    stars = pairs.select(F.greatest("s", "d").alias("u"), F.least("s", "d").alias("v")).distinct().checkpoint()
    alone = stars.where("u = v")
    stars = stars.where("u <> v")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large, _ = _under_smallest(both, F.col("v") > F.col("u"))
        small, lowest = _under_smallest(large.distinct(), F.col("v") != F.col("low"))
        stars = small.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    roots = stars.select(F.col("v").alias("u"), "v")
    found = stars.unionByName(roots).unionByName(alone).groupBy("u").agg(F.min("v").alias("v"))
    smallest = nodes.join(found.select(F.col("v").alias("number")).distinct(), "number", "left_semi")
    return (
        found.join(nodes.withColumnRenamed("number", "u"), "u")
        .join(smallest.select(F.col("number").alias("v"), F.col("node").alias("component")), "v")
        .select("node", "component")
    )


def weighted_rank(
    edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """(node, rank): the influence of every node of an undirected graph; ranks add up to 1.

    A node passes ``damping`` of its rank on to its neighbours, by the weight of
    the edges, and the rest is shared out evenly.  What is iterated is the rank
    per unit of weight, which a plain round replaces by an average over
    neighbours.  Rounds overshoot that average by the Chebyshev factors, which
    takes about a third of the plain rounds.  If a plain round would change no
    value by more than x, none is off by more than x / (1 - ``damping``); the
    rounds end when that is below the share ``tolerance`` of every rank.

    A job runs ROUNDS of them and stores one row per node.  Edges are given once,
    with positive weights and two different ends.
    """
    pairs, nodes = _numbered(edges.select(F.col(src).alias("node"), F.col(dst).alias("of"), F.col(weight).alias("weight")), "node", "of")
    pairs = stored(pairs.select("node", "of", "weight"), "pairs")
    both = pairs.unionByName(pairs.select(F.col("of").alias("node"), F.col("node").alias("of"), "weight"))
    totals = stored(both.groupBy("node").agg(F.sum("weight").alias("total")), "totals")
    n, whole = totals.agg(F.count(F.lit(1)), F.sum("total")).first()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    start = F.lit(1.0 / float(whole))
    ranks = totals.select("node", "total", start.alias("each"), start.alias("before"))
    factor = 1.0
    while True:
        for _ in range(ROUNDS):
            passed = both.join(ranks.select(F.col("node").alias("of"), "each"), "of")
            sums = passed.groupBy("node").agg(F.sum(F.col("each") * F.col("weight")).alias("passed"))
            plain = ((1 - damping) / n + damping * F.col("passed")) / F.col("total")
            ranks = ranks.join(sums, "node").select(
                "node",
                "total",
                (F.col("before") + factor * (plain - F.col("before"))).alias("each"),
                F.col("each").alias("before"),
                plain.alias("plain"),
            )
            factor = 1 / (1 - damping**2 * (factor / 4 if factor > 1 else 1 / 2))
        ranks = stored(ranks, "ranks")
        largest, smallest = ranks.agg(F.max(F.abs(F.col("plain") - F.col("before"))), F.min("plain")).first()
        if largest <= (1 - damping) * tolerance * smallest:
            found = ranks.select(F.col("node").alias("number"), (F.col("plain") * F.col("total")).alias("rank"))
            return found.join(nodes, "number").select("node", "rank")
