"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from lakezones.operators.graph import connected_components
from lakezones.plans import graph
from lakezones.session import read_table


def _union_find(edges):
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def test_small_graph_with_chain_and_isolated_pair(spark):
    edges = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("m", "m")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(spark, df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "m": "m"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_buyer_seller_components_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    tables = [read_table(spark, root, n) for n in ("order_items", "purchase_orders", "customers")]
    edges = [(("buyer", r[0]), ("seller", r[1])) for r in graph.trade_edges(*tables).collect()]
    expected_key = _union_find([((a[1], a[0]), (b[1], b[0])) for a, b in edges])
    got = graph.buyer_seller_components(spark, root).collect()
    assert len(got) == len(expected_key)
    for r in got:
        assert expected_key[(r.node_id, r.node_type)][0] == r.component
    sizes: dict = {}
    for r in got:
        sizes[r.component] = sizes.get(r.component, 0) + 1
    hot = read_table(spark, root, "order_items").groupBy("seller_id").count().orderBy("count", ascending=False).first()[0]
    hot_component = next(r.component for r in got if r.node_type == "seller" and r.node_id == hot)
    assert sizes[hot_component] == max(sizes.values())


def test_random_graphs_match_union_find(spark):
    import random

    rng = random.Random(11)
    for trial in range(3):
        n = rng.randint(20, 120)
        # Made-up graph: a long chain, a star around a hub, random extra edges.
        edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, n // 3)]
        edges += [("hub", f"n{rng.randrange(n):03d}") for _ in range(n // 4)]
        edges += [(f"n{rng.randrange(n):03d}", f"n{rng.randrange(n):03d}") for _ in range(n // 5)]
        df = spark.createDataFrame(edges, "src string, dst string")
        got = {r.node: r.component for r in connected_components(spark, df).collect()}
        assert got == _union_find(edges), trial


def test_rounds_move_numbers_instead_of_long_ids(spark):
    edges = spark.range(200).selectExpr("repeat(id, 400) AS src", "repeat(id + 1, 400) AS dst")
    moved = {t for df in _checkpointed(lambda: connected_components(spark, edges).count()) for _, t in df}
    assert moved == {"bigint"}


def _checkpointed(run) -> list:
    """The column types of every table that ``run`` checkpoints."""
    kind, seen = DataFrame, []
    plain = kind.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(kind, "checkpoint", lambda df, *args: seen.append(df.dtypes) or plain(df, *args))
        run()
    assert seen
    return seen
