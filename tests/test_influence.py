"""Influence in a weighted graph against the solution of its equations."""

import random

import numpy as np
import pytest

from lakezones.operators import graph
from lakezones.operators.graph import weighted_rank
from lakezones.plans.graph import seller_influence
from lakezones.session import stored
from tests.oracle import duck_rows

WEIGHTS = """
SELECT 'b' || customer_unique_id, 's' || seller_id, COUNT(*)
FROM (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_items)
JOIN (SELECT DISTINCT order_id, customer_unique_id FROM purchase_orders JOIN customers USING (customer_id)) USING (order_id)
GROUP BY 1, 2
"""


def solution(edges, damping=0.85):
    names = sorted({x for a, b, _ in edges for x in (a, b)})
    place = {name: i for i, name in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for a, b, weight in edges:
        w[place[a], place[b]] = w[place[b], place[a]] = weight
    passed = np.eye(len(names)) - damping * (w / w.sum(axis=1)[:, None]).T
    return dict(zip(names, np.linalg.solve(passed, np.full(len(names), (1 - damping) / len(names)))))


def test_ranks_solve_the_equations(spark):
    rng = random.Random(3)
    edges = [(f"b{i}", "s0" if rng.random() < 0.5 else f"s{rng.randrange(1, 9)}", rng.randint(1, 30)) for i in range(80)]
    edges += [("b0", "s9", 1), ("b1", "s9", 200), ("x", "y", 1)]
    found = {r.node: r["rank"] for r in weighted_rank(spark.createDataFrame(edges, "a string, b string, w int"), "a", "b", "w").collect()}
    assert found == pytest.approx(solution(edges), rel=1e-3) and sum(found.values()) == pytest.approx(1)
    assert weighted_rank(spark.createDataFrame([], "a string, b string, w int"), "a", "b", "w").count() == 0


def test_sellers(spark, sf0001):
    expected = {k[1:]: v for k, v in solution(duck_rows(sf0001, WEIGHTS)[1]).items() if k[0] == "s"}
    assert {r.seller_id: r.influence for r in seller_influence(spark, sf0001).collect()} == pytest.approx(expected, rel=1e-3)


def test_ranks_take_few_jobs(spark, monkeypatch):
    labels = []
    monkeypatch.setattr(graph, "stored", lambda df, label: labels.append(label) or stored(df, label))
    # A chain, over which ranks settle slowly.
    edges = [(f"n{i}", f"n{i + 1}", 1 + i % 7) for i in range(60)]
    found = {r.node: r["rank"] for r in graph.weighted_rank(spark.createDataFrame(edges, "a string, b string, w int"), "a", "b", "w").collect()}
    assert found == pytest.approx(solution(edges), rel=1e-3)
    assert labels.count("ranks") <= 5
