"""Approximate jobs checked against exact answers computed by DuckDB."""

from __future__ import annotations

import bisect
import math

import pytest

from lakezones.plans import approx
from tests.oracle import duck_rows


def _rank_ok(sorted_values, value, p, n) -> bool:
    """Some rank of ``value`` lies within max(1, 1% of n) of p * n."""
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    target, tol = p * n, max(1.0, 0.01 * n)
    return not (hi < target - tol or lo > target + tol)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_people_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    _, exact = duck_rows(root, "SELECT upper(trim(customer_state)), COUNT(DISTINCT customer_unique_id) FROM customers GROUP BY 1")
    got = {r.state: r.n_people for r in approx.approx_distinct_buyers_by_state(spark, root).collect()}
    assert set(got) == {s for s, _ in exact}
    for state, n in exact:
        assert abs(got[state] - n) <= max(0.05 * n, 2), (state, got[state], n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_quantiles_within_rank_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    _, rows = duck_rows(
        root,
        "SELECT p.product_category_name, list(price ORDER BY price) FROM (SELECT DISTINCT * FROM order_items) i "
        "LEFT JOIN products p ON i.product_id = p.product_id WHERE price IS NOT NULL GROUP BY 1",
    )
    exact = {c: v for c, v in rows}
    got = approx.approx_price_quantiles_by_category(spark, root).collect()
    assert {r.product_category_name for r in got} == set(exact)
    for r in got:
        values = exact[r.product_category_name]
        assert r.n_items == len(values)
        assert _rank_ok(values, r.p50, 0.5, len(values)) and _rank_ok(values, r.p90, 0.9, len(values))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    _, rows = duck_rows(root, "SELECT seller_id, COUNT(*) FROM order_items GROUP BY 1")
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r.seller_id: r.est_rows for r in approx.approx_heavy_hitter_sellers(spark, root).collect()}
    for seller, c in exact.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.005 * n:
            assert seller not in got
    for seller, est in got.items():
        assert abs(est - exact[seller]) <= 0.005 * n
    hot = max(exact, key=exact.get)
    assert hot in got


def test_heavy_hitters_take_one_scan_without_python(spark, sf001):
    plan = approx.approx_heavy_hitter_sellers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Python" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stratified_sample_sizes_and_reproducibility(spark, request, which):
    root = request.getfixturevalue(which)
    first = approx.stratified_order_sample(spark, root, 0.01, 7)
    second = approx.stratified_order_sample(spark, root, 0.01, 7)
    assert sorted(first.collect()) == sorted(second.collect())
    _, strata = duck_rows(
        root,
        "SELECT o.order_id, MIN(upper(trim(c.customer_state))) FROM (SELECT DISTINCT order_id, customer_id FROM purchase_orders) o "
        "LEFT JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1",
    )
    state_of = dict(strata)
    sizes: dict = {}
    for _, s in strata:
        sizes[s] = sizes.get(s, 0) + 1
    got: dict = {}
    for r in first.collect():
        assert state_of[r.order_id] == r.state
        got[r.state] = got.get(r.state, 0) + 1
    for s, n in sizes.items():
        m = n * 0.01
        assert abs(got.get(s, 0) - m) <= 4 * math.sqrt(m) + 1, (s, got.get(s, 0), n)
