"""The sales cube against reference SQL, and the buyers' overlap against exact counts."""

import math

import pytest

from lakezones.plans import cube, overlap
from tests.oracle import assert_same_bag, duck_rows

EXACT_OVERLAP = """
WITH b AS (SELECT DISTINCT date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_unique_id AS person
           FROM purchase_orders JOIN customers USING (customer_id)),
     n AS (SELECT month, COUNT(*) AS n FROM b GROUP BY 1),
     both_ AS (SELECT x.month AS a, y.month AS b, COUNT(*) AS n FROM b x JOIN b y ON x.person = y.person AND x.month < y.month GROUP BY 1, 2)
SELECT x.month, y.month, COALESCE(z.n, 0), x.n + y.n - COALESCE(z.n, 0)
FROM n x JOIN n y ON x.month < y.month LEFT JOIN both_ z ON z.a = x.month AND z.b = y.month
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_matches_reference_sql(spark, sf001, folder):
    root = sf001.replace("sf0.01", folder)
    assert_same_bag(cube.sales_cube(spark, root), root, cube.SALES_CUBE_SQL)


def test_subtotals_differ_from_null_values(spark):
    lines = spark.createDataFrame(
        [("SP", None, None, "p", 1.0), (None, None, None, "p", 2.5), (None, None, None, None, None)],
        "state string, category string, quarter date, buyer string, price double",
    )
    rows = {tuple(r)[:1] + tuple(r)[3:] for r in cube.cube(lines).where("all_categories AND all_quarters").collect()}
    assert rows == {("SP", False, True, True, 1, 1.0, 1), (None, False, True, True, 2, 2.5, 1), (None, True, True, True, 3, 3.5, 1)}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_overlaps_keep_their_error_bound(spark, sf001, folder):
    root = sf001.replace("sf0.01", folder)
    found = {(r.month_a, r.month_b): (r.n_both, r.n_either) for r in overlap.monthly_buyer_overlap(spark, root).collect()}
    _, exact = duck_rows(root, EXACT_OVERLAP)
    assert len(found) == len(exact) > 300
    for a, b, both, either in exact:
        n_both, n_either = found[a, b]
        assert abs(n_both - both) <= max(1, math.sqrt(both * either) / 32) and abs(n_either - either) <= 0.05 * either


def test_small_summaries_estimate_large_months(spark, monkeypatch):
    """With few hashes kept, estimates stay within a few standard errors."""
    monkeypatch.setattr(overlap, "LOG_SIZE", 10)
    # Every third person buys in January; of those, 6,000 also in February, when 10,000 others do.
    month = "case when id % 3 = 0 then timestamp_ntz'2022-01-05' else timestamp_ntz'2022-02-05' end order_purchase_timestamp"
    orders = spark.range(30000).where("id % 3 < 2").selectExpr("cast(id as string) customer_id", month)
    again = "cast(3 * id as string) customer_id", "timestamp_ntz'2022-02-07' order_purchase_timestamp"
    orders = orders.unionByName(spark.range(6000).selectExpr(*again))
    people = spark.range(30000).selectExpr("cast(id as string) customer_id", "concat('p', id) customer_unique_id")
    summaries = overlap.month_buyers(orders, people)
    assert summaries.selectExpr("max(octet_length(buyers)) n").first().n < 10000
    (row,) = overlap.overlaps(summaries).collect()
    assert row.n_both == pytest.approx(6000, rel=0.15) and row.n_either == pytest.approx(20000, rel=0.15)
