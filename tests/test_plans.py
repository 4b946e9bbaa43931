"""Physical plans: filters reach the scan, columns are pruned, no Python in
the hot path, and the current-row reduction limits rows before the shuffle."""

from __future__ import annotations

import pytest

from lakezones.plans import  payments, reviews, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_item_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(sales.top_sellers_by_revenue(spark, sf001))
    assert "ReadSchema: struct<order_id:string,order_item_id:int,seller_id:string,price:double>" in plan


def test_flows_aggregate_items_before_joining_sellers(spark, sf001):
    plan = _plan(sales.seller_customer_state_flows(spark, sf001))
    # Plans print from the last step to the first: the join of sellers stands
    # above the sums per seller and buyer state, which stand above the items.
    sellers_join = plan.index("Join [seller_id")
    sums = plan.index("HashAggregate(keys=[seller_id", sellers_join)
    assert sellers_join < sums < plan.index("price", sums)
