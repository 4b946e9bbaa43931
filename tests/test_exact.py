"""Amounts and time spans that must come out exact, on rows made up for it."""

from __future__ import annotations

from lakezones.functions.time import seconds_between
from lakezones.plans import payments, quality, sales
from lakezones.session import fresh_dir

ITEMS = "order_id string, order_item_id int, seller_id string, price double, freight_value double"


def test_equal_revenue_has_equal_rank(spark):
    rows = [("o", 1, "a", 0.1, 0.0), ("o", 2, "a", 0.2, 0.0), ("o", 3, "a", 0.3, 0.0), ("p", 1, "b", 0.6, 0.0), ("q", 1, "c", 0.5, 0.0)]
    sellers = spark.createDataFrame([(s, None) for s in "abc"], "seller_id string, seller_state string")
    found = sales.seller_state_rank(spark.createDataFrame(rows, ITEMS), sellers).collect()
    assert {r.seller_id: r.state_rank for r in found} == {"a": 1, "b": 1, "c": 2}


def test_a_difference_at_the_tolerance_is_not_reported(spark):
    items = spark.createDataFrame([(o, 1, "s", 100.0, 0.1) for o in "ab"], ITEMS)
    paid = spark.createDataFrame([("a", 1, 100.15), ("b", 1, 100.16)], "order_id string, payment_sequential int, payment_value double")
    assert [r.order_id for r in payments.reconciliation(items, paid).collect()] == ["b"]


def test_spans_do_not_follow_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp_ntz'2022-03-13 01:30:00' a, timestamp_ntz'2022-03-13 02:30:00' b, timestamp_ntz'2022-03-13 03:30:00' c")
        assert tuple(times.select(seconds_between("a", "b"), seconds_between("b", "c")).first()) == (3600, 3600)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_trailing_line_break_breaks_the_rules(spark):
    rows = [("a" * 32, "12345", "SP"), ("a" * 32 + "\n", "12345", "SP"), ("a" * 32, "12345\n", "SP")]
    found = quality.validation_reason(
        spark.createDataFrame(rows, "customer_id string, customer_zip_code_prefix string, customer_state string")
    )
    assert [r.reason for r in found.collect()] == [None, "bad_id", "bad_zip"]
