"""Streams that wait, on small made-up feeds with a restart, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import types as T

from lakezones.session import fresh_dir
from lakezones.streaming import feeds, waits

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_creation_date", T.TimestampNTZType()),
    ]
)
START = dt.datetime(2022, 1, 1)


def hours(n):
    return START + dt.timedelta(hours=n)


def snapshots(seed, n_orders=40):
    """Made-up change feed in order of arrival, with repeats, late and outdated rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(n_orders):
        at = rng.randrange(2000)
        for status in ["created", "shipped", "delivered"][: rng.randint(1, 3)]:
            at += rng.choice([1, 30, 200, 336, 337, 500])
            ingested = at + rng.choice([0, 0, 0, 5, 300, 336, 721])
            delivered = hours(at - rng.choice([0, 1])) if status == "delivered" else None
            rows += [(f"o{i}", status, delivered, hours(at), hours(ingested))] * rng.choice([1, 1, 2])
    return sorted(rows, key=lambda r: r[4])


def drop(spark, rows, schema, folder, n_files, first):
    """Write rows as files that arrive one after another."""
    size = -(-len(rows) // n_files)
    for k in range(n_files):
        part = spark.createDataFrame(rows[k * size : (k + 1) * size], schema)
        part.coalesce(1).write.parquet(f"{folder}/b{first + k}")


def halves(rows):
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def expected_alerts(rows, days=14):
    wait, last = dt.timedelta(days=days), max(r[4] for r in rows)
    alerts = set()
    for order, status, _, updated, ingested in set(rows):
        at = max(updated + wait, ingested)
        newer = any(r[0] == order and r[3] > updated and r[4] <= at for r in rows)
        if status not in waits.ENDED and at <= last and not newer:
            alerts.add((order, status, updated, at))
    return alerts


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_match_brute_force_over_a_restart(spark, seed):
    rows = snapshots(seed)
    root = fresh_dir(spark, "stalled")
    given = []
    for number, part in enumerate(halves(rows)):
        drop(spark, part, ORDERS, f"{root}/feed", 3, 3 * number)
        if number:
            after = max(r[4] for r in rows) + dt.timedelta(milliseconds=2)
            waits.move_clock(spark, f"{root}/feed/end", ORDERS, order_id="", order_status="canceled", updated_at=after, ingested_at=after)
        stream = feeds.feed_stream(spark, f"{root}/feed/*", ORDERS, 1)
        waits.stalled_orders_stream(stream, f"{root}/alerts", f"{root}/ckpt")
        given.append([tuple(r) for r in spark.read.parquet(f"{root}/alerts").collect()])
    assert len(given[1]) == len(set(given[1])) and set(given[0]) < set(given[1])
    assert set(given[1]) == expected_alerts(rows)


def test_ended_orders_move_the_clock_of_alerts(spark):
    root = fresh_dir(spark, "ended")
    rows = [("a", "created", None, hours(0), hours(0)), ("b", "canceled", None, hours(337), hours(337))]
    drop(spark, rows, ORDERS, f"{root}/feed", 1, 0)
    query = waits.stalled_orders_stream(feeds.feed_stream(spark, f"{root}/feed/*", ORDERS, 1), f"{root}/alerts", f"{root}/ckpt")
    assert [tuple(r) for r in spark.read.parquet(f"{root}/alerts").collect()] == [("a", "created", hours(0), hours(336))]
    # Spark's own operators keep the state; no order costs a call to Python.
    assert {state["operatorName"] for state in query.lastProgress["stateOperators"]} == {"symmetricHashJoin", "dedupe"}


def expected_matches(orders, reviews, days=5):
    rows = set()
    deliveries = {(o, d) for o, status, d, _, i in orders if status == "delivered" and d and i - d <= dt.timedelta(days=30)}
    for order, delivered in deliveries:
        mine = {(r[0], r[2]) for r in reviews if r[1] == order and 0 <= (r[3].date() - delivered.date()).days <= days}
        rows |= {(order, delivered, *r) for r in mine} or {(order, delivered, None, None)}
    return rows


@pytest.mark.parametrize("ahead", ["orders", "reviews"])
def test_deliveries_match_brute_force_whichever_stream_is_ahead(spark, ahead):
    orders = snapshots(3, 60)
    rng = random.Random(4)
    reviews = []
    for order, _, delivered, _, _ in orders:
        if delivered and rng.random() < 0.6:
            day = dt.datetime.combine(delivered.date(), dt.time()) + dt.timedelta(days=rng.choice([-1, 0, 3, 5, 6]))
            reviews += [(f"r{len(reviews)}", order, rng.randint(1, 5), day)] * rng.choice([1, 2])
    reviews.sort(key=lambda r: r[3])
    root = fresh_dir(spark, "matched")
    parts = {"orders": (halves(orders), ORDERS), "reviews": (halves(reviews), REVIEWS)}
    given = []
    for step in range(3):
        for name, (rows, schema) in parts.items():
            number = step if name == ahead else step - 1
            if 0 <= number < 2:
                drop(spark, rows[number], schema, f"{root}/{name}", 2, 2 * number)
            elif step == 0:
                drop(spark, [], schema, f"{root}/{name}", 1, 9)
        if step == 2:
            end = waits.END_OF_TIME
            waits.move_clock(spark, f"{root}/orders/end", ORDERS, order_status="delivered", order_delivered_customer_date=end, ingested_at=end)
            waits.move_clock(spark, f"{root}/reviews/end", REVIEWS, review_creation_date=end)
        streams = (feeds.feed_stream(spark, f"{root}/{name}/*", schema, 1) for name, (_, schema) in parts.items())
        waits.delivery_reviews_stream(*streams, f"{root}/out", f"{root}/ckpt")
        given.append([tuple(r) for r in spark.read.schema("order_id string, delivered_at timestamp_ntz, review_id string, review_score int").parquet(f"{root}/out").collect()])
    assert set(given[0]) <= set(given[1]) <= set(given[2])
    assert len(given[2]) == len(set(given[2]))
    assert set(given[2]) == expected_matches(orders, reviews)


def test_state_has_a_part_for_each_core(spark):
    root = fresh_dir(spark, "parts")
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 3))
    try:
        drop(spark, snapshots(5), ORDERS, f"{root}/orders", 2, 0)
        drop(spark, [], REVIEWS, f"{root}/reviews", 1, 0)
        orders, reviews = (feeds.feed_stream(spark, f"{root}/{n}/*", s, 1) for n, s in (("orders", ORDERS), ("reviews", REVIEWS)))
        waits.stalled_orders_stream(orders, f"{root}/alerts", f"{root}/alerts-ckpt")
        waits.delivery_reviews_stream(orders, reviews, f"{root}/out", f"{root}/out-ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in ("alerts-ckpt", "out-ckpt"):
        parts = {path.name for path in Path(f"{root}/{name}/state/0".removeprefix("file:")).iterdir() if path.name.isdigit()}
        assert parts == {str(n) for n in range(cores)}
