"""Streaming jobs on small feeds built here, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from lakezones.session import fresh_dir
from lakezones.streaming import feeds

SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)


def _made_up_feed(seed: int, n_orders: int = 60):
    """Made-up snapshots: up to three per order, some repeated, some late."""
    rng = random.Random(seed)
    base = dt.datetime(2022, 1, 1)
    rows = []
    for i in range(n_orders):
        for k in range(rng.randint(1, 3)):
            updated = base + dt.timedelta(days=i % 7, hours=k * 5)
            ingested = updated + dt.timedelta(hours=rng.choice([0, 1, 2, 30, 200]))
            row = (f"o{i:03d}", rng.choice(["created", "shipped", "delivered"]), updated, ingested)
            rows.append(row)
            if rng.random() < 0.2:
                rows.append(row)
    rng.shuffle(rows)
    return rows


def _brute_force_stale(rows):
    distinct = set(rows)
    counts: dict = {}
    for o, s, u, i in distinct:
        if any(o2 == o and i2 < i and u2 > u for o2, _s2, u2, i2 in distinct):
            counts[s] = counts.get(s, 0) + 1
    return counts


def test_stale_snapshots_match_brute_force_in_any_batching(spark):
    rows = _made_up_feed(5)
    root = fresh_dir(spark, "stale")
    # Batches in shuffled order, so some rows arrive after newer ingestions.
    for k in range(4):
        spark.createDataFrame(rows[k::4], SCHEMA).coalesce(1).write.parquet(f"{root}/feed/b{k}")
    stream = feeds.feed_stream(spark, f"{root}/feed/*", SCHEMA, max_files_per_trigger=1)
    feeds.late_updates_stream(stream, f"{root}/stale", f"{root}/ckpt")
    got = {r.order_status: r.n_stale for r in feeds.stale_counts(spark, f"{root}/stale").collect()}
    assert got == _brute_force_stale(rows)


def test_upsert_stream_keeps_newest_snapshot(spark):
    rows = _made_up_feed(9)
    root = fresh_dir(spark, "ups")
    for k in range(3):
        spark.createDataFrame(rows[k::3], SCHEMA).coalesce(1).write.parquet(f"{root}/feed/b{k}")
    stream = feeds.feed_stream(spark, f"{root}/feed/*", SCHEMA, max_files_per_trigger=1)
    feeds.upsert_stream(stream, f"{root}/t", f"{root}/ckpt", ["order_id"], "updated_at", 4, counts_path=f"{root}/c")
    newest: dict = {}
    for o, s, u, i in rows:
        if o not in newest or u > newest[o][1]:
            newest[o] = (s, u)
    got = {r.order_id: (r.order_status, r.updated_at) for r in feeds.current_orders_table(spark, f"{root}/t").collect()}
    assert got == newest
    counts: dict = {}
    for s, _u in newest.values():
        counts[s] = counts.get(s, 0) + 1
    assert {r.order_status: r.n_orders for r in feeds.status_counts(spark, f"{root}/c").collect()} == counts
