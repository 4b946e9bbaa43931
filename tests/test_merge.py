"""Keyed upserts: replay of the change feed, idempotence, stale snapshots."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakezones.operators import merge
from lakezones.operators.merge import arrival_batches, merge_latest, read_merged
from lakezones.session import fresh_dir, read_table


def test_batches_cover_every_row_once(spark, sf001):
    po = read_table(spark, sf001, "purchase_orders")
    sizes = [b.count() for b in arrival_batches(po, "ingested_at", 10)]
    assert sum(sizes) == po.count() and len(sizes) == 10


def test_replaying_a_batch_changes_nothing(spark, sf001):
    po = read_table(spark, sf001, "purchase_orders")
    path = f"{fresh_dir(spark, 'merge')}/orders"
    batches = arrival_batches(po, "ingested_at", 4)
    for b in batches:
        merge_latest(spark, path, b, ["order_id"], "updated_at", 8)
    before = sorted(read_merged(spark, path).collect())
    merge_latest(spark, path, batches[1], ["order_id"], "updated_at", 8)
    assert sorted(read_merged(spark, path).collect()) == before


def test_older_snapshot_never_overwrites(spark):
    path = f"{fresh_dir(spark, 'merge')}/t"
    new = spark.sql("SELECT 'o1' AS order_id, 'delivered' AS order_status, TIMESTAMP_NTZ'2022-01-05 00:00:00' AS updated_at")
    old = spark.sql("SELECT 'o1' AS order_id, 'shipped' AS order_status, TIMESTAMP_NTZ'2022-01-01 00:00:00' AS updated_at")
    merge_latest(spark, path, new, ["order_id"], "updated_at", 4)
    merge_latest(spark, path, old, ["order_id"], "updated_at", 4)
    rows = read_merged(spark, path).collect()
    assert [(r.order_id, r.order_status) for r in rows] == [("o1", "delivered")]


def test_merge_reads_and_rewrites_only_touched_buckets(spark, sf001):
    po = read_table(spark, sf001, "purchase_orders")
    path = f"{fresh_dir(spark, 'merge')}/orders"
    merge_latest(spark, path, po, ["order_id"], "updated_at", 16)
    before = merge.current_version(spark, path)
    one = po.where(F.col("order_id") == po.agg(F.min("order_id")).first()[0])
    (bucket,) = merge_latest(spark, path, one, ["order_id"], "updated_at", 16)
    after = merge.current_version(spark, path)
    assert {b for b in after.folders if after.folders[b] != before.folders[b]} == {bucket}
    read = merge.read_buckets(spark, path, after, [bucket]).inputFiles()
    assert read and all(f"/bucket={bucket}/" in f for f in read)


def test_a_table_that_cannot_be_read_is_an_error(spark, tmp_path):
    assert merge.current_version(spark, str(tmp_path / "none")) is None
    spark.range(1).selectExpr("'broken' v").coalesce(1).write.text(str(tmp_path / "t/versions/000000000000-x"))
    (file,) = (tmp_path / "t/versions/000000000000-x").glob("part-*")
    file.rename(file.with_suffix(".json"))
    with pytest.raises(Exception):
        merge_latest(spark, str(tmp_path / "t"), spark.sql("SELECT 1 AS k, 1 AS v"), ["k"], "v")
