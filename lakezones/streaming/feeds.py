"""Streaming jobs: keyed upserts, live status counts, hourly purchases,
payment totals and late-snapshot detection.

Sources are file streams: new Parquet files dropped into a feed folder are
picked up in arrival order.  Every query keeps its progress in a checkpoint
folder, and every sink is idempotent per micro-batch (a replayed batch
rewrites what it wrote before), so a query stopped or killed at any point
resumes from its checkpoint without losing or doubling rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakezones.operators.merge import (
    BUCKET,
    current_version,
    merge_latest,
    read_buckets,
    read_merged,
    replace_buckets,
    update_buckets,
)
from lakezones.sources.sinks import write_parquet


def feed_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query: StreamingQuery, until_idle: bool) -> StreamingQuery:
    if until_idle:
        query.awaitTermination()
    return query


def upsert_stream(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    keys: Sequence[str],
    order_col: str,
    n_buckets: int = 64,
    available_now: bool = True,
    query_name: str | None = None,
    counts_path: str | None = None,
    count_by: str = "order_status",
) -> StreamingQuery:
    """Upsert every micro-batch into a keyed table (newest ``order_col`` wins).

    The merge is idempotent, so a batch replayed after a failure between its
    write and its commit leaves the same table.  With ``counts_path`` the
    query also keeps a live count of current rows per ``count_by`` value:
    counts are kept per bucket, and after each batch only the buckets it
    touched are counted again and replaced, so the work per batch follows the
    batch, not the table.
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, _batch_id: int) -> None:
        touched = merge_latest(spark, table_path, batch, keys, order_col, n_buckets)
        if counts_path and touched:
            orders, counted = current_version(spark, table_path), current_version(spark, counts_path)
            if counted and counted.n_buckets != orders.n_buckets:
                touched = sorted(orders.folders)
            counts = read_buckets(spark, table_path, orders, touched).groupBy(BUCKET, count_by)
            counts = counts.agg(F.count(F.lit(1)).alias("n"))
            replace_buckets(spark, counts_path, counts, touched, orders.n_buckets, counted)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), available_now)


def status_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Orders per current status, summed over the live per-bucket counts."""
    if current_version(spark, counts_path) is None:
        return spark.createDataFrame([], "order_status string, n_orders bigint")
    return read_merged(spark, counts_path).groupBy("order_status").agg(F.sum("n").cast("bigint").alias("n_orders"))


def _overwrite_result(table_path: str):
    """A foreachBatch sink that replaces the table with the batch's rows."""

    def sink(batch: DataFrame, _batch_id: int) -> None:
        write_parquet(batch, table_path, sources=())

    return sink


def hourly_purchases_stream(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Distinct orders per one-hour purchase window, late rows included.

    Orders are deduplicated by id in the state store; there is no watermark,
    so a snapshot arriving weeks after its purchase still counts (and an
    order counts once however many snapshots arrive).  The full window table
    is rewritten after each batch.
    """
    firsts = stream.select("order_id", "order_purchase_timestamp").dropDuplicates(["order_id"])
    counts = firsts.groupBy(F.window("order_purchase_timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    result = counts.select(F.col("window.start").alias("window_start"), "n_orders")
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_result(table_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), available_now)


def payment_totals_stream(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running count and value per payment type; a repeated payment is dropped."""
    unique = stream.dropDuplicates(["order_id", "payment_sequential"])
    totals = unique.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").alias("total_value")
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_result(table_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), available_now)


# Late snapshots -----------------------------------------------------------

def flag_stale(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots with ``stale``: an earlier ingested one of the order was newer."""
    arrival = Window.partitionBy("order_id").orderBy("ingested_at")
    earlier = Window.partitionBy("order_id").orderBy("_arrival").rangeBetween(Window.unboundedPreceding, -1)
    newer = F.max("updated_at").over(earlier) > F.col("updated_at")
    return (
        snapshots.distinct()
        .withColumn("_arrival", F.dense_rank().over(arrival))
        .withColumn("stale", F.coalesce(newer, F.lit(False)))
        .drop("_arrival")
    )


def late_updates_stream(
    stream: DataFrame, table_path: str, checkpoint: str, n_buckets: int = 64, available_now: bool = True
) -> StreamingQuery:
    """Keep every distinct snapshot in a bucketed table, stale ones flagged.

    A batch flags the snapshots of the buckets it touches anew, so the flags
    are exact whatever the batching or order of arrival, and a replayed batch
    changes nothing.
    """
    snapshots = stream.select("order_id", "order_status", "updated_at", "ingested_at")

    def flagged(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        return flag_stale(incoming if stored is None else stored.drop("stale").unionByName(incoming))

    def sink(batch: DataFrame, _batch_id: int) -> None:
        update_buckets(batch.sparkSession, table_path, batch, ["order_id"], flagged, n_buckets)

    writer = snapshots.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), available_now)


def stale_counts(spark: SparkSession, table_path: str) -> DataFrame:
    version = current_version(spark, table_path)
    table = read_buckets(spark, table_path, version) if version else None
    if table is None:
        return spark.createDataFrame([], "order_status string, n_stale bigint")
    return table.where("stale").groupBy("order_status").agg(F.count(F.lit(1)).alias("n_stale"))


def current_orders_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_merged(spark, table_path)
