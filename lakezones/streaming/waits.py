"""Streaming jobs that wait for something: deliveries for their review, orders for news.

State is kept only as long as it can matter, by watermarks.  Results
are appended to a Parquet folder by Spark's file sink, so a restart from the
checkpoint neither loses nor repeats a row, and no row is taken back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakezones.functions.time import as_instant

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ENDED = ("delivered", "canceled", "unavailable")
END_OF_TIME = dt.datetime(2999, 1, 1)


def move_clock(spark: SparkSession, folder: str, schema: T.StructType, **values) -> None:
    """Add a row of ``values`` to a feed, all else null, so that its clock reaches their time.

    A finite feed needs it at its end: without later rows, what waits would
    wait forever.
    """
    row = tuple(values.get(name) for name in schema.names)
    spark.createDataFrame([row], schema).write.mode("append").parquet(folder)


def _append(result: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query that keeps its state on disk, in a part for each core.

    Every part writes files of its own in every batch, so more of them cost time
    whatever they hold.  A restarted query keeps the number that it began with.
    """
    spark = result.sparkSession
    writer = result.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    settings = {STATE_STORE: ROCKSDB, STATE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = writer.start(path)  # it keeps its own copy of the settings
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if available_now:
        query.awaitTermination()
    return query


def match_deliveries(orders: DataFrame, reviews: DataFrame, days: int = 5, report_days: int = 30) -> DataFrame:
    """(order_id, delivered_at, review_id, review_score) from streams of order snapshots and reviews.

    A review belongs to a delivery of its order if it was created on the same
    day or up to ``days`` later.  A delivery without one has a row of nulls, once
    both streams are past the last day.  Deliveries are known from snapshots
    that say so within ``report_days`` after the fact; later ones don't count.

    Snapshots must come in the order of ``ingested_at`` and none before its
    delivery; reviews in the order of ``review_creation_date``.  Repeats are
    dropped, and either stream may run ahead: state goes by the slower one.
    """
    delivered_at = F.col("order_delivered_customer_date")
    deliveries = (
        orders.where((F.col("order_status") == "delivered") & delivered_at.isNotNull())
        .where(F.col("ingested_at") <= delivered_at + F.expr(f"INTERVAL {24 * report_days} HOURS"))
        .select("order_id", delivered_at.alias("delivered_at"), as_instant(delivered_at).alias("delivered"))
        # A second more than rows can be late: those at the watermark itself are dropped.
        .withWatermark("delivered", f"{24 * report_days * 3600 + 1} seconds")
        .dropDuplicates(["order_id", "delivered"])
    )
    written = (
        reviews.withColumn("created", as_instant("review_creation_date"))
        .select(F.col("order_id").alias("reviewed"), "review_id", "review_score", "review_creation_date", "created")
        .withWatermark("created", "1 second")
        .dropDuplicates(["reviewed", "review_id", "created"])
    )
    later = F.datediff("review_creation_date", "delivered_at")
    # The plain bounds follow from the days; Spark reads from them how long to keep state.
    belongs = (
        (F.col("order_id") == F.col("reviewed"))
        & later.between(0, days)
        & (F.col("created") >= F.col("delivered") - F.expr("INTERVAL 24 HOURS"))
        & (F.col("created") <= F.col("delivered") + F.expr(f"INTERVAL {24 * (days + 1)} HOURS"))
    )
    return (
        deliveries.join(written, belongs, "left_outer")
        .where("order_id IS NOT NULL")
        .select("order_id", "delivered_at", "review_id", "review_score")
    )


def delivery_reviews_stream(
    orders: DataFrame, reviews: DataFrame, path: str, checkpoint: str, days: int = 5, available_now: bool = True
) -> StreamingQuery:
    """Append the rows of ``match_deliveries`` to the Parquet folder ``path``."""
    return _append(match_deliveries(orders, reviews, days), path, checkpoint, available_now)


def stalled_orders(orders: DataFrame, days: int = 14) -> DataFrame:
    """(order_id, order_status, last_update, alert_at) of snapshots without news for ``days`` times 24 hours.

    A snapshot waits in the state for a newer one of its order until the clock
    has passed the time of its alert; without one it becomes an alert.
    """
    alert_at = F.greatest(F.col("updated_at") + F.expr(f"INTERVAL {24 * days} HOURS"), "ingested_at")
    # Rows at a watermark are late; those of the moment last seen aren't.
    waiting = (
        orders.withColumn("alert_at", alert_at)
        .withColumn("due", as_instant("alert_at"))
        .withWatermark("due", "1 millisecond")
        .dropDuplicates(["order_id", "updated_at", "due"])
        # Only after that, so that ended orders move the watermark as well.
        .where(~F.col("order_status").isin(*ENDED))
        .select("order_id", "order_status", F.col("updated_at").alias("last_update"), "alert_at", "due")
    )
    news = (
        orders.select(F.col("order_id").alias("moved"), "updated_at", as_instant("ingested_at").alias("clock"))
        .withWatermark("clock", "1 millisecond")
    )
    newer = (
        (F.col("order_id") == F.col("moved"))
        & (F.col("updated_at") > F.col("last_update"))
        & (F.col("clock") <= F.col("due"))
    )
    return (
        waiting.join(news, newer, "left_outer")
        .where("moved IS NULL AND order_id IS NOT NULL")
        .select("order_id", "order_status", "last_update", "alert_at")
    )


def stalled_orders_stream(
    orders: DataFrame, path: str, checkpoint: str, days: int = 14, available_now: bool = True
) -> StreamingQuery:
    """Append an alert to ``path`` for every order without news for ``days`` times 24 hours.

    ``ingested_at`` is the clock, and snapshots come in its order.  An alert is
    given when the clock has passed its time, unless a newer snapshot has arrived
    by then; it stays if the order moves on later.  Ended orders give none, and
    older snapshots that arrive late change nothing.  When each order has moved
    stays in the state, on disk.
    """
    return _append(stalled_orders(orders, days), path, checkpoint, available_now)
