"""How many people bought in both of two months, from one stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.session import fresh_dir, read_table
from lakezones.sources.sinks import write_parquet

# A summary keeps up to 2**16 hashes, half a megabyte; an overlap is then off by
# about sqrt(both * either) / 256.
LOG_SIZE = 16


def month_buyers(purchase_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(month, buyers): a theta sketch of the distinct people who bought in each month."""
    people = customers.select("customer_id", "customer_unique_id").distinct()
    month = F.trunc("order_purchase_timestamp", "month").alias("month")
    bought = purchase_orders.select("customer_id", month).distinct().join(people, "customer_id")
    return bought.groupBy("month").agg(F.theta_sketch_agg("customer_unique_id", LOG_SIZE).alias("buyers"))


def store_month_buyers(purchase_orders: DataFrame, customers: DataFrame, path: str) -> None:
    """Write the summaries of the months that ``purchase_orders`` holds, in place of older ones of these months."""
    write_parquet(month_buyers(purchase_orders, customers), path, partition_by=["month"])


def overlaps(summaries: DataFrame) -> DataFrame:
    """(month_a, month_b, n_both, n_either) for all pairs of months, month_a first, from the stored summaries alone."""
    last = summaries.agg(F.max("month")).first()[0]
    # Later months are listed, not compared with all others, and then looked up.
    following = F.sequence(F.add_months("month", 1), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    first = summaries.where(F.col("month") < F.lit(last)).select(
        F.col("month").alias("month_a"), F.col("buyers").alias("a"), F.explode(following).alias("month_b")
    )
    second = summaries.select(F.col("month").alias("month_b"), F.col("buyers").alias("b"))

    def size(sketch):
        return F.round(F.theta_sketch_estimate(sketch)).cast("bigint")

    return first.join(second, "month_b").select(
        "month_a",
        "month_b",
        size(F.theta_intersection("a", "b")).alias("n_both"),
        size(F.theta_union("a", "b", LOG_SIZE)).alias("n_either"),
    )


def monthly_buyer_overlap(spark: SparkSession, source_root: str) -> DataFrame:
    """Store a summary per month and answer all pairs from them."""
    path = f"{fresh_dir(spark, 'month-buyers')}/summaries"
    store_month_buyers(*(read_table(spark, source_root, name) for name in ("purchase_orders", "customers")), path)
    return overlaps(spark.read.parquet(path))
