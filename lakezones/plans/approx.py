"""Approximate and sampled answers: distinct people, quantiles, heavy
hitters and a stratified sample."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.text import clean_state
from lakezones.operators import marketplace as M
from lakezones.operators.sampling import bernoulli_by_key
from lakezones.session import read_table


def approx_distinct_buyers_by_state(spark: SparkSession, source_root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct people per cleaned state from HyperLogLog++ sketches.

    Sketches are built per task and merged, so no state's people are
    gathered in one place; the relative standard deviation is ``rsd``.
    """
    customers = read_table(spark, source_root, "customers")
    return customers.groupBy(clean_state("customer_state").alias("state")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("n_people")
    )


def approx_price_quantiles_by_category(spark: SparkSession, source_root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of item price per category, from sketches."""
    items = M.items(read_table(spark, source_root, "order_items"), "product_id", "price").where(
        F.col("price").isNotNull()
    )
    products = read_table(spark, source_root, "products").select("product_id", "product_category_name")
    with_cat = items.join(products, "product_id", "left")
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return with_cat.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("n_items"), q.alias("q")).select(
        "product_category_name", "n_items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_heavy_hitter_sellers(spark: SparkSession, source_root: str, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all item rows, in one pass."""
    return heavy_hitters(read_table(spark, source_root, "order_items"), "seller_id", share)


def heavy_hitters(df: DataFrame, column: str, share: float, tracked: int = 20000) -> DataFrame:
    """(column, est_rows): values that hold about ``share`` of all rows or more.

    One aggregation with a frequent-items sketch of ``tracked`` counters, whose
    counts are off by a few rows in ``tracked`` at most.  No more than 1 / share
    values can hold that share, and the sketch reports twice as many.
    """
    top = F.call_function("approx_top_k", F.col(column), F.lit(math.ceil(2 / share)), F.lit(tracked))
    counted = df.agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        counted.select("n", F.explode("top").alias("top"))
        .where((F.col("top.count") >= F.lit(share) * F.col("n")) & F.col("top.item").isNotNull())
        .select(F.col("top.item").alias(column), F.col("top.count").alias("est_rows"))
    )


def stratified_order_sample(
    spark: SparkSession, source_root: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """About ``fraction`` of orders within every customer state, reproducibly.

    Each order is drawn independently by a hash of its id and the seed, so
    every state is sampled at the same rate; the state is the smallest
    cleaned state of the order's customer, NULL a stratum of its own.
    """
    po = read_table(spark, source_root, "purchase_orders")
    customers = read_table(spark, source_root, "customers").select(
        "customer_id", clean_state("customer_state").alias("state")
    )
    orders = M.order_customers(po)
    sampled = bernoulli_by_key(orders, "order_id", fraction, seed)
    return sampled.join(customers, "customer_id", "left").groupBy("order_id").agg(F.min("state").alias("state"))
