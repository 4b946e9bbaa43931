"""Order lines stored for reports by month and by seller, and how much of the files such reports read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones import catalog
from lakezones.functions.time import month_of
from lakezones.operators.layout import grid_layout
from lakezones.session import read_table, shared_root, table_path
from lakezones.sources.sinks import write_parquet

TABLE = "order_items_by_month_and_seller"
FILTERS = ("month", "seller")


def _value(kind: str) -> Column:
    return month_of("shipping_limit_date") if kind == "month" else F.col("seller_id")


def store_order_lines(
    spark: SparkSession, source_root: str, folder: str, database: str = "lake", files: int = 64
) -> str:
    """Write all order lines in a layout by shipping date and seller and register them; returns the table's name."""
    path = f"{folder}/{TABLE}.parquet"
    laid_out = grid_layout(read_table(spark, source_root, "order_items"), "shipping_limit_date", "seller_id", files)
    write_parquet(laid_out, path, sources=[table_path(source_root, "order_items")])
    catalog.ensure_database(spark, database)
    name = catalog.register_parquet_table(spark, database, TABLE, path)
    catalog.refresh_table(spark, database, TABLE)
    return name


def files_read(table: DataFrame) -> DataFrame:
    """(kind, value, n_rows, n_files_read, n_files) for every month and seller that a report may ask for.

    ``n_files_read`` counts the files whose smallest to largest month or seller
    includes the value, which is what a reader can tell from their statistics.
    """
    reports = []
    for kind in FILTERS:
        value = _value(kind).alias("value")
        ranges = table.select(value, F.col("_metadata.file_path").alias("file")).groupBy("file")
        # One row per file, as many as the layout was asked for.
        found = ranges.agg(F.min("value").alias("low"), F.max("value").alias("high")).collect()
        hits = [F.col("value").between(r["low"], r["high"]).cast("int") for r in found]
        reports.append(
            table.groupBy(value)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(kind).alias("kind"),
                "value",
                "n_rows",
                sum(hits, F.lit(0)).cast("bigint").alias("n_files_read"),
                F.lit(len(found)).cast("bigint").alias("n_files"),
            )
        )
    return reports[0].unionByName(reports[1])


def order_items_two_key_layout(spark: SparkSession, source_root: str) -> DataFrame:
    folder = f"{shared_root(spark)}/lakezones/processing"
    return files_read(spark.table(store_order_lines(spark, source_root, folder)))
