"""File-level jobs: CSV round trips, curated directories, partitioned writes,
inferred schemas, and tables dropped while their files stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones import catalog
from lakezones.config import FREE_TEXT_DATASETS, schema_of
from lakezones.functions.time import month_of
from lakezones.operators import basic
from lakezones.operators import marketplace as M
from lakezones.session import fresh_dir, read_table, table_path, unique_name
from lakezones.sources.csv import read_csv, read_csv_checked, read_csv_quarantined
from lakezones.sources.sinks import write_csv, write_parquet


def csv_roundtrip(
    spark: SparkSession, df: DataFrame, path: str, writes: int = 2, sources: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as CSV with a header ``writes`` times (overwrite), read it back.

    Values may hold line breaks, so each file is read by one task.

    The read uses the written schema, so types are not guessed from text.
    """
    for _ in range(writes):
        write_csv(df, path, sources=sources)
    return read_csv(spark, path, df.schema, multi_line=True)


def reviews_csv_roundtrip(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    reviews = read_table(spark, source_root, "order_reviews")
    path = target or f"{fresh_dir(spark, 'roundtrip')}/order_reviews.csv"
    return csv_roundtrip(spark, reviews, path, sources=[table_path(source_root, "order_reviews")])


def read_curated_directory(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read a directory of CSV part files, each with its own header, as one table."""
    return read_csv_checked(spark, path, schema_of(dataset), multi_line=dataset in FREE_TEXT_DATASETS)


def inferred_schema_report(spark: SparkSession, path: str) -> DataFrame:
    """(col_name, data_type) that type inference over the whole file yields."""
    view = unique_name("inferred")
    read_csv(spark, path, None).createOrReplaceTempView(view)
    return catalog.describe_table(spark, catalog.quote_ident(view))


def drop_table_keep_files(spark: SparkSession, source_root: str, database: str = "lake") -> DataFrame:
    """Register sellers as an external table, drop it twice, read its files."""
    catalog.ensure_database(spark, database)
    path = table_path(source_root, "sellers")
    table = unique_name("sellers_pqt")
    catalog.register_parquet_table(spark, database, table, path)
    catalog.drop_table(spark, database, table)
    catalog.drop_table(spark, database, table)
    registered = catalog.table_exists(spark, database, table)
    return spark.read.parquet(path).withColumn("registered", F.lit(registered))


DROP_TABLE_KEEP_FILES_SQL = "SELECT *, FALSE AS registered FROM sellers"
REVIEWS_CSV_ROUNDTRIP_SQL = "SELECT * FROM order_reviews"

ORDERS_PARTITIONED_BY_MONTH_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, COUNT(*) AS n_orders
FROM (SELECT * FROM purchase_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
GROUP BY 1
"""


def write_orders_by_month(current: DataFrame, path: str) -> None:
    """Write current orders partitioned by purchase month.

    Dynamic partition overwrite replaces only the months present in
    ``current``.  Rows are gathered by month, so a month gets few files, and
    adaptive execution splits months that are larger than a task should hold.
    """
    with_month = current.withColumn("purchase_month", month_of("order_purchase_timestamp"))
    write_parquet(with_month.hint("rebalance", "purchase_month"), path, partition_by=["purchase_month"])


def partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).groupBy("purchase_month").agg(F.count(F.lit(1)).alias("n_orders"))


def orders_partitioned_by_month(spark: SparkSession, source_root: str, target: str | None = None) -> DataFrame:
    path = target or f"{fresh_dir(spark, 'lake')}/processing/orders_by_month.parquet"
    current = M.current_orders(read_table(spark, source_root, "purchase_orders"))
    write_orders_by_month(current, path)
    return partition_sizes(spark, path)


def load_with_quarantine(spark: SparkSession, landing_path: str, dataset: str, target: str) -> DataFrame:
    """Load a landing CSV into ``target``, malformed lines set aside.

    One pass parses every line and writes a Parquet dataset partitioned by
    ``ok``: ``ok=true`` holds the clean rows, ``ok=false`` the quarantined
    lines with their raw text; both replace what an earlier load left.  The result is read back from the written data.
    """
    schema = schema_of(dataset)
    parsed = read_csv_quarantined(spark, landing_path, schema, multi_line=dataset in FREE_TEXT_DATASETS)
    write_parquet(parsed, target, partition_by=["ok"], sources=[landing_path], dynamic=False)
    return spark.read.schema(parsed.schema).parquet(target).select(*schema.fieldNames(), "ok", "raw_line")


# Single operators over one table -------------------------------------------

PARQUET_SCAN_SQL = "SELECT * FROM products"


def parquet_scan(spark: SparkSession, source_root: str, dataset: str = "products") -> DataFrame:
    """A Parquet dataset read by path with the schema stored in its files."""
    return spark.read.parquet(table_path(source_root, dataset))


TABLE_SCAN_SQL = "SELECT * FROM sellers"


def table_scan(spark: SparkSession, source_root: str, dataset: str = "sellers", database: str = "lake") -> DataFrame:
    """A dataset registered as an external table, then opened by qualified name."""
    catalog.ensure_database(spark, database)
    name = catalog.register_parquet_table(spark, database, f"{dataset}_pqt", table_path(source_root, dataset))
    return spark.table(name)


SELECT_ALL_SQL = "SELECT * FROM customers"


def select_all(spark: SparkSession, source_root: str) -> DataFrame:
    return basic.select_all(read_table(spark, source_root, "customers"))


FILTER_CONJUNCTION_SQL = "SELECT * FROM customers WHERE customer_state = 'SP' AND customer_city = 'sao paulo'"


def filter_conjunction(
    spark: SparkSession, source_root: str, state: str = "SP", city: str = "sao paulo"
) -> DataFrame:
    return basic.filter_conjunction(read_table(spark, source_root, "customers"), {"customer_state": state, "customer_city": city})


COUNT_ROWS_SQL = "SELECT COUNT(*) AS n_rows FROM order_items"


def count_rows(spark: SparkSession, source_root: str, dataset: str = "order_items") -> DataFrame:
    return basic.count_rows(read_table(spark, source_root, dataset), "n_rows")


PARQUET_OVERWRITE_SQL = "SELECT * FROM customers WHERE customer_state = 'SP'"


def parquet_overwrite(spark: SparkSession, source_root: str, state: str = "SP", target: str | None = None) -> DataFrame:
    """Write all customers, overwrite the same path with one state, read back."""
    path = target or f"{fresh_dir(spark, 'overwrite')}/customers.parquet"
    customers = read_table(spark, source_root, "customers")
    write_parquet(customers, path, sources=[table_path(source_root, "customers")])
    write_parquet(customers.where(F.col("customer_state") == state), path, sources=[table_path(source_root, "customers")])
    return spark.read.parquet(path)


REFRESH_TABLE_SQL = "SELECT * FROM customers WHERE customer_state = 'RJ'"


def refresh_table(spark: SparkSession, source_root: str, state: str = "RJ", database: str = "lake") -> DataFrame:
    """Read a table, rewrite its files, refresh it, and read it again.

    Without the refresh Spark would keep the first read's file listing and
    fail on the removed files.
    """
    catalog.ensure_database(spark, database)
    path = f"{fresh_dir(spark, 'refresh')}/customers.parquet"
    customers = read_table(spark, source_root, "customers")
    source = [table_path(source_root, "customers")]
    write_parquet(customers, path, sources=source)
    table = unique_name("customers_refresh")
    name = catalog.register_parquet_table(spark, database, table, path)
    spark.table(name).count()
    write_parquet(customers.where(F.col("customer_state") == state), path, sources=source)
    catalog.refresh_table(spark, database, table)
    return spark.table(name)


CREATE_DATABASE_SQL = "SELECT * FROM category_translation"


def create_database(spark: SparkSession, source_root: str) -> DataFrame:
    """Create a database, add a table, create the database again, read the table."""
    database = unique_name("lake")
    catalog.ensure_database(spark, database)
    name = catalog.register_parquet_table(
        spark, database, "category_translation_pqt", table_path(source_root, "category_translation")
    )
    catalog.ensure_database(spark, database)
    return spark.table(name)
