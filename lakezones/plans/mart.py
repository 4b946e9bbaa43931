"""The curated sales mart: order lines with customer, seller, product and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones import catalog
from lakezones.functions.text import clean_state
from lakezones.operators import marketplace as M
from lakezones.session import read_table, shared_root, table_path
from lakezones.sources.sinks import write_parquet

SOURCES = ("order_items", "purchase_orders", "customers", "sellers", "products", "category_translation")

SALES_MART_SQL = """
WITH lines AS (
  SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items
), current_orders AS (
  SELECT order_id, arg_max(order_status, updated_at) AS order_status, arg_max(customer_id, updated_at) AS customer_id,
         arg_max(order_purchase_timestamp, updated_at)::DATE AS purchase_date
  FROM purchase_orders GROUP BY order_id
), people AS (
  SELECT customer_id, MIN(customer_unique_id) AS customer_unique_id, MIN(UPPER(TRIM(customer_state))) AS customer_state
  FROM customers GROUP BY customer_id
), shops AS (
  SELECT seller_id, MIN(seller_state) AS seller_state FROM sellers GROUP BY seller_id
), goods AS (
  SELECT product_id, MIN(product_category_name_english) AS category
  FROM products LEFT JOIN category_translation USING (product_category_name) GROUP BY product_id
)
SELECT l.order_id, l.order_item_id, o.purchase_date, o.order_status, c.customer_unique_id, c.customer_state,
       l.seller_id, s.seller_state, l.product_id, g.category, l.price, l.freight_value
FROM lines l
LEFT JOIN current_orders o ON l.order_id = o.order_id
LEFT JOIN people c ON o.customer_id = c.customer_id
LEFT JOIN shops s ON l.seller_id = s.seller_id
LEFT JOIN goods g ON l.product_id = g.product_id
"""


def sales_facts(order_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """One row per order line, with its order's current status, buyer account and purchase date."""
    orders = M.current_orders(purchase_orders).select(
        "order_id", "order_status", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_date")
    )
    lines = M.items(order_items, "product_id", "seller_id", "price", "freight_value")
    return lines.join(orders, "order_id", "left")


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer_id: its smallest person id and cleaned state."""
    return _by_key(
        customers,
        "customer_id",
        F.min("customer_unique_id").alias("customer_unique_id"),
        F.min(clean_state("customer_state")).alias("customer_state"),
    )


def seller_dimension(sellers: DataFrame) -> DataFrame:
    """One row per seller_id."""
    return _by_key(sellers, "seller_id", F.min("seller_state").alias("seller_state"))


def product_dimension(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """One row per product_id with its English category, null if it has none."""
    named = M.english_categories(products, category_translation)
    return _by_key(named, "product_id", F.min("category").alias("category"))


def date_dimension(facts: DataFrame) -> DataFrame:
    """One row per day of purchase with the parts that reports group by."""
    day = F.col("purchase_date")
    return (
        facts.where(day.isNotNull())
        .select(day)
        .distinct()
        .select(
            day,
            F.year(day).alias("year"),
            F.quarter(day).alias("quarter"),
            F.month(day).alias("month"),
            F.dayofweek(day).alias("weekday"),
        )
    )


def _by_key(rows: DataFrame, key: str, *values) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*values)


def build_sales_mart(spark: SparkSession, source_root: str, folder: str, database: str) -> dict[str, str]:
    """Write the mart's five tables under ``folder`` and register them in ``database``.

    A rerun replaces them.  Facts are dealt out by ranges of the purchase date,
    so reports on a few days open few files; the order id in the range key lets
    a busy day spread over several files.  Returns each table's qualified name.
    """
    sources = {name: read_table(spark, source_root, name) for name in SOURCES}
    paths = [table_path(source_root, name) for name in SOURCES]
    catalog.ensure_database(spark, database)

    def publish(table: str, rows: DataFrame) -> str:
        write_parquet(rows, f"{folder}/{table}.parquet", sources=paths)
        name = catalog.register_parquet_table(spark, database, table, f"{folder}/{table}.parquet")
        catalog.refresh_table(spark, database, table)
        return name

    facts = sales_facts(sources["order_items"], sources["purchase_orders"])
    names = {"sales_facts": publish("sales_facts", facts.repartitionByRange("purchase_date", "order_id"))}
    dimensions = {
        "dim_customer": customer_dimension(sources["customers"]),
        "dim_seller": seller_dimension(sources["sellers"]),
        "dim_product": product_dimension(sources["products"], sources["category_translation"]),
        "dim_date": date_dimension(spark.table(names["sales_facts"])),
    }
    return names | {table: publish(table, rows) for table, rows in dimensions.items()}


def sales_lines(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """The facts with the attributes of their dimensions, read from the mart's tables.

    The stored dimensions have a known size, so Spark broadcasts the small ones
    and leaves a hot seller's lines where they are.
    """
    return (
        spark.table(names["sales_facts"])
        .join(spark.table(names["dim_customer"]), "customer_id", "left")
        .join(spark.table(names["dim_seller"]), "seller_id", "left")
        .join(spark.table(names["dim_product"]), "product_id", "left")
        .join(spark.table(names["dim_date"]), "purchase_date", "left")
        .select(
            "order_id", "order_item_id", "purchase_date", "order_status", "customer_unique_id", "customer_state",
            "seller_id", "seller_state", "product_id", "category", "price", "freight_value",
        )
    )


def sales_mart(spark: SparkSession, source_root: str, database: str = "lake") -> DataFrame:
    """Build the mart from the raw tables, in place of an earlier one, and return its order lines."""
    folder = f"{shared_root(spark)}/lakezones/curated/{database}-mart"
    return sales_lines(spark, build_sales_mart(spark, source_root, folder, database))
