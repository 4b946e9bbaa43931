"""Sales by buyer state, category and quarter with every subtotal, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.money import exact_sum
from lakezones.operators import marketplace as M
from lakezones.session import read_table

DIMENSIONS = {"state": "all_states", "category": "all_categories", "quarter": "all_quarters"}

SALES_CUBE_SQL = """
WITH cur AS (
  SELECT order_id, customer_id, date_trunc('quarter', order_purchase_timestamp)::DATE AS quarter FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), people AS (
  SELECT customer_id, MIN(customer_unique_id) AS buyer, MIN(upper(trim(customer_state))) AS state FROM customers GROUP BY 1
), lines AS (
  SELECT p.state, t.product_category_name_english AS category, c.quarter, i.price, p.buyer
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items) i
  LEFT JOIN cur c USING (order_id) LEFT JOIN people p USING (customer_id)
  LEFT JOIN products d USING (product_id) LEFT JOIN category_translation t USING (product_category_name)
)
SELECT state, category, quarter, GROUPING(state) = 1 AS all_states, GROUPING(category) = 1 AS all_categories,
       GROUPING(quarter) = 1 AS all_quarters, COUNT(*) AS n_items, COALESCE(SUM(price), 0.0) AS revenue,
       COUNT(DISTINCT buyer) AS n_buyers
FROM lines GROUP BY CUBE (state, category, quarter)
"""


def order_lines(
    order_items: DataFrame, purchase_orders: DataFrame, customers: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """(state, category, quarter, buyer, price) of every order line; what a missing link would give is null."""
    quarter = F.trunc("order_purchase_timestamp", "quarter").alias("quarter")
    orders = M.current_orders(purchase_orders).select("order_id", "customer_id", quarter)
    buyers = orders.join(M.customer_people(customers), "customer_id", "left")
    categories = M.english_categories(products, translation).select("product_id", "category")
    return (
        M.items(order_items, "product_id", "price")
        .join(buyers, "order_id", "left")
        .join(categories, "product_id", "left")
        .select(*DIMENSIONS, "buyer", "price")
    )


def cube(lines: DataFrame) -> DataFrame:
    """Items, revenue and distinct buyers of every combination of the dimensions, and of every subtotal.

    ``all_states``, ``all_categories`` and ``all_quarters`` tell a dimension that
    is summed over from one whose value is null.  Lines are first summed per
    buyer, so the subtotals multiply those sums and not the lines.
    """
    per_buyer = lines.groupBy(*DIMENSIONS, "buyer").agg(
        F.count(F.lit(1)).alias("n_items"), F.coalesce(exact_sum("price"), F.lit(0)).alias("revenue")
    )
    return per_buyer.cube(*DIMENSIONS).agg(
        *[(F.grouping(name) == 1).alias(summed) for name, summed in DIMENSIONS.items()],
        F.sum("n_items").alias("n_items"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.count_distinct("buyer").alias("n_buyers"),
    )


def sales_cube(spark: SparkSession, source_root: str) -> DataFrame:
    names = ("order_items", "purchase_orders", "customers", "products", "category_translation")
    return cube(order_lines(*(read_table(spark, source_root, name) for name in names)))
