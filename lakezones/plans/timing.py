"""Reports on what was true at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.operators import marketplace as M
from lakezones.operators.timelines import as_of, peak_overlap
from lakezones.session import read_table

REVIEW_TIME_ORDER_STATUS_SQL = """
SELECT r.review_id, r.order_id, s.order_status, s.updated_at AS status_since
FROM (SELECT DISTINCT review_id, order_id, review_creation_date FROM order_reviews) r
LEFT JOIN (SELECT DISTINCT order_id, order_status, updated_at FROM purchase_orders) s
  ON s.order_id = r.order_id AND s.updated_at <= r.review_creation_date
QUALIFY row_number() OVER (PARTITION BY r.review_id, r.order_id ORDER BY s.updated_at DESC NULLS LAST) = 1
"""


def status_at_review(order_reviews: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """The status each reviewed order had when the review was written.

    It tells complaints about waiting from complaints about the goods.  When a
    snapshot arrived doesn't matter, only since when it was true.
    """
    written = M.reviews(order_reviews, "review_creation_date")
    statuses = purchase_orders.select("order_id", "order_status", F.col("updated_at").alias("status_since")).distinct()
    return as_of(written, statuses, "order_id", "review_creation_date", "status_since").drop("review_creation_date")


def review_time_order_status(spark: SparkSession, source_root: str) -> DataFrame:
    tables = (read_table(spark, source_root, name) for name in ("order_reviews", "purchase_orders"))
    return status_at_review(*tables)


SELLER_PEAK_OPEN_ORDERS_SQL = """
WITH cur AS (
  SELECT * FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), spans AS (
  SELECT i.seller_id, c.order_purchase_timestamp AS s, c.order_delivered_customer_date AS e
  FROM (SELECT DISTINCT seller_id, order_id FROM order_items) i JOIN cur c USING (order_id)
  WHERE c.order_delivered_customer_date > c.order_purchase_timestamp
), at_starts AS (
  SELECT a.seller_id, a.s AS peak_at, COUNT(*) AS max_open
  FROM (SELECT DISTINCT seller_id, s FROM spans) a
  JOIN spans b ON b.seller_id = a.seller_id AND b.s <= a.s AND b.e > a.s
  GROUP BY 1, 2
)
SELECT seller_id, max_open, peak_at FROM at_starts
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY max_open DESC, peak_at) = 1
"""


def open_orders_peak(order_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """The most orders each seller had between purchase and delivery at once, and when that was first so."""
    spans = M.current_orders(purchase_orders).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date"
    )
    sold = order_items.select("seller_id", "order_id").distinct().join(spans, "order_id")
    return peak_overlap(sold, "seller_id", "order_purchase_timestamp", "order_delivered_customer_date")


def seller_peak_open_orders(spark: SparkSession, source_root: str) -> DataFrame:
    return open_orders_peak(*(read_table(spark, source_root, name) for name in ("order_items", "purchase_orders")))
