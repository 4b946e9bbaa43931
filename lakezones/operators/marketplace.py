"""Building blocks shared by the marketplace reports.

Each function takes source DataFrames and returns a narrow, deduplicated
relation; reports compose them and aggregate.  Aggregations run before joins
wherever the grain allows it, so hot keys (one seller holds a tenth of all
items) are reduced map-side instead of being shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakezones.functions.text import clean_state
from lakezones.operators.snapshots import distinct_on_keys, latest_per_key

ORDER_KEY = ["order_id"]
ITEM_KEY = ["order_id", "order_item_id"]
PAYMENT_KEY = ["order_id", "payment_sequential"]
REVIEW_KEY = ["review_id", "order_id"]


def current_orders(purchase_orders: DataFrame) -> DataFrame:
    """The current snapshot of each order: the row with the greatest updated_at."""
    return latest_per_key(purchase_orders, ORDER_KEY, "updated_at")


def delivered_orders(purchase_orders: DataFrame) -> DataFrame:
    """Current orders with status delivered and a delivery time."""
    cur = current_orders(purchase_orders)
    return cur.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )


def is_late(delivered: str = "order_delivered_customer_date", estimated: str = "order_estimated_delivery_date"):
    """Delivered after the end of the estimated day."""
    return F.col(delivered) > F.col(estimated) + F.expr("INTERVAL 24 HOURS")


def items(order_items: DataFrame, *columns: str) -> DataFrame:
    """One row per (order_id, order_item_id), optionally only some columns."""
    return distinct_on_keys(order_items, ITEM_KEY, columns)


def payments(order_payments: DataFrame, *columns: str) -> DataFrame:
    return distinct_on_keys(order_payments, PAYMENT_KEY, columns)


def reviews(order_reviews: DataFrame, *columns: str) -> DataFrame:
    return distinct_on_keys(order_reviews, REVIEW_KEY, columns)


def order_customers(purchase_orders: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_id) links of the change feed."""
    return purchase_orders.select("order_id", "customer_id").distinct()


def customer_state_rows(customers: DataFrame, *extra: str) -> DataFrame:
    """Per customer_id each distinct non-null cleaned state, else one NULL row.

    Joining an entity to this on customer_id (left) makes it count once under
    every distinct non-null state of its customer, and under NULL when the
    customer has no state or no row.  ``extra`` columns (such as
    customer_unique_id) are carried along with the rows they come from.
    """
    # Distinct first: repeated rows of one customer collapse map-side, so the
    # per-customer window sees a handful of rows even for a hot customer.
    rows = customers.select("customer_id", *extra, clean_state("customer_state").alias("state")).distinct()
    flagged = rows.withColumn(
        "_n_states", F.count("state").over(Window.partitionBy("customer_id"))
    )
    return (
        flagged.where(F.col("state").isNotNull() | (F.col("_n_states") == 0))
        .select("customer_id", "state", *extra)
        .distinct()
    )


def order_states(purchase_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, state): every distinct non-null state of the order's customer, else NULL."""
    links = order_customers(purchase_orders)
    return (
        links.join(customer_state_rows(customers), "customer_id", "left")
        .select("order_id", "state")
        .distinct()
    )


def english_categories(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """(product_id, product_category_name, category) with the English name or NULL.

    The translation is a fixed lookup of a few dozen rows; Spark broadcasts it
    from its measured size.
    """
    translation = category_translation.select("product_category_name", "product_category_name_english")
    return (
        products.select("product_id", "product_category_name")
        .join(translation, "product_category_name", "left")
        .select(
            "product_id",
            "product_category_name",
            F.col("product_category_name_english").alias("category"),
        )
    )


def person_orders(purchase_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_unique_id, order_id) through the order's customer_id."""
    people = customers.select("customer_id", "customer_unique_id").distinct()
    return order_customers(purchase_orders).join(people, "customer_id").select(
        "customer_unique_id", "order_id"
    ).distinct()


def customer_people(customers: DataFrame) -> DataFrame:
    """(customer_id, buyer, state): one row per account, with the smallest person and cleaned state of its rows."""
    return customers.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("buyer"), F.min(clean_state("customer_state")).alias("state")
    )
