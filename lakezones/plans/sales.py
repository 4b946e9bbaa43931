"""Item, seller, product and category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.functions.money import exact_sum
from lakezones.functions.time import month_of
from lakezones.operators import marketplace as M
from lakezones.operators.ranks import numbered
from lakezones.session import read_table

_CURRENT = """cur AS (
  SELECT * FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)"""
_CUSTOMER_STATES = """cst AS (
  SELECT DISTINCT customer_id, state FROM (
    SELECT customer_id, upper(trim(customer_state)) AS state,
           COUNT(upper(trim(customer_state))) OVER (PARTITION BY customer_id) AS n_states
    FROM customers)
  WHERE state IS NOT NULL OR n_states = 0
)"""
_ORDER_STATES = """ost AS (
  SELECT DISTINCT o.order_id, cst.state
  FROM (SELECT DISTINCT order_id, customer_id FROM purchase_orders) o
  LEFT JOIN cst ON o.customer_id = cst.customer_id
)"""
_ITEMS = "it AS (SELECT DISTINCT * FROM order_items)"


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


ORDER_ITEMS_DEDUP_SQL = "SELECT DISTINCT * FROM order_items"


def order_items_dedup(spark: SparkSession, source_root: str) -> DataFrame:
    return M.items(read_table(spark, source_root, "order_items"))


ITEMS_PER_ORDER_HISTOGRAM_SQL = f"""
WITH {_ITEMS}, per AS (SELECT order_id, COUNT(*) AS n_items FROM it GROUP BY order_id)
SELECT n_items, COUNT(*) AS n_orders FROM per GROUP BY n_items
"""


def items_per_order_histogram(spark: SparkSession, source_root: str) -> DataFrame:
    per = M.items(read_table(spark, source_root, "order_items"), "order_item_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items")
    )
    return per.groupBy("n_items").agg(F.count(F.lit(1)).alias("n_orders"))


REVENUE_BY_CATEGORY_SQL = f"""
WITH {_ITEMS}
SELECT t.product_category_name_english AS category, COUNT(*) AS n_items,
       COALESCE(SUM(it.price), 0.0) AS revenue, SUM(it.freight_value) AS freight
FROM it LEFT JOIN products p ON it.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1
"""


def revenue_by_category_of(order_items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    # Sum per product first: the product join then meets one row per product.
    per_product = (
        M.items(order_items, "product_id", "price", "freight_value")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("price").alias("p"),
            F.sum("freight_value").alias("f"),
        )
    )
    cats = M.english_categories(products, translation).select("product_id", "category")
    return (
        per_product.join(cats, "product_id", "left")
        .groupBy("category")
        .agg(
            F.sum("n").alias("n_items"),
            F.coalesce(F.sum("p"), F.lit(0.0)).alias("revenue"),
            F.sum("f").alias("freight"),
        )
    )


def revenue_by_category(spark: SparkSession, source_root: str) -> DataFrame:
    return revenue_by_category_of(*_t(spark, source_root, "order_items", "products", "category_translation"))


UNTRANSLATED_CATEGORIES_SQL = f"""
WITH {_ITEMS},
cats AS (
  SELECT DISTINCT p.product_category_name FROM products p
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_category_name IS NOT NULL AND t.product_category_name_english IS NULL
)
SELECT c.product_category_name,
       (SELECT COUNT(*) FROM products p WHERE p.product_category_name = c.product_category_name) AS n_products,
       (SELECT COUNT(*) FROM it JOIN products p ON it.product_id = p.product_id
         WHERE p.product_category_name = c.product_category_name) AS n_items
FROM cats c
"""


def untranslated_categories_of(products: DataFrame, translation: DataFrame, order_items: DataFrame) -> DataFrame:
    cats = M.english_categories(products, translation)
    missing = cats.where(F.col("product_category_name").isNotNull() & F.col("category").isNull())
    per_product = M.items(order_items, "product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        missing.join(per_product, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_items"),
        )
    )


def untranslated_categories(spark: SparkSession, source_root: str) -> DataFrame:
    return untranslated_categories_of(*_t(spark, source_root, "products", "category_translation", "order_items"))


TOP_SELLERS_BY_REVENUE_SQL = f"""
WITH {_ITEMS},
s AS (SELECT seller_id, SUM(price) AS revenue, COUNT(DISTINCT order_id) AS n_orders FROM it GROUP BY seller_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, s.seller_id) AS INTEGER) AS rank,
       s.seller_id, se.seller_state, s.revenue, s.n_orders
FROM s LEFT JOIN sellers se ON s.seller_id = se.seller_id
ORDER BY revenue DESC NULLS LAST, s.seller_id LIMIT 10
"""


def top_sellers(order_items: DataFrame, sellers: DataFrame, k: int = 10) -> DataFrame:
    """Top-k sellers by revenue; the ranking runs over k rows only."""
    per_seller = (
        M.items(order_items, "seller_id", "price")
        .groupBy("seller_id")
        .agg(exact_sum("price").alias("revenue"), F.countDistinct("order_id").alias("n_orders"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()]
    top = per_seller.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "rank", "seller_id", "seller_state", F.col("revenue").cast("double").alias("revenue"), "n_orders"
    )


def top_sellers_by_revenue(spark: SparkSession, source_root: str, k: int = 10) -> DataFrame:
    return top_sellers(*_t(spark, source_root, "order_items", "sellers"), k=k)


TOP_PRODUCTS_BY_UNITS_SQL = f"""
WITH {_ITEMS},
u AS (SELECT product_id, COUNT(*) AS units FROM it GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY units DESC, u.product_id) AS INTEGER) AS rank,
       u.product_id, p.product_category_name, u.units
FROM u LEFT JOIN products p ON u.product_id = p.product_id
ORDER BY units DESC, u.product_id LIMIT 20
"""


def top_products(order_items: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    units = M.items(order_items, "product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))
    order = [F.col("units").desc(), F.col("product_id").asc()]
    top = units.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(products.select("product_id", "product_category_name"), "product_id", "left").select(
        "rank", "product_id", "product_category_name", "units"
    )


def top_products_by_units(spark: SparkSession, source_root: str, k: int = 20) -> DataFrame:
    return top_products(*_t(spark, source_root, "order_items", "products"), k=k)


SELLER_MONTHLY_REVENUE_SQL = f"""
WITH {_ITEMS},
om AS (SELECT DISTINCT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month FROM purchase_orders)
SELECT it.seller_id, om.month, COUNT(*) AS n_items, COALESCE(SUM(it.price), 0.0) AS revenue
FROM it JOIN om ON it.order_id = om.order_id GROUP BY 1, 2
"""


def seller_month_revenue(order_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    months = purchase_orders.select("order_id", month_of("order_purchase_timestamp").alias("month")).distinct()
    return (
        M.items(order_items, "seller_id", "price")
        .join(months, "order_id")
        .groupBy("seller_id", "month")
        .agg(F.count(F.lit(1)).alias("n_items"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    )


def seller_monthly_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    return seller_month_revenue(*_t(spark, source_root, "order_items", "purchase_orders"))


SELLER_RANK_WITHIN_STATE_SQL = f"""
WITH {_ITEMS},
r AS (SELECT seller_id, COALESCE(SUM(price), 0.0) AS revenue FROM it GROUP BY seller_id)
SELECT r.seller_id, s.seller_state, r.revenue,
       CAST(dense_rank() OVER (PARTITION BY s.seller_state ORDER BY r.revenue DESC) AS INTEGER) AS state_rank
FROM r JOIN sellers s ON r.seller_id = s.seller_id
"""


def seller_state_rank(order_items: DataFrame, sellers: DataFrame) -> DataFrame:
    revenue = (
        M.items(order_items, "seller_id", "price")
        .groupBy("seller_id")
        .agg(F.coalesce(exact_sum("price"), F.lit(0)).alias("revenue"))
    )
    # Ranks are places among a state's distinct revenues, found over ranges of
    # them, so the sellers of a large state aren't sorted by one task.
    in_state = revenue.join(sellers.select("seller_id", "seller_state"), "seller_id").withColumn(
        "state_key", F.coalesce(F.concat(F.lit("="), "seller_state"), F.lit(""))
    )
    places = numbered(in_state.select("state_key", "revenue").distinct(), "state_key", [F.col("revenue").desc()], "place")
    return in_state.join(places, ["state_key", "revenue"]).select(
        "seller_id",
        "seller_state",
        F.col("revenue").cast("double").alias("revenue"),
        (F.col("place") + 1).cast("int").alias("state_rank"),
    )


def seller_rank_within_state(spark: SparkSession, source_root: str) -> DataFrame:
    return seller_state_rank(*_t(spark, source_root, "order_items", "sellers"))


SELLER_CUSTOMER_STATE_FLOWS_SQL = f"""
WITH {_ITEMS}, {_CUSTOMER_STATES}, {_ORDER_STATES},
x AS (
  SELECT DISTINCT it.order_id, it.order_item_id, it.price, s.seller_state, ost.state AS customer_state
  FROM it LEFT JOIN sellers s ON it.seller_id = s.seller_id
  LEFT JOIN ost ON it.order_id = ost.order_id
)
SELECT seller_state, customer_state, COUNT(*) AS n_items, COALESCE(SUM(price), 0.0) AS revenue
FROM x GROUP BY 1, 2
"""


def state_flows(order_items: DataFrame, sellers: DataFrame, purchase_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Items and revenue from seller state to buyer state.

    Items are first summed per (order, seller); joined to the order's buyer
    states; summed per (seller, buyer state) -- a small relation -- and only
    then joined to sellers, so the hot seller never meets a skewed join.
    """
    per_order_seller = (
        M.items(order_items, "seller_id", "price")
        .groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"))
    )
    states = M.order_states(purchase_orders, customers).withColumnRenamed("state", "customer_state")
    per_seller = (
        per_order_seller.join(states, "order_id", "left")
        .groupBy("seller_id", "customer_state")
        .agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    )
    return (
        per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(F.sum("n").cast("bigint").alias("n_items"), F.coalesce(F.sum("p"), F.lit(0.0)).alias("revenue"))
    )


def seller_customer_state_flows(spark: SparkSession, source_root: str) -> DataFrame:
    return state_flows(*_t(spark, source_root, "order_items", "sellers", "purchase_orders", "customers"))


FREIGHT_SHARE_BY_STATE_SQL = f"""
WITH {_ITEMS}, {_CUSTOMER_STATES}, {_ORDER_STATES},
x AS (
  SELECT DISTINCT it.order_id, it.order_item_id, it.price, it.freight_value, ost.state
  FROM it LEFT JOIN ost ON it.order_id = ost.order_id WHERE it.price IS NOT NULL
)
SELECT state, SUM(price) AS price_total, SUM(freight_value) AS freight_total,
       CASE WHEN SUM(price) = 0 THEN NULL ELSE SUM(freight_value) / SUM(price) END AS freight_share
FROM x GROUP BY state
"""


def freight_share(order_items: DataFrame, purchase_orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_order = (
        M.items(order_items, "price", "freight_value")
        .where(F.col("price").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("price").alias("p"), F.sum("freight_value").alias("f"))
    )
    states = M.order_states(purchase_orders, customers)
    out = per_order.join(states, "order_id", "left").groupBy("state").agg(
        F.sum("p").alias("price_total"), F.sum("f").alias("freight_total")
    )
    return out.withColumn(
        "freight_share", F.when(F.col("price_total") != 0, F.col("freight_total") / F.col("price_total"))
    )


def freight_share_by_state(spark: SparkSession, source_root: str) -> DataFrame:
    return freight_share(*_t(spark, source_root, "order_items", "purchase_orders", "customers"))


DAILY_GMV_RUNNING_TOTAL_SQL = f"""
WITH {_ITEMS},
od AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS day FROM purchase_orders),
d AS (SELECT od.day, SUM(COALESCE(it.price, 0) + it.freight_value) AS gmv
      FROM it JOIN od ON it.order_id = od.order_id GROUP BY od.day)
SELECT day, gmv, SUM(gmv) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_gmv
FROM d
"""


def daily_gmv(order_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Daily value and its running total.

    The running sum is a window over the daily rows -- one per calendar day,
    a few thousand at most -- so its single ordered partition stays small.
    """
    days = purchase_orders.select("order_id", F.to_date("order_purchase_timestamp").alias("day")).distinct()
    per_order = (
        M.items(order_items, "price", "freight_value")
        .groupBy("order_id")
        .agg(F.sum(F.coalesce("price", F.lit(0.0)) + F.col("freight_value")).alias("v"))
    )
    daily = per_order.join(days, "order_id").groupBy("day").agg(F.sum("v").alias("gmv"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "gmv", F.sum("gmv").over(running).alias("running_gmv"))


def daily_gmv_running_total(spark: SparkSession, source_root: str) -> DataFrame:
    return daily_gmv(*_t(spark, source_root, "order_items", "purchase_orders"))


CATEGORY_PAIR_BASKETS_SQL = f"""
WITH {_ITEMS},
oc AS (
  SELECT DISTINCT it.order_id, t.product_category_name_english AS c
  FROM it JOIN products p ON it.product_id = p.product_id
  JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE t.product_category_name_english IS NOT NULL
)
SELECT a.c AS category_a, b.c AS category_b, COUNT(*) AS n_orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c < b.c
GROUP BY 1, 2
"""


def category_pairs(order_items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Orders holding two different English categories together.

    Each order is first reduced to its distinct categories; the English names
    come from a fixed lookup of a few dozen rows, so an order contributes at
    most that many rows and a bounded number of pairs, however many items it has.
    """
    cats = M.english_categories(products, translation).where(F.col("category").isNotNull())
    order_cats = (
        M.items(order_items, "product_id")
        .join(cats.select("product_id", "category"), "product_id")
        .select("order_id", "category")
        .distinct()
    )
    a = order_cats.select("order_id", F.col("category").alias("category_a"))
    b = order_cats.select("order_id", F.col("category").alias("category_b"))
    pairs = a.join(b, "order_id").where(F.col("category_a") < F.col("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("n_orders"))


def category_pair_baskets(spark: SparkSession, source_root: str) -> DataFrame:
    return category_pairs(*_t(spark, source_root, "order_items", "products", "category_translation"))


LATE_DELIVERY_RATE_BY_SELLER_STATE_SQL = f"""
WITH {_CURRENT},
d AS (SELECT order_id,
             order_delivered_customer_date > order_estimated_delivery_date + INTERVAL 24 HOUR AS late
      FROM cur WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
os AS (SELECT DISTINCT it.order_id, s.seller_state FROM order_items it LEFT JOIN sellers s ON it.seller_id = s.seller_id)
SELECT os.seller_state, COUNT(*) AS n_orders, COUNT(*) FILTER (WHERE d.late) AS n_late,
       (COUNT(*) FILTER (WHERE d.late)) / COUNT(*) AS late_rate
FROM d JOIN os ON d.order_id = os.order_id GROUP BY 1
"""


def late_rate_by_seller_state(purchase_orders: DataFrame, order_items: DataFrame, sellers: DataFrame) -> DataFrame:
    delivered = M.delivered_orders(purchase_orders).select("order_id", M.is_late().alias("late"))
    order_sellers = order_items.select("order_id", "seller_id").distinct()
    order_state = (
        order_sellers.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select("order_id", "seller_state")
        .distinct()
    )
    out = delivered.join(order_state, "order_id").groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count(F.when(F.col("late"), 1)).alias("n_late")
    )
    return out.withColumn("late_rate", F.col("n_late") / F.col("n_orders"))


def late_delivery_rate_by_seller_state(spark: SparkSession, source_root: str) -> DataFrame:
    return late_rate_by_seller_state(*_t(spark, source_root, "purchase_orders", "order_items", "sellers"))


SELLER_SCORECARD_SQL = f"""
WITH {_ITEMS}, {_CURRENT},
so AS (SELECT DISTINCT seller_id, order_id FROM it),
rev AS (SELECT seller_id, COUNT(DISTINCT order_id) AS n_orders, COALESCE(SUM(price), 0.0) AS revenue FROM it GROUP BY 1),
d AS (SELECT order_id,
             order_delivered_customer_date > order_estimated_delivery_date + INTERVAL 24 HOUR AS late
      FROM cur WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
dl AS (SELECT so.seller_id, COUNT(*) AS n_delivered, COUNT(*) FILTER (WHERE d.late) AS n_late
       FROM so JOIN d ON so.order_id = d.order_id GROUP BY 1),
rv AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews),
sc AS (SELECT so.seller_id, AVG(rv.review_score) AS avg_score FROM so JOIN rv ON so.order_id = rv.order_id GROUP BY 1)
SELECT s.seller_id, COALESCE(rev.n_orders, 0) AS n_orders, COALESCE(rev.revenue, 0.0) AS revenue,
       COALESCE(dl.n_delivered, 0) AS n_delivered, COALESCE(dl.n_late, 0) AS n_late, sc.avg_score
FROM sellers s LEFT JOIN rev ON s.seller_id = rev.seller_id
LEFT JOIN dl ON s.seller_id = dl.seller_id LEFT JOIN sc ON s.seller_id = sc.seller_id
"""


def scorecard(order_items: DataFrame, purchase_orders: DataFrame, order_reviews: DataFrame, sellers: DataFrame) -> DataFrame:
    it = M.items(order_items, "seller_id", "price")
    seller_orders = it.select("seller_id", "order_id").distinct()
    revenue = it.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("n_orders"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    )
    delivered = M.delivered_orders(purchase_orders).select("order_id", M.is_late().alias("late"))
    deliveries = seller_orders.join(delivered, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_delivered"), F.count(F.when(F.col("late"), 1)).alias("n_late")
    )
    # Scores summed per order first, so each seller-order link meets one row.
    per_order_scores = (
        M.reviews(order_reviews, "review_score")
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    scores = seller_orders.join(per_order_scores, "order_id").groupBy("seller_id").agg(
        (F.sum("s") / F.sum("n")).alias("avg_score")
    )
    return (
        sellers.select("seller_id")
        .join(revenue, "seller_id", "left")
        .join(deliveries, "seller_id", "left")
        .join(scores, "seller_id", "left")
        .select(
            "seller_id",
            F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.coalesce("n_delivered", F.lit(0)).cast("bigint").alias("n_delivered"),
            F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
            F.col("avg_score").cast("double").alias("avg_score"),
        )
    )


def seller_scorecard(spark: SparkSession, source_root: str) -> DataFrame:
    return scorecard(*_t(spark, source_root, "order_items", "purchase_orders", "order_reviews", "sellers"))


CUSTOMER_STATE_LATE_RATE_SQL = f"""
WITH {_CURRENT}, {_CUSTOMER_STATES},
d AS (SELECT order_id, customer_id,
             order_delivered_customer_date > order_estimated_delivery_date + INTERVAL 24 HOUR AS late
      FROM cur WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
x AS (SELECT DISTINCT d.order_id, d.late, cst.state FROM d LEFT JOIN cst ON d.customer_id = cst.customer_id)
SELECT state, COUNT(*) AS n_orders, COUNT(*) FILTER (WHERE late) AS n_late,
       (COUNT(*) FILTER (WHERE late)) / COUNT(*) AS late_rate
FROM x GROUP BY state
"""


def late_rate_by_customer_state(purchase_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of delivered orders arriving after the estimated day, per buyer state."""
    delivered = M.delivered_orders(purchase_orders).select("order_id", "customer_id", M.is_late().alias("late"))
    rows = (
        delivered.join(M.customer_state_rows(customers), "customer_id", "left")
        .select("order_id", "late", "state")
        .distinct()
    )
    out = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count(F.when(F.col("late"), 1)).alias("n_late")
    )
    return out.withColumn("late_rate", F.col("n_late") / F.col("n_orders"))


def customer_state_late_rate(spark: SparkSession, source_root: str) -> DataFrame:
    return late_rate_by_customer_state(*_t(spark, source_root, "purchase_orders", "customers"))


CATEGORY_FREIGHT_PER_KG_SQL = f"""
WITH {_ITEMS}
SELECT t.product_category_name_english AS category, COUNT(*) AS n_items,
       SUM(it.freight_value) AS freight_total, SUM(p.product_weight_g) / 1000.0 AS weight_kg,
       SUM(it.freight_value) / (SUM(p.product_weight_g) / 1000.0) AS freight_per_kg
FROM it JOIN products p ON it.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
WHERE p.product_weight_g > 0
GROUP BY 1
"""


def freight_per_kg(order_items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Freight paid per kilogram shipped, per English category (NULL if unknown).

    Items of products without a positive weight are left out.  Items are
    summed per product before meeting the product table.
    """
    per_product = (
        M.items(order_items, "product_id", "freight_value")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("freight_value").alias("f"))
    )
    weights = products.where(F.col("product_weight_g") > 0).select("product_id", "product_weight_g")
    cats = M.english_categories(products, translation).select("product_id", "category")
    rows = per_product.join(weights, "product_id").join(cats, "product_id", "left")
    out = rows.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("n_items"),
        F.sum("f").alias("freight_total"),
        (F.sum(F.col("product_weight_g") * F.col("n")) / 1000.0).alias("weight_kg"),
    )
    return out.withColumn("freight_per_kg", F.col("freight_total") / F.col("weight_kg"))


def category_freight_per_kg(spark: SparkSession, source_root: str) -> DataFrame:
    return freight_per_kg(*_t(spark, source_root, "order_items", "products", "category_translation"))


SELLER_REPEAT_BUYERS_SQL = """
WITH so AS (SELECT DISTINCT order_id, seller_id FROM order_items),
po AS (
  SELECT DISTINCT c.customer_unique_id, o.order_id
  FROM (SELECT DISTINCT order_id, customer_id FROM purchase_orders) o
  JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c ON o.customer_id = c.customer_id
),
per AS (SELECT so.seller_id, po.customer_unique_id, COUNT(DISTINCT so.order_id) AS k
        FROM so JOIN po ON so.order_id = po.order_id GROUP BY 1, 2)
SELECT seller_id, COUNT(*) AS n_buyers, COUNT(*) FILTER (WHERE k >= 2) AS n_repeat,
       (COUNT(*) FILTER (WHERE k >= 2)) / COUNT(*) AS repeat_share
FROM per GROUP BY seller_id
"""


def repeat_buyers(order_items: DataFrame, purchase_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller: people who bought from it, and those who came back.

    A person counts as a repeat buyer of a seller with two or more distinct
    orders holding that seller's items.  Counts are built per (seller,
    person) with partial aggregation, so the hot seller is never gathered.
    """
    seller_orders = order_items.select("order_id", "seller_id").distinct()
    people = M.person_orders(purchase_orders, customers)
    per = seller_orders.join(people, "order_id").groupBy("seller_id", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("k")
    )
    out = per.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_buyers"), F.count(F.when(F.col("k") >= 2, 1)).alias("n_repeat")
    )
    return out.withColumn("repeat_share", F.col("n_repeat") / F.col("n_buyers"))


def seller_repeat_buyers(spark: SparkSession, source_root: str) -> DataFrame:
    return repeat_buyers(*_t(spark, source_root, "order_items", "purchase_orders", "customers"))
