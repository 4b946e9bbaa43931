"""Review reports: score distribution, response time, messages and words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.text import words
from lakezones.functions.time import hours_between
from lakezones.operators import marketplace as M
from lakezones.session import read_table

_REVIEWS = "rv AS (SELECT DISTINCT * FROM order_reviews)"

REVIEW_SCORE_DISTRIBUTION_SQL = f"""
WITH {_REVIEWS}
SELECT review_score, COUNT(*) AS n_reviews, COUNT(*) / (SELECT COUNT(*) FROM rv) AS share
FROM rv GROUP BY review_score
"""


def score_distribution(order_reviews: DataFrame) -> DataFrame:
    rv = M.reviews(order_reviews, "review_score")
    total = rv.agg(F.count(F.lit(1))).scalar()
    return rv.groupBy("review_score").agg(F.count(F.lit(1)).alias("n_reviews")).withColumn(
        "share", F.col("n_reviews") / total
    )


def review_score_distribution(spark: SparkSession, source_root: str) -> DataFrame:
    return score_distribution(read_table(spark, source_root, "order_reviews"))


REVIEW_RESPONSE_TIME_SQL = f"""
WITH {_REVIEWS},
h AS (SELECT review_score,
             date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0 AS hours
      FROM rv WHERE review_answer_timestamp IS NOT NULL)
SELECT review_score, COUNT(*) AS n_reviews, AVG(hours) AS avg_hours, MAX(hours) AS max_hours
FROM h GROUP BY review_score
"""


def response_time(order_reviews: DataFrame) -> DataFrame:
    rv = M.reviews(order_reviews, "review_score", "review_creation_date", "review_answer_timestamp")
    hours = hours_between("review_creation_date", "review_answer_timestamp")
    return (
        rv.where(F.col("review_answer_timestamp").isNotNull())
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"))
    )


def review_response_time(spark: SparkSession, source_root: str) -> DataFrame:
    return response_time(read_table(spark, source_root, "order_reviews"))


REVIEW_COMMENT_SHARE_BY_SCORE_SQL = f"""
WITH {_REVIEWS},
m AS (SELECT review_score, review_comment_message AS msg,
             review_comment_message IS NOT NULL AND regexp_matches(review_comment_message, '[^\\s]') AS has_msg
      FROM rv)
SELECT review_score, COUNT(*) AS n_reviews, COUNT(*) FILTER (WHERE has_msg) AS n_with_message,
       AVG(length(msg)) FILTER (WHERE has_msg) AS avg_length
FROM m GROUP BY review_score
"""


def comment_share(order_reviews: DataFrame) -> DataFrame:
    rv = M.reviews(order_reviews, "review_score", "review_comment_message")
    msg = F.col("review_comment_message")
    has = msg.isNotNull() & msg.rlike(r"(?U)\S")
    return rv.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(has, 1)).alias("n_with_message"),
        F.avg(F.when(has, F.length(msg))).alias("avg_length"),
    )


def review_comment_share_by_score(spark: SparkSession, source_root: str) -> DataFrame:
    return comment_share(read_table(spark, source_root, "order_reviews"))


REVIEW_WORD_COUNTS_SQL = f"""
WITH {_REVIEWS},
w AS (
  SELECT review_id, order_id,
         CASE WHEN review_score <= 2 THEN 'low' WHEN review_score = 3 THEN 'mid' ELSE 'high' END AS grp,
         unnest(regexp_split_to_array(lower(review_comment_message), '[^\\p{{L}}\\p{{Nd}}]+')) AS word
  FROM rv WHERE review_comment_message IS NOT NULL
)
SELECT grp AS "group", word, COUNT(*) AS n, COUNT(DISTINCT (review_id, order_id)) AS n_reviews
FROM w WHERE word <> '' GROUP BY 1, 2
"""


def score_group(score: str = "review_score"):
    s = F.col(score)
    return F.when(s <= 2, "low").when(s == 3, "mid").otherwise("high")


def word_counts(order_reviews: DataFrame) -> DataFrame:
    """Word occurrences and reviews containing them, per score group.

    Counts are taken per (review, word) first, which also turns the number of
    reviews per word into a plain count instead of a distinct count.
    """
    rv = M.reviews(order_reviews, "review_score", "review_comment_message").where(
        F.col("review_comment_message").isNotNull()
    )
    exploded = rv.select(
        "review_id", "order_id", score_group().alias("group"), F.explode(words("review_comment_message")).alias("word")
    )
    per_review = exploded.groupBy("group", "word", "review_id", "order_id").agg(F.count(F.lit(1)).alias("k"))
    return per_review.groupBy("group", "word").agg(
        F.sum("k").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_reviews")
    )


def review_word_counts(spark: SparkSession, source_root: str) -> DataFrame:
    return word_counts(read_table(spark, source_root, "order_reviews"))


REVIEW_SCORE_BY_CATEGORY_SQL = """
WITH rv AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews),
oc AS (
  SELECT DISTINCT it.order_id, t.product_category_name_english AS category
  FROM order_items it LEFT JOIN products p ON it.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
)
SELECT oc.category, COUNT(*) AS n_reviews, AVG(rv.review_score) AS avg_score
FROM rv JOIN oc ON rv.order_id = oc.order_id GROUP BY 1
"""


def score_by_category(
    order_reviews: DataFrame, order_items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    rv = M.reviews(order_reviews, "review_score")
    cats = M.english_categories(products, translation).select("product_id", "category")
    order_cats = (
        order_items.select("order_id", "product_id")
        .distinct()
        .join(cats, "product_id", "left")
        .select("order_id", "category")
        .distinct()
    )
    return rv.join(order_cats, "order_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score")
    )


def review_score_by_category(spark: SparkSession, source_root: str) -> DataFrame:
    return score_by_category(
        *[read_table(spark, source_root, n) for n in ("order_reviews", "order_items", "products", "category_translation")]
    )


SHARED_REVIEW_IDS_SQL = """
SELECT review_id, COUNT(DISTINCT order_id) AS n_orders FROM order_reviews
GROUP BY review_id HAVING COUNT(DISTINCT order_id) >= 2
"""


def shared_ids(order_reviews: DataFrame) -> DataFrame:
    pairs = order_reviews.select("review_id", "order_id").distinct()
    return (
        pairs.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .where(F.col("n_orders") >= 2)
    )


def shared_review_ids(spark: SparkSession, source_root: str) -> DataFrame:
    return shared_ids(read_table(spark, source_root, "order_reviews"))


SELLER_RESPONSE_BY_STATE_SQL = f"""
WITH {_REVIEWS},
h AS (SELECT review_id, order_id,
             date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0 AS hours
      FROM rv WHERE review_answer_timestamp IS NOT NULL),
os AS (SELECT DISTINCT it.order_id, s.seller_state FROM order_items it LEFT JOIN sellers s ON it.seller_id = s.seller_id)
SELECT os.seller_state, COUNT(*) AS n_reviews, AVG(h.hours) AS avg_hours
FROM h JOIN os ON h.order_id = os.order_id GROUP BY 1
"""


def response_by_seller_state(order_reviews: DataFrame, order_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Review answer time per seller state of the reviewed order's items.

    A review counts once under each distinct seller state among its order's
    items (an unlisted seller gives NULL); reviews of orders without items
    are left out.
    """
    hours = hours_between("review_creation_date", "review_answer_timestamp")
    rv = (
        M.reviews(order_reviews, "review_creation_date", "review_answer_timestamp")
        .where(F.col("review_answer_timestamp").isNotNull())
        .select("review_id", "order_id", hours.alias("hours"))
    )
    order_states = (
        order_items.select("order_id", "seller_id")
        .distinct()
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select("order_id", "seller_state")
        .distinct()
    )
    return rv.join(order_states, "order_id").groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("hours").alias("avg_hours")
    )


def seller_response_by_state(spark: SparkSession, source_root: str) -> DataFrame:
    return response_by_seller_state(
        *[read_table(spark, source_root, n) for n in ("order_reviews", "order_items", "sellers")]
    )


PRODUCT_PHOTO_EFFECT_SQL = """
WITH rv AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews),
op AS (SELECT DISTINCT it.order_id, p.product_photos_qty AS photos
       FROM order_items it JOIN products p ON it.product_id = p.product_id)
SELECT op.photos AS product_photos_qty, COUNT(*) AS n_reviews, AVG(rv.review_score) AS avg_score
FROM rv JOIN op ON rv.order_id = op.order_id GROUP BY 1
"""


def photo_effect(order_reviews: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Average review score by the number of photos of the order's products.

    A review counts once under each distinct photo count among its order's
    products (NULL when a product has no photo figure).
    """
    rv = M.reviews(order_reviews, "review_score")
    order_photos = (
        order_items.select("order_id", "product_id")
        .distinct()
        .join(products.select("product_id", "product_photos_qty"), "product_id")
        .select("order_id", "product_photos_qty")
        .distinct()
    )
    return rv.join(order_photos, "order_id").groupBy("product_photos_qty").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score")
    )


def product_photo_effect(spark: SparkSession, source_root: str) -> DataFrame:
    return photo_effect(*[read_table(spark, source_root, n) for n in ("order_reviews", "order_items", "products")])
