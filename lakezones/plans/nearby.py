"""Spelling suggestions for cities, and the nearest sellers of every area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.functions.text import clean_state
from lakezones.operators.nearby import nearest_points, similar_strings
from lakezones.plans.geo import centroids
from lakezones.session import read_table

def plain_city(city: str) -> Column:
    """A city in lower case with single blanks; accents stay."""
    return F.regexp_replace(F.trim(F.lower(city)), " +", " ")


def known_cities(geolocation: DataFrame) -> DataFrame:
    """(state, city): of every zip prefix and state the city that most of its readings name."""
    state, city = clean_state("geolocation_state").alias("state"), plain_city("geolocation_city").alias("city")
    counts = geolocation.distinct().groupBy("geolocation_zip_code_prefix", state, city).agg(F.count(F.lit(1)).alias("n"))
    commonest = F.min(F.struct((-F.col("n")).alias("rank"), "city")).alias("top")
    return counts.groupBy("geolocation_zip_code_prefix", "state").agg(commonest).select("state", "top.city").distinct()


def suggest_spellings(customers: DataFrame, geolocation: DataFrame, most: int = 2) -> DataFrame:
    """For each customer city that its state doesn't have, the known city that takes the fewest edits."""
    known = known_cities(geolocation)
    state, city = clean_state("customer_state").alias("state"), plain_city("customer_city").alias("city")
    unknown = customers.where("customer_state IS NOT NULL").select(state, city).distinct()
    unknown = unknown.join(known, ["state", "city"], "left_anti")
    best = F.min(F.struct("edits", F.col("match").alias("suggestion"))).alias("best")
    found = similar_strings(unknown, known, "state", "city", most).groupBy("state", "city").agg(best)
    return unknown.join(found, ["state", "city"], "left").select("state", "city", "best.suggestion", "best.edits")


def city_spelling_matches(spark: SparkSession, source_root: str) -> DataFrame:
    return suggest_spellings(*(read_table(spark, source_root, name) for name in ("customers", "geolocation")))


NEAREST_SELLERS_SQL = """
WITH ctr AS (
  SELECT geolocation_zip_code_prefix AS zip_prefix, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM geolocation)
  WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34 GROUP BY 1
), d AS (
  SELECT a.zip_prefix, s.seller_id, 2 * 6371.0 * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(a.lng)) / 2), 2))) AS distance_km
  FROM ctr a, sellers s JOIN ctr b ON b.zip_prefix = s.seller_zip_code_prefix
)
SELECT zip_prefix, (row_number() OVER (PARTITION BY zip_prefix ORDER BY distance_km, seller_id))::INT AS rank,
       seller_id, distance_km FROM d QUALIFY rank <= 3
"""


def sellers_near(geolocation: DataFrame, sellers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest sellers of every zip prefix, from the prefixes' centres.

    Sellers of one prefix stand at one point, so at most ``k`` of each, those with
    the smallest ids, can be among the nearest of any place.
    """
    centres = centroids(geolocation).select("zip_prefix", "lat", "lng")
    ids = Window.partitionBy("seller_zip_code_prefix").orderBy("seller_id")
    first = sellers.select("seller_id", "seller_zip_code_prefix").distinct().withColumn("place_in_prefix", F.row_number().over(ids))
    standing = (
        first.where(F.col("place_in_prefix") <= k)
        .join(centres, F.col("seller_zip_code_prefix") == F.col("zip_prefix"))
        .select(F.col("seller_id").alias("point"), "lat", "lng")
    )
    found = nearest_points(centres.withColumnRenamed("zip_prefix", "place"), standing, k)
    return found.select(F.col("place").alias("zip_prefix"), "rank", F.col("point").alias("seller_id"), "distance_km")


def nearest_sellers(spark: SparkSession, source_root: str) -> DataFrame:
    return sellers_near(*(read_table(spark, source_root, name) for name in ("geolocation", "sellers")))
