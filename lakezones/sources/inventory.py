"""List the datasets of a zone as a table of files, sizes and counts."""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def zone_files(spark: SparkSession, zone_root: str) -> DataFrame:
    """One row per data file under ``zone_root``: dataset, path, length, modificationTime.

    The listing runs through the ``binaryFile`` source with the content column
    pruned, so no file is opened.  Hidden files and markers (names starting
    with ``_`` or ``.``) are skipped by Spark's file index.
    """
    root_path = urlparse(zone_root).path.rstrip("/") if "://" in zone_root else zone_root.rstrip("/")
    pattern = re.escape(root_path) + r"/([^/]+)/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(zone_root)
        .select("path", "length", "modificationTime")
    )
    return (
        files.withColumn("dataset", F.regexp_extract("path", pattern, 1))
        .where(F.col("dataset") != "")
        .where(~F.col("dataset").rlike(r"^[._]"))
        .where(~F.regexp_extract("path", r"/([^/]+)$", 1).rlike(r"^[._]"))
        .select("dataset", "path", "length", "modificationTime")
    )


def zone_inventory(spark: SparkSession, zone_root: str) -> DataFrame:
    """One row per dataset directory: dataset, n_files, total_bytes."""
    return (
        zone_files(spark, zone_root)
        .groupBy("dataset")
        .agg(F.count("*").alias("n_files"), F.sum("length").cast("bigint").alias("total_bytes"))
    )
