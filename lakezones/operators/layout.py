"""Store a table so that filters on either of two columns open only a small part of its files."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakezones.operators.ranks import running_total


def cut_points(df: DataFrame, key: str, parts: int) -> list:
    """Values of ``key`` at which its sorted rows fall into about ``parts`` equal parts; one value is never split."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).withColumn("all", F.lit(0))
    total = df.where(F.col(key).isNotNull()).count()
    upto = running_total(counts, "all", [F.col(key)], "n", "upto")
    part = F.floor((F.col("upto") - F.col("n") / 2) * parts / max(total, 1))
    firsts = upto.groupBy(part.alias("part")).agg(F.min(key).alias("first")).collect()
    return sorted(r["first"] for r in firsts)[1:]


def _part(key: str, cuts: list) -> Column:
    """How many cut points a value has reached; 0 for null."""
    return sum((F.when(F.col(key) >= F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")


def grid_layout(df: DataFrame, first: str, second: str, files: int = 64) -> DataFrame:
    """``df`` dealt out so that writing it gives about ``files`` files, each with a small range of both columns.

    Both columns are cut into as many parts, and each pair of parts is a file.  A
    filter on one value then opens about the square root of all files, whichever
    column it is on.
    """
    side = isqrt(files)
    rows, columns = cut_points(df, first, side), cut_points(df, second, side)
    place = _part(first, rows) * (len(columns) + 1) + _part(second, columns)
    return (
        df.withColumn("_file", place)
        .repartitionById((len(rows) + 1) * (len(columns) + 1), "_file")
        .sortWithinPartitions(second, first)
        .drop("_file")
    )
