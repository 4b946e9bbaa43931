"""Gapless numbering and running sums of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakezones.session import stored


def numbered(df: DataFrame, group: str, order: list, name: str) -> DataFrame:
    """Add ``name``: each row's place from 0 within its group, by ``order``.

    Rows are dealt out by ranges of (group, order), so a group that holds a
    third of all rows spreads over as many tasks; a row's place is its place
    in its range plus the rows of the group in earlier ranges.  ``group`` must
    not be null, and the columns of ``df`` should be narrow, as they are
    written once.  Rows equal in all of ``order`` are numbered in any order.
    """
    ranges = stored(
        df.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy(group, "_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_range").orderBy(*order)
    return (
        ranges.join(starts, [group, "_range"])
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_range", "_start")
    )


def running_total(df: DataFrame, group: str, order: list, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the row and all before it in its group, by ``order``.

    Groups of any size spread over tasks as in ``numbered``; ``group`` and
    ``order`` together must tell rows apart.
    """
    ranges = stored(df.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy(group, "_range")
        .agg(F.sum(value).alias("_sum"))
        .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranges.join(starts, [group, "_range"])
        .withColumn(name, F.col("_start") + F.sum(value).over(within))
        .drop("_range", "_start")
    )
