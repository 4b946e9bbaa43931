"""Reduce change feeds and repeated rows to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` for every key.

    Written as ``row_number() = 1`` so that Spark plans a partial group limit
    before the shuffle: each map task already keeps at most one row per key.
    Rows equal in the key and ``order_col`` must be copies; among them the
    choice is immaterial.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def distinct_on_keys(df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are copies.

    Because the key determines the row, deduplicating the projected columns is
    exact and runs as a hash aggregation with a map-side partial step.
    """
    cols = list(keys) + [c for c in columns if c not in keys]
    return df.select(*(cols if columns else df.columns)).distinct()
