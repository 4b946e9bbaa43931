"""Differences between two full exports of a source table, and a stored copy that follows them.

A source that can only export whole tables says nothing about what changed.
Comparing its newest export with the one before gives the changes, and only the
buckets of the stored copy that they touch are written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.operators.merge import BUCKET, update_buckets


def export_changes(earlier: DataFrame, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows differ between two exports with the same columns and one row per key.

    ``change`` is ``inserted``, ``deleted`` or ``updated``.  ``changed_columns``
    names the differing columns of an updated row in table order, two nulls
    being equal, and is null otherwise.  ``row`` is the later row, null if
    deleted.  Null keys match each other.
    """
    old = earlier.select(*later.columns)
    old, new = (df.select(F.struct(*df.columns).alias(name)) for df, name in ((old, "old"), (later, "row")))
    same_key = [F.col(f"old.{key}").eqNullSafe(F.col(f"row.{key}")) for key in keys]
    values = [name for name in later.columns if name not in keys]
    differing = [F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"row.{name}")), F.lit(name)) for name in values]
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("row").isNull(), "deleted").otherwise("updated")
    return (
        old.join(new, same_key, "full")
        .select(
            *[F.when(F.col("row").isNull(), F.col(f"old.{key}")).otherwise(F.col(f"row.{key}")).alias(key) for key in keys],
            change.alias("change"),
            F.when(change == "updated", F.array_compact(F.array(*differing))).alias("changed_columns"),
            "row",
        )
        .where("changed_columns IS NULL OR size(changed_columns) > 0")
    )


def store_export(spark: SparkSession, table_path: str, export: DataFrame, keys: Sequence[str]) -> None:
    """Begin a stored copy at ``table_path`` with the rows of ``export``."""
    update_buckets(spark, table_path, export, keys, lambda stored, incoming: incoming)


def apply_changes(spark: SparkSession, table_path: str, changes: DataFrame, keys: Sequence[str]) -> None:
    """Bring a stored copy up to date with ``changes`` from ``export_changes``.

    Applying the same changes again alters nothing.
    """

    def changed(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        new = incoming.where("change <> 'deleted'").select("row.*", BUCKET)
        if stored is None:
            return new
        gone = incoming.select(*[F.col(key).alias(f"_gone_{key}") for key in keys])
        same_key = [F.col(key).eqNullSafe(F.col(f"_gone_{key}")) for key in keys]
        return stored.join(gone, same_key, "left_anti").unionByName(new)

    update_buckets(spark, table_path, changes, keys, changed)
