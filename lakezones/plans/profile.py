"""Column profiles: what a new delivery holds, before anything relies on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.catalog import quote_ident
from lakezones.config import SCHEMAS, schema_of
from lakezones.session import read_table

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS dataset, '{name}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT({name}) AS n_null, "
    f"COUNT(DISTINCT {name}) AS n_distinct, "
    f"COALESCE((SELECT MAX(n) FROM (SELECT COUNT({name}) AS n FROM {table} GROUP BY {name})), 0) AS n_top FROM {table}"
    for table in SCHEMAS
    for name in schema_of(table).names
)


LONGEST_VALUE = 64


def _values(dataset: str, rows: DataFrame) -> DataFrame:
    """(dataset, column_name, value) of every cell; equal values have equal texts, others don't."""
    # Adding zero turns a negative zero, which equals zero, into it.
    names = {name: F.col(quote_ident(name)) for name in rows.columns}
    exact = {name: names[name] + F.lit(0.0) for name, kind in rows.dtypes if kind in ("double", "float")}
    texts = [column.cast("string").alias(name) for name, column in (names | exact).items()]
    cells = rows.select(*texts).unpivot([], [quote_ident(name) for name in rows.columns], "column_name", "value")
    # Long texts are counted by their digest, which is longer than any value left as it is.
    short = F.when(F.octet_length("value") > LONGEST_VALUE, F.concat(F.lit("#"), F.sha2("value", 256))).otherwise(F.col("value"))
    return cells.select(F.lit(dataset).alias("dataset"), "column_name", short.alias("value"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values and rows of the commonest value, per table and column.

    Cells are counted per value before they are shuffled, so a value that fills
    a column costs one row per task.  Columns of an empty table have zeros.
    """
    cells = reduce(DataFrame.unionByName, [_values(name, rows) for name, rows in tables.items()])
    counts = cells.groupBy("dataset", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    found = counts.groupBy("dataset", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(~known, F.col("n"))).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.max(F.when(known, F.col("n"))).alias("n_top"),
    )
    names = [(table, column) for table, rows in tables.items() for column in rows.columns]
    columns = cells.sparkSession.createDataFrame(names, "dataset string, column_name string")
    return columns.join(found, ["dataset", "column_name"], "left").na.fill(0)


def lake_column_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """Profile every column of every dataset of the lake."""
    return column_profile({name: read_table(spark, source_root, name) for name in SCHEMAS})
