"""Databases, external tables and views of the lake.

Identifiers are quoted here and only here.  External tables never own their
files: dropping one leaves the data in place.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones.config import DIALECT, CsvDialect
from lakezones.session import shared_root


def safe_name(value: str) -> str:
    """``value`` as part of a table or file name.

    Letters, digits and underscores stay; if anything else is replaced, a short
    hash keeps different values apart.
    """
    name = re.sub(r"[^0-9A-Za-z_]", "_", value)
    return name if name == value and name else f"{name}_{hashlib.sha256(value.encode()).hexdigest()[:8]}"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(table)}"


def sql_string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("\x00", "\\u0000")
    return "'" + escaped + "'"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace unless it exists."""
    ddl = f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}"
    if location:
        ddl += f" LOCATION {sql_string(location)}"
    spark.sql(ddl)


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` with its folder under the session's shared root."""
    create_database(spark, database, f"{shared_root(spark)}/lakezones/warehouse/{database}.db")
    return database


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(qualified(database, table))


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").where(
        F.col("col_name") == "Location"
    ).collect()
    return rows[0]["data_type"] if rows else None


def _same_location(a: str | None, b: str) -> bool:
    if a is None:
        return False
    return _strip_scheme(a) == _strip_scheme(b)


def _strip_scheme(path: str) -> str:
    return path.removeprefix("file:").rstrip("/")


def register_external(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    fmt: str,
    schema: T.StructType | None = None,
    options: dict[str, str] | None = None,
    repoint: bool = True,
) -> str:
    """Expose ``path`` as an external table and return its qualified name.

    An existing table over the same path with the same columns is kept and
    refreshed.  With ``repoint`` an existing table over another path or with
    other columns is dropped (its files stay) and registered again, so that
    reading it returns the current files; without it, like ``CREATE TABLE IF
    NOT EXISTS``, the old definition stays.
    """
    name = qualified(database, table)
    if table_exists(spark, database, table):
        if not repoint:
            return name
        current_schema = spark.table(name).schema
        wanted = schema if schema is not None else _files_schema(spark, path, fmt, options)
        if _same_location(table_location(spark, database, table), path) and _same_columns(
            current_schema, wanted
        ):
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    kwargs = dict(options or {})
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **kwargs)
    spark.catalog.refreshTable(name)
    return name


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _files_schema(spark: SparkSession, path: str, fmt: str, options: dict | None) -> T.StructType:
    return spark.read.format(fmt).options(**(options or {})).load(path).schema


def register_csv_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: T.StructType | None = None,
    dialect: CsvDialect = DIALECT,
    multi_line: bool | None = None,
    repoint: bool = True,
) -> str:
    """External CSV table over a file or directory; inferred when no schema."""
    options = dialect.read_options(multi_line)
    if schema is None:
        options["inferSchema"] = "true"
    return register_external(spark, database, table, path, "csv", schema, options, repoint)


def register_parquet_table(
    spark: SparkSession, database: str, table: str, path: str, repoint: bool = True
) -> str:
    """External Parquet table with the schema stored in the files."""
    return register_external(spark, database, table, path, "parquet", None, None, repoint)


def refresh_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop cached file listings and data so the table shows rewritten files."""
    spark.catalog.refreshTable(qualified(database, table))


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Unregister a table if present; a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """``(col_name, data_type)`` for each column of a table or view, in order.

    ``DESCRIBE`` answers from the catalog on the driver; the partition section
    it appends for partitioned tables is cut off.
    """
    rows = []
    for row in spark.sql(f"DESCRIBE TABLE {name}").collect():
        if not row["col_name"] or row["col_name"].startswith("#"):
            break
        rows.append((row["col_name"], row["data_type"]))
    return spark.createDataFrame(rows, "col_name string, data_type string")


def temp_view_sql(spark: SparkSession, df: DataFrame, view: str, sql: str, **args) -> DataFrame:
    """Bind ``df`` to a session view (replacing any earlier binding) and run SQL.

    Values in ``args`` are passed as bound parameters (``:name``), never
    spliced into the SQL text.
    """
    df.createOrReplaceTempView(view)
    return spark.sql(sql, args=args or None)
