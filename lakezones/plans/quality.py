"""Data-quality jobs: row counts, orphan references, validation, folding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones import catalog
from lakezones.config import DATASETS
from lakezones.functions.text import clean_state, with_city_key
from lakezones.session import fresh_dir, read_table, table_path
from lakezones.sources.sinks import write_parquet

DATASET_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, COUNT(*) AS n_rows FROM {name}" for name in DATASETS
)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def dataset_row_counts(spark: SparkSession, source_root: str) -> DataFrame:
    return row_counts({name: read_table(spark, source_root, name) for name in DATASETS})


# Relationships checked by the integrity report: child table and column, then
# the parent table and column the value must appear in.
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("purchase_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "purchase_orders", "order_id"),
    ("order_payments", "order_id", "purchase_orders", "order_id"),
    ("order_reviews", "order_id", "purchase_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def _relationship_name(child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"{child}.{ccol}->{parent}.{pcol}"


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{_relationship_name(c, cc, p, pc)}' AS relationship, COUNT(*) AS n_rows, "
    f"COUNT(*) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS n_orphans "
    f"FROM {c} WHERE {cc} IS NOT NULL"
    for c, cc, p, pc in RELATIONSHIPS
)


def orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose reference finds no parent, per relationship.

    Every child table is scanned once for all of its references: its columns
    are unpivoted into (relationship, value) rows and counted per distinct
    value (hot keys collapse map-side).  The parents' distinct values are
    unpivoted the same way, and one join on (relationship, value) finds the
    orphans of all relationships together.
    """
    def unpivot(table: str, pairs: list[tuple[str, str]]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(rel).alias("relationship"), F.col(c).alias("v")) for rel, c in pairs])
        return tables[table].select(F.explode(cells).alias("cell")).select("cell.relationship", "cell.v")

    by_child: dict[str, list[tuple[str, str]]] = {}
    by_parent: dict[str, list[tuple[str, str]]] = {}
    for child, ccol, parent, pcol in RELATIONSHIPS:
        rel = _relationship_name(child, ccol, parent, pcol)
        by_child.setdefault(child, []).append((rel, ccol))
        by_parent.setdefault(parent, []).append((rel, pcol))
    children = reduce(DataFrame.unionByName, [unpivot(t, p) for t, p in by_child.items()])
    parents = reduce(DataFrame.unionByName, [unpivot(t, p) for t, p in by_parent.items()])
    values = children.where(F.col("v").isNotNull()).groupBy("relationship", "v").agg(F.count(F.lit(1)).alias("k"))
    known = parents.where(F.col("v").isNotNull()).distinct().withColumn("found", F.lit(True))
    counted = (
        values.join(known, ["relationship", "v"], "left")
        .groupBy("relationship")
        .agg(
            F.sum("k").alias("n_rows"),
            F.sum(F.when(F.col("found").isNull(), F.col("k"))).alias("n_orphans"),
        )
    )
    # Every relationship gets its row, also when its child column is empty.
    spark = children.sparkSession
    names = spark.createDataFrame([(_relationship_name(*r),) for r in RELATIONSHIPS], "relationship string")
    return names.join(counted, "relationship", "left").select(
        "relationship",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_orphans", F.lit(0)).cast("bigint").alias("n_orphans"),
    )


def referential_integrity_report(spark: SparkSession, source_root: str) -> DataFrame:
    return orphan_counts({name: read_table(spark, source_root, name) for name in DATASETS})


# The 27 two-letter codes of the Brazilian federative units.
BRAZILIAN_STATES: tuple[str, ...] = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

CUSTOMERS_VALIDATION_QUARANTINE_SQL = f"""
SELECT customer_id,
  CASE WHEN customer_id IS NULL OR NOT regexp_full_match(customer_id, '[0-9a-f]{{32}}') THEN 'bad_id'
       WHEN customer_zip_code_prefix IS NULL OR NOT regexp_full_match(customer_zip_code_prefix, '[0-9]{{5}}') THEN 'bad_zip'
       WHEN customer_state IS NULL OR customer_state NOT IN ({", ".join(f"'{s}'" for s in BRAZILIAN_STATES)}) THEN 'bad_state'
  END AS reason
FROM customers
"""


def validation_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, or NULL for a valid row."""
    cid, zip_, state = F.col("customer_id"), F.col("customer_zip_code_prefix"), F.col("customer_state")
    reason = (
        F.when(cid.isNull() | ~cid.rlike(r"^[0-9a-f]{32}\z"), "bad_id")
        .when(zip_.isNull() | ~zip_.rlike(r"^[0-9]{5}\z"), "bad_zip")
        .when(state.isNull() | ~state.isin(*BRAZILIAN_STATES), "bad_state")
    )
    return df.withColumn("reason", reason)


def customers_validation_quarantine(
    spark: SparkSession, source_root: str, zone_root: str | None = None, database: str = "lake"
) -> DataFrame:
    """Write valid customers to processing and failures to a quarantine table.

    Both outputs are written from one tagged relation; the result reads them
    back, so it shows what the zones hold.
    """
    zone = zone_root or fresh_dir(spark, "lake")
    src = table_path(source_root, "customers")
    tagged = validation_reason(spark.read.parquet(src))
    valid_path = f"{zone}/processing/customers_valid.parquet"
    quarantine_path = f"{zone}/processing/quarantine/customers.parquet"
    write_parquet(tagged.where(F.col("reason").isNull()).drop("reason"), valid_path, sources=[src])
    write_parquet(tagged.where(F.col("reason").isNotNull()), quarantine_path, sources=[src])
    catalog.ensure_database(spark, database)
    table = catalog.register_parquet_table(spark, database, "customers_quarantine", quarantine_path)
    valid = spark.read.parquet(valid_path).select("customer_id", F.lit(None).cast("string").alias("reason"))
    failed = spark.table(table).select("customer_id", "reason")
    return valid.unionByName(failed)


CUSTOMER_CITY_NORMALIZED_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT upper(trim(customer_state)) AS state,
             trim(regexp_replace(strip_accents(lower(customer_city)), ' +', ' ', 'g')) AS city_key,
             customer_unique_id
      FROM d)
SELECT state, city_key, COUNT(DISTINCT customer_unique_id) AS n_customers
FROM k WHERE state IS NOT NULL GROUP BY 1, 2
"""


def city_counts(customers: DataFrame) -> DataFrame:
    rows = (
        customers.distinct()
        .select(clean_state("customer_state").alias("state"), "customer_city", "customer_unique_id")
        .where(F.col("state").isNotNull())
        .distinct()
    )
    keyed = with_city_key(rows, "customer_city")
    return keyed.groupBy("state", "city_key").agg(F.countDistinct("customer_unique_id").alias("n_customers"))


def customer_city_normalized_counts(spark: SparkSession, source_root: str) -> DataFrame:
    return city_counts(read_table(spark, source_root, "customers"))


GEOLOCATION_DEDUP_SQL = """
SELECT geolocation_zip_code_prefix, SUM(k) AS n_raw, COUNT(*) AS n_distinct
FROM (SELECT geolocation_zip_code_prefix, COUNT(*) AS k FROM geolocation
      GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
GROUP BY 1
"""


def geolocation_counts(geolocation: DataFrame) -> DataFrame:
    per_row = geolocation.groupBy(*geolocation.columns).agg(F.count(F.lit(1)).alias("k"))
    return per_row.groupBy("geolocation_zip_code_prefix").agg(
        F.sum("k").cast("bigint").alias("n_raw"), F.count(F.lit(1)).alias("n_distinct")
    )


def geolocation_dedup(spark: SparkSession, source_root: str) -> DataFrame:
    return geolocation_counts(read_table(spark, source_root, "geolocation"))
