"""The lake load: landing CSV to processing Parquet, tables over both zones,
a one-state subset, and its curated CSV extract.

A full reload is repeatable: every write replaces its target, every table is
re-pointed at the current files and refreshed.  Each finished step records a
small completion manifest (a JSON dataset under the zone's ``_lake_state``
folder) holding a fingerprint of its input, which is taken back before the step
writes again; a resumed run skips exactly the
steps whose manifest matches the current input and redoes the rest, so a run
stopped after any step ends in the same state as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones import catalog
from lakezones.config import DATASETS, DIALECT, FREE_TEXT_DATASETS, SCHEMAS, Zones, parse_schema
from lakezones.sources.csv import read_csv
from lakezones.sources.inventory import zone_files
from lakezones.sources.sinks import write_csv, write_parquet

PROCESSING_SUFFIX = "_pqt"
CURATED_SUFFIX = "_csv"
UNFINISHED = "unfinished"  # what a manifest says while its step writes


@dataclass(frozen=True)
class Lake:
    """Where a lake lives and what it holds."""

    zones: Zones
    database: str
    datasets: tuple[str, ...] = DATASETS
    subset_dataset: str = "customers"
    subset_column: str = "customer_state"
    subset_value: str = "RJ"

    def landing(self, dataset: str) -> str:
        return f"{self.zones.landing}/{dataset}"

    def processing(self, dataset: str) -> str:
        return f"{self.zones.processing}/{dataset}.parquet"

    @property
    def subset_name(self) -> str:
        return f"{self.subset_dataset}_{catalog.safe_name(self.subset_value.lower())}"

    @property
    def subset_path(self) -> str:
        return f"{self.zones.processing}/{self.subset_name}.parquet"

    @property
    def curated_path(self) -> str:
        return f"{self.zones.curated}/{self.subset_name}.csv"

    def state_path(self, step: str) -> str:
        return f"{self.zones.processing}/_lake_state/{step}"


# Landing files -------------------------------------------------------------


def landing_schema(spark: SparkSession, path: str, declared: T.StructType | None) -> T.StructType:
    """Columns named by the landing header, typed by the declaration.

    Reading the header costs one line per file.  Columns the declaration does
    not know (added upstream) are read as strings, so a new column flows into
    every zone instead of failing the load; a declared column missing from
    the header fails the later checked read.
    """
    names = spark.read.options(header="true", sep=DIALECT.sep, quote=DIALECT.quote, escape=DIALECT.escape).csv(path).columns
    known = {f.name: f for f in (declared.fields if declared else [])}
    return T.StructType([known.get(n, T.StructField(n, T.StringType(), True)) for n in names])


def dataset_schema(spark: SparkSession, lake: Lake, dataset: str) -> T.StructType:
    declared = parse_schema(SCHEMAS[dataset]) if dataset in SCHEMAS else None
    return landing_schema(spark, lake.landing(dataset), declared)


def read_landing(spark: SparkSession, lake: Lake, dataset: str, schema: T.StructType | None = None) -> DataFrame:
    """A landing dataset read with its checked schema; malformed lines fail."""
    schema = schema or dataset_schema(spark, lake, dataset)
    return read_csv(spark, lake.landing(dataset), schema, multi_line=dataset in FREE_TEXT_DATASETS, mode="FAILFAST")


def landing_fingerprints(spark: SparkSession, lake: Lake) -> dict[str, str]:
    """Order-free digest per landing dataset of its files: names, sizes, times.

    One listing of the landing zone through the ``binaryFile`` source, with
    no file opened, serves every dataset.
    """
    files = zone_files(spark, lake.zones.landing).withColumn(
        "h", F.xxhash64("path", "length", F.col("modificationTime").cast("string")) % 1000000007
    )
    digest = files.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"), F.sum("h").alias("s"))
    found = {r["dataset"]: f"{r['n']}:{r['s']}" for r in digest.collect()}
    return {d: found.get(d, "0:0") for d in lake.datasets}


# Completion manifests ------------------------------------------------------


def read_manifest(spark: SparkSession, lake: Lake, step: str) -> str | None:
    try:
        row = spark.read.schema("fingerprint string").json(lake.state_path(step)).first()
    except AnalysisException:
        return None
    return row["fingerprint"] if row else None


def write_manifest(spark: SparkSession, lake: Lake, step: str, fingerprint: str) -> None:
    spark.createDataFrame([(fingerprint,)], "fingerprint string").coalesce(1).write.mode("overwrite").json(
        lake.state_path(step)
    )


def _output_present(spark: SparkSession, path: str, fmt: str) -> bool:
    """The step's output can be opened (resolving lists files; no job runs)."""
    try:
        spark.read.format(fmt).load(path) if fmt == "parquet" else spark.read.text(path)
    except AnalysisException:
        return False
    return True


def _step_done(
    spark: SparkSession, lake: Lake, step: str, fingerprint: str, resume: bool, output: str, fmt: str = "parquet"
) -> bool:
    """A resumed run skips a step whose manifest matches and whose output is there."""
    return (
        resume
        and read_manifest(spark, lake, step) == fingerprint
        and _output_present(spark, output, fmt)
    )


# Steps ---------------------------------------------------------------------


def convert_dataset(
    spark: SparkSession,
    lake: Lake,
    dataset: str,
    resume: bool = False,
    fingerprint: str | None = None,
    schema: T.StructType | None = None,
    counted: dict[str, int] | None = None,
) -> str:
    """Landing CSV to processing Parquet, rows and values unchanged.

    Returns the input fingerprint.  With ``resume`` a dataset already
    converted from the same landing files is left as it is.  ``counted``
    takes the number of landing rows, which are counted as they are written.
    """
    fingerprint = fingerprint or landing_fingerprints(spark, lake)[dataset]
    step = f"convert-{dataset}"
    if not _step_done(spark, lake, step, fingerprint, resume, lake.processing(dataset)):
        write_manifest(spark, lake, step, UNFINISHED)
        seen = Observation()
        df = read_landing(spark, lake, dataset, schema).observe(seen, F.count(F.lit(1)).alias("n_rows"))
        write_parquet(df, lake.processing(dataset), sources=[lake.landing(dataset)])
        if counted is not None:
            counted[dataset] = seen.get["n_rows"]
        _refresh_tables_over(spark, lake.database, f"{dataset}{PROCESSING_SUFFIX}")
        write_manifest(spark, lake, step, fingerprint)
    return fingerprint


def convert_all(
    spark: SparkSession, lake: Lake, resume: bool = False, parallel: int = 4, counted: dict[str, int] | None = None
) -> tuple[dict[str, str], dict[str, T.StructType]]:
    """Convert every landing dataset; returns their fingerprints and schemas.

    Datasets are independent, so up to ``parallel`` of them are converted at
    once: their Spark jobs run side by side on the cluster instead of each
    small dataset leaving most executors idle.  ``counted`` takes the landing
    rows of each converted dataset.
    """
    fingerprints = landing_fingerprints(spark, lake)
    schemas = dict(zip(lake.datasets, side_by_side(parallel, lambda d: dataset_schema(spark, lake, d), lake.datasets)))
    side_by_side(parallel, lambda d: convert_dataset(spark, lake, d, resume, fingerprints[d], schemas[d], counted), lake.datasets)
    return fingerprints, schemas


def side_by_side(parallel: int, fn, items):
    """``fn`` over ``items`` from up to ``parallel`` driver threads, in order."""
    if parallel <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
        return list(pool.map(fn, items))


def _refresh_tables_over(spark: SparkSession, database: str, table: str) -> None:
    if spark.catalog.databaseExists(database) and catalog.table_exists(spark, database, table):
        catalog.refresh_table(spark, database, table)


def convert_landing(spark: SparkSession, lake: Lake, resume: bool = False) -> DataFrame:
    """Convert every landing dataset and report rows on both sides.

    One row per dataset: landing_rows counted while they were converted,
    processing_rows from the written Parquet, n_columns of the written dataset.
    """
    counted: dict[str, int] = {}
    _, schemas = convert_all(spark, lake, resume, counted=counted)
    reports = []
    for dataset in lake.datasets:
        processed = spark.read.parquet(lake.processing(dataset))
        if dataset not in counted:  # left as it was by a resumed run
            counted[dataset] = read_landing(spark, lake, dataset, schemas[dataset]).count()
        reports.append(
            processed.agg(F.count(F.lit(1)).alias("processing_rows")).select(
                F.lit(dataset).alias("dataset"),
                F.lit(counted[dataset]).cast("bigint").alias("landing_rows"),
                "processing_rows",
                F.lit(len(processed.columns)).cast("int").alias("n_columns"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def register_landing(
    spark: SparkSession, lake: Lake, schemas: dict[str, T.StructType] | None = None
) -> list[str]:
    """Create the database and one external CSV table per landing dataset."""
    catalog.ensure_database(spark, lake.database)

    def register(dataset: str) -> str:
        schema = (schemas or {}).get(dataset) or dataset_schema(spark, lake, dataset)
        catalog.register_csv_table(
            spark, lake.database, dataset, lake.landing(dataset), schema=schema,
            multi_line=dataset in FREE_TEXT_DATASETS,
        )
        return dataset

    return side_by_side(4, register, lake.datasets)


def register_processing(spark: SparkSession, lake: Lake, suffix: str = PROCESSING_SUFFIX) -> list[str]:
    """One external Parquet table per processing dataset, schema from the files."""
    catalog.ensure_database(spark, lake.database)

    def register(dataset: str) -> str:
        table = f"{dataset}{suffix}"
        catalog.register_parquet_table(spark, lake.database, table, lake.processing(dataset))
        catalog.refresh_table(spark, lake.database, table)
        return table

    return side_by_side(4, register, lake.datasets)


def store_subset(spark: SparkSession, lake: Lake, upstream: str, resume: bool = False) -> str:
    """Filter the processing dataset to one value, store and register it."""
    table = f"{lake.subset_name}{PROCESSING_SUFFIX}"
    fingerprint = f"{upstream}|{lake.subset_column}={lake.subset_value}"
    step = "subset"
    if not _step_done(spark, lake, step, fingerprint, resume, lake.subset_path):
        write_manifest(spark, lake, step, UNFINISHED)
        source_path = lake.processing(lake.subset_dataset)
        source = spark.read.parquet(source_path)
        subset = source.where(F.col(lake.subset_column) == F.lit(lake.subset_value))
        write_parquet(subset, lake.subset_path, sources=[source_path])
        write_manifest(spark, lake, step, fingerprint)
    catalog.register_parquet_table(spark, lake.database, table, lake.subset_path)
    catalog.refresh_table(spark, lake.database, table)
    return table


def publish_subset(spark: SparkSession, lake: Lake, upstream: str, resume: bool = False) -> str:
    """Export the stored subset as curated CSV and register it with its schema."""
    table = f"{lake.subset_name}{CURATED_SUFFIX}"
    step = "publish"
    subset = spark.read.parquet(lake.subset_path)
    if not _step_done(spark, lake, step, upstream, resume, lake.curated_path, "text"):
        write_manifest(spark, lake, step, UNFINISHED)
        write_csv(subset, lake.curated_path, sources=[lake.subset_path])
        write_manifest(spark, lake, step, upstream)
    catalog.register_csv_table(spark, lake.database, table, lake.curated_path, schema=subset.schema)
    catalog.refresh_table(spark, lake.database, table)
    return table


def table_report(spark: SparkSession, database: str, entries: Sequence[tuple[str, str]], with_columns: bool = False) -> DataFrame:
    """(zone, table_name, n_rows[, n_columns]) read through each table."""
    parts = []
    for zone, table in entries:
        df = spark.table(catalog.qualified(database, table))
        cols = [F.lit(zone).alias("zone"), F.lit(table).alias("table_name"), "n_rows"]
        if with_columns:
            cols.append(F.lit(len(df.columns)).cast("int").alias("n_columns"))
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(*cols))
    return reduce(DataFrame.unionByName, parts)


def run_lake(spark: SparkSession, lake: Lake, resume: bool = False) -> list[tuple[str, str]]:
    """Run the whole load and return (zone, table) of every registered table.

    Steps: convert every landing dataset; register the landing and the
    processing tables; store and register the subset and publish and
    register the curated extract (when the subset's dataset is part of the
    lake).  Every rewritten table is refreshed.
    """
    fingerprints, schemas = convert_all(spark, lake, resume)
    landing = register_landing(spark, lake, schemas)
    processing = register_processing(spark, lake)
    entries = [("landing", t) for t in landing] + [("processing", t) for t in processing]
    if lake.subset_dataset in lake.datasets:
        upstream = fingerprints[lake.subset_dataset]
        subset = store_subset(spark, lake, upstream, resume)
        curated = publish_subset(spark, lake, f"{upstream}|{lake.subset_column}={lake.subset_value}", resume)
        entries += [("processing", subset), ("curated", curated)]
    return entries


def lake_full_reload(spark: SparkSession, lake: Lake) -> DataFrame:
    """Full, repeatable reload; one report row per registered table."""
    return table_report(spark, lake.database, run_lake(spark, lake))


def lake_resume(spark: SparkSession, lake: Lake) -> DataFrame:
    """Finish a stopped load: redo unfinished steps, keep finished ones."""
    return table_report(spark, lake.database, run_lake(spark, lake, resume=True))


def register_landing_report(spark: SparkSession, lake: Lake) -> DataFrame:
    names = register_landing(spark, lake)
    return table_report(spark, lake.database, [("landing", n) for n in names]).select("table_name", "n_rows")


def register_processing_report(spark: SparkSession, lake: Lake, suffix: str = PROCESSING_SUFFIX) -> DataFrame:
    names = register_processing(spark, lake, suffix)
    return table_report(spark, lake.database, [("processing", n) for n in names], with_columns=True).select(
        "table_name", "n_rows", "n_columns"
    )
