"""Keyed upserts into a bucketed Parquet table that changes from version to version.

Rows are stored in buckets by a hash of their key.  An update reads only the
buckets its batch touches, writes their new contents to a new folder, and then
publishes a version: one small file that names the folder of every bucket and
the number of buckets.  Readers follow the newest version, so a stop at any
point leaves the old table or the new one whole, and a replayed batch changes
nothing.  One writer updates a table at a time.  Folders that the newest
version doesn't name can be deleted once no reader of older versions is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
TASKS_PER_BUCKET = 4
_VERSION = "number long, n_buckets int, folders map<string,string>"


@dataclass(frozen=True)
class Version:
    """The folder of every bucket that holds rows."""

    number: int
    n_buckets: int
    folders: dict[int, str] = field(default_factory=dict)


def bucket_of(keys: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def current_version(spark: SparkSession, table_path: str) -> Version | None:
    """The newest published version, or None if there is no table yet.

    Any other failure to open the table is raised.
    """
    versions = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    try:
        newest = versions.load(f"{table_path}/versions").agg(F.max("path")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if newest is None:
        return None
    row = spark.read.schema(_VERSION).option("mode", "FAILFAST").json(newest).first()
    return Version(row["number"], row["n_buckets"], {int(k): v for k, v in row["folders"].items()})


def read_buckets(
    spark: SparkSession, table_path: str, version: Version, buckets: Sequence[int] | None = None
) -> DataFrame | None:
    """Rows of some or all buckets with their bucket number; None if they hold none."""
    wanted = version.folders if buckets is None else [b for b in buckets if b in version.folders]
    paths = [f"{table_path}/data/{version.folders[b]}/bucket={b}" for b in wanted]
    return spark.read.parquet(*paths) if paths else None


def _filled_buckets(spark: SparkSession, path: str) -> list[int]:
    """The buckets that have files under ``path``; only the listing is read."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.parquet").load(path)
    return [r[0] for r in files.select(F.regexp_extract("path", r"/bucket=(\d+)/", 1).cast("int")).distinct().collect()]


def replace_buckets(
    spark: SparkSession, table_path: str, rows: DataFrame, buckets: Sequence[int], n_buckets: int, before: Version | None
) -> None:
    """Write the new contents of ``buckets`` and publish them as the next version.

    A version with another number of buckets starts afresh.  Buckets
    that have no rows left are in no folder.
    """
    folder = uuid.uuid4().hex
    path = f"{table_path}/data/{folder}"
    rows.withColumn("bucket", F.col(BUCKET)).write.partitionBy("bucket").parquet(path)
    kept = before.folders if before and before.n_buckets == n_buckets else {}
    kept = {b: f for b, f in kept.items() if b not in set(buckets)}
    folders = {str(b): f for b, f in {**kept, **dict.fromkeys(_filled_buckets(spark, path), folder)}.items()}
    number = before.number + 1 if before else 0
    # A single file appears whole when its write is committed.
    version = spark.createDataFrame([(number, n_buckets, folders)], _VERSION).coalesce(1)
    version.write.json(f"{table_path}/versions/{number:012d}-{folder}")


def update_buckets(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame | None, DataFrame], DataFrame],
    n_buckets: int = 64,
) -> list[int]:
    """Replace each bucket that ``batch`` touches by ``combine(stored, incoming)``.

    ``combine`` gets the stored rows of those buckets, None if there are none,
    and keeps the column BUCKET.  ``n_buckets`` counts for a new table only; a
    stored table keeps its own.  Returns the touched buckets.
    """
    before = current_version(spark, table_path)
    n_buckets = before.n_buckets if before else n_buckets
    incoming = batch.withColumn(BUCKET, bucket_of(keys, n_buckets))
    # At most n_buckets integers.
    touched = sorted(r[0] for r in incoming.select(BUCKET).distinct().collect())
    if touched:
        stored = read_buckets(spark, table_path, before, touched) if before else None
        rows = _spread(combine(stored, incoming), keys)
        replace_buckets(spark, table_path, rows, touched, n_buckets, before)
    return touched


def _spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write each bucket from a few tasks: few files, and no task with a whole large bucket."""
    return rows.repartition(BUCKET, F.pmod(F.xxhash64(F.lit(1), *keys), F.lit(TASKS_PER_BUCKET)))


def merge_latest(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    order_col: str,
    n_buckets: int = 64,
) -> list[int]:
    """Upsert ``batch``: the row with the greatest ``order_col`` of each key stays.

    A stored row stays on equal terms, so older or repeated rows change nothing.
    """

    def newest(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        rows = incoming.withColumn("_src", F.lit(1))
        if stored is not None:
            rows = stored.withColumn("_src", F.lit(0)).unionByName(rows)
        first = Window.partitionBy(*keys).orderBy(F.col(order_col).desc(), "_src")
        return rows.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn", "_src")

    return update_buckets(spark, table_path, batch, keys, newest, n_buckets)


def rebucket(spark: SparkSession, table_path: str, keys: Sequence[str], n_buckets: int) -> None:
    """Store the table in another number of buckets; its rows stay as they are."""
    before = current_version(spark, table_path)
    if before is None:
        raise ValueError(f"no table at {table_path}")
    stored = read_buckets(spark, table_path, before)
    if stored is None or before.n_buckets == n_buckets:
        return
    rows = stored.withColumn(BUCKET, bucket_of(keys, n_buckets))
    filled = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())
    replace_buckets(spark, table_path, _spread(rows, keys), filled, n_buckets, before)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of the table without its bucket column."""
    version = current_version(spark, table_path)
    rows = read_buckets(spark, table_path, version) if version else None
    if rows is None:
        raise ValueError(f"no table at {table_path}")
    return rows.drop(BUCKET)


def arrival_batches(df: DataFrame, order_col: str, n_batches: int, accuracy: int = 100000) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` consecutive slices of ``order_col``.

    Slice edges are approximate quantiles of the column (one small
    aggregation); every row falls in exactly one slice.
    """
    probs = [i / n_batches for i in range(1, n_batches)]
    edges = df.agg(F.percentile_approx(order_col, probs, accuracy).alias("q")).first()["q"] or []
    c = F.col(order_col)
    batches = []
    lower = None
    for edge in list(edges) + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (c > F.lit(lower))
        if edge is not None:
            cond = cond & (c <= F.lit(edge))
        batches.append(df.where(cond))
        lower = edge
    return batches
