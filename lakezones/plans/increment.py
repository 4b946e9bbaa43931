"""Load new and corrected landing files into a processing table, each exactly once.

Every run writes the rows of the files it loads to a folder of its own and then
publishes a ledger: one file that names, for each landing file, the run whose
rows count.  Readers follow the newest ledger.  So a corrected file replaces the
rows it brought before, and a run stopped at any point leaves no trace: its
rows are in no ledger, and the next run loads the same files again.  One writer
loads a table at a time.

Data folders belong to a generation.  Compaction, and a reload after landing
files were rewritten, put all rows that count into a new generation, publish its
ledger and then empty the older ones, so nothing that was dropped stays in a file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones.sources.csv import read_csv
from lakezones.sources.sinks import write_parquet

FILE = "_file"
LOAD = "_load"
FILE_BYTES = 64 << 20  # of landing files whose rows compaction puts into one file
_LEDGER = f"{FILE} string, length long, modified timestamp, {LOAD} string, n_rows long, digest decimal(38,0)"


def _folders(spark: SparkSession, path: str) -> set[str]:
    """The names of the folders at or below ``path`` that hold Parquet files.  They are only listed: no job runs."""
    files = spark.read.schema(_LEDGER).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    try:
        return {file.split("/")[-2] for file in files.parquet(path).inputFiles()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def current_ledger(spark: SparkSession, table_path: str) -> tuple[int, DataFrame]:
    """The number of the newest ledger and its rows, one per loaded file; 0 and none before the first load."""
    newest = max(_folders(spark, f"{table_path}/ledger"), default=None)
    if newest is None:
        return 0, spark.createDataFrame([], _LEDGER)
    return int(newest.split("-")[0]), spark.read.schema(_LEDGER).parquet(f"{table_path}/ledger/{newest}")


def landing_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """The files of a landing folder: name, path, length, time of change.  None is opened."""
    files = spark.read.format("binaryFile").load(landing_path)
    return files.select(F.col("_metadata.file_name").alias(FILE), "path", "length", F.col("modificationTime").alias("modified"))


def _digests(rows: DataFrame) -> DataFrame:
    """Rows and a digest of them per file, whatever their order."""
    values = [c for c in rows.columns if c not in (FILE, LOAD)]
    # A hash skips nulls, so it also takes where they are.
    row_hash = F.xxhash64(*values, *[F.col(c).isNull() for c in values]).cast("decimal(38,0)")
    return rows.groupBy(FILE).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(row_hash).alias("digest"))


def _generation(ledger: DataFrame) -> int:
    """The generation that new data belongs to."""
    return int(ledger.agg(F.coalesce(F.max(F.substring_index(LOAD, "/", 1).cast("int")), F.lit(0))).first()[0])


def _reader(spark: SparkSession, schema: T.StructType, multi_line: bool):
    def read(paths: list[str]) -> DataFrame:
        rows = read_csv(spark, paths, schema, multi_line=multi_line, mode="FAILFAST")
        return rows.select("*", F.col("_metadata.file_name").alias(FILE))

    return read


def _write_load(table_path: str, rows: DataFrame, generation: int) -> str:
    """Store rows, with the file each came from, as a load of their own; returns its name."""
    load = f"{generation}/{uuid.uuid4().hex}"
    rows.withColumn(LOAD, F.lit(load)).write.option("compression", "zstd").parquet(f"{table_path}/data/{load}")
    return load


def _entries(spark: SparkSession, table_path: str, load: str, files: DataFrame) -> DataFrame:
    """The part of a ledger for ``files`` (name, length, modified), whose rows are stored as ``load``."""
    digests = _digests(spark.read.parquet(f"{table_path}/data/{load}"))
    return files.join(digests, FILE, "left").select(
        FILE, "length", "modified", F.lit(load).alias(LOAD), F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "digest"
    )


def _publish(table_path: str, ledger: DataFrame, number: int, load: str) -> None:
    """Make ``ledger`` the newest.  A single file appears whole when its write is committed."""
    ledger.coalesce(1).write.parquet(f"{table_path}/ledger/{number:012d}-{load.split('/')[1]}")


def load_new_files(
    spark: SparkSession, landing_path: str, table_path: str, schema: T.StructType, multi_line: bool = False
) -> list[str]:
    """Load the landing files that are new or changed; returns their names, URL-encoded.

    A file is unchanged if its length and time are as loaded, or if it arrived
    again with the same rows.  Files that have left the landing folder keep
    their rows.  A malformed line or a wrong header fails the run.
    """
    read = _reader(spark, schema, multi_line)
    number, ledger = current_ledger(spark, table_path)
    arrived = new_files(spark, landing_path, ledger)
    again = [f for f in arrived if f["check"]]
    if again:
        found = {r[FILE]: (r["n_rows"], r["digest"]) for r in _digests(read([f["path"] for f in again])).collect()}
        same = {f[FILE] for f in again if found.get(f[FILE], (0, None)) == (f["old"]["n_rows"], f["old"]["digest"])}
        arrived = [f for f in arrived if f[FILE] not in same]
    if not arrived:
        return []

    files = spark.createDataFrame(
        [(f[FILE], f["length"], f["modified"]) for f in arrived], f"{FILE} string, length long, modified timestamp"
    )
    load = _write_load(table_path, read([f["path"] for f in arrived]), _generation(ledger))
    loaded = _entries(spark, table_path, load, files)
    _publish(table_path, ledger.join(files, FILE, "left_anti").unionByName(loaded), number + 1, load)
    return sorted(f[FILE] for f in arrived)


def new_files(spark: SparkSession, landing_path: str, ledger: DataFrame) -> list:
    """The landing files that ``ledger`` doesn't know as they are: name, path, length, modified, check, old.

    ``check`` marks those as long as the loaded file ``old``, which may hold the same rows.
    """
    before = ledger.select(FILE, F.struct("length", "modified", "n_rows", "digest").alias("old"))
    listed = landing_files(spark, landing_path).join(before, FILE, "left")
    same_length = F.coalesce(F.col("old.length") == F.col("length"), F.lit(False))
    touched = listed.where(~same_length | (F.col("old.modified") != F.col("modified")))
    # Only names of files to be read, which Spark needs on the driver anyway.
    return touched.select(FILE, "path", "length", "modified", same_length.alias("check"), "old").collect()


def _live_rows(spark: SparkSession, table_path: str, ledger: DataFrame) -> DataFrame | None:
    """The rows that ``ledger`` counts, with the file each came from; None if it names no load."""
    loads = [r[0] for r in ledger.select(LOAD).distinct().collect()]
    if not loads:
        return None
    rows = spark.read.parquet(*[f"{table_path}/data/{load}" for load in loads])
    return rows.join(ledger.select(FILE, LOAD), [FILE, LOAD], "left_semi").drop(LOAD)


def _replace_generation(spark: SparkSession, table_path: str, rows: DataFrame, files: DataFrame | None = None) -> None:
    """Publish ``rows`` of ``files`` as all that the table holds, and empty older data.

    Without ``files`` they are the rows that it holds already, so what the ledger
    says of each file stays true and isn't found out again.
    """
    number, ledger = current_ledger(spark, table_path)
    generation = _generation(ledger) + 1
    load = _write_load(table_path, rows, generation)
    entries = ledger.withColumn(LOAD, F.lit(load)) if files is None else _entries(spark, table_path, load, files)
    _publish(table_path, entries, number + 1, load)
    _empty_before(spark, table_path, generation)


def _empty_before(spark: SparkSession, table_path: str, generation: int) -> None:
    """Leave older generations without rows, also those that a stopped run has left behind.

    Each load has a folder of its own, and an emptied generation has none of them.
    """
    for old in range(generation):
        path = f"{table_path}/data/{old}"
        if _folders(spark, path) - {str(old)}:
            schema = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
            write_parquet(spark.createDataFrame([], schema), path, sources=())


def compact(spark: SparkSession, table_path: str) -> None:
    """Merge the data of all loads into few files, with the same rows; what no ledger counts any more goes.

    Tasks take several files each, so no row is shuffled.
    """
    _, ledger = current_ledger(spark, table_path)
    if (rows := _live_rows(spark, table_path, ledger)) is not None:
        n_files = 1 + ledger.agg(F.sum("length")).first()[0] // FILE_BYTES
        _replace_generation(spark, table_path, rows.coalesce(n_files))


def loaded_rows(spark: SparkSession, table_path: str, without: DataFrame) -> DataFrame | None:
    """The rows of all loaded files but those that ``without`` names; None if no such file was loaded."""
    _, ledger = current_ledger(spark, table_path)
    rows = _live_rows(spark, table_path, ledger.join(without, FILE, "left_anti"))
    return None if rows is None else rows.drop(FILE)


def departed_files(spark: SparkSession, landing_path: str, table_path: str) -> DataFrame:
    """The names of loaded files that have left the landing folder."""
    _, ledger = current_ledger(spark, table_path)
    return ledger.select(FILE).join(landing_files(spark, landing_path), FILE, "left_anti")


def reload_rewritten(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    schema: T.StructType,
    departed: DataFrame,
    staying: Callable[[DataFrame], DataFrame],
    multi_line: bool = False,
) -> None:
    """Take over a landing folder whose files were rewritten under new names.

    The new files stand for all loaded ones but the ``departed``, which had left
    the folder before that; of their rows, the ``staying`` ones are kept.
    """
    _, ledger = current_ledger(spark, table_path)
    listed = landing_files(spark, landing_path)
    gone = ledger.join(departed, FILE, "left_semi").join(listed, FILE, "left_anti")
    files = listed.select(FILE, "length", "modified").unionByName(gone.select(FILE, "length", "modified"))
    rows = _reader(spark, schema, multi_line)([r["path"] for r in listed.select("path").collect()])
    if (others := _live_rows(spark, table_path, gone)) is not None:
        rows = rows.unionByName(staying(others))
    _replace_generation(spark, table_path, rows, files)


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows that the newest ledger counts, without the columns that tell where they came from."""
    rows = _live_rows(spark, table_path, current_ledger(spark, table_path)[1])
    if rows is None:
        raise ValueError(f"nothing has been loaded into {table_path}")
    return rows.drop(FILE)
