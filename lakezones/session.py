"""Session helpers: where a job may write its own files, and how tables are read."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write under it.  A
    local session without the setting gets a fresh folder under the system
    temporary directory; a cluster session without it is an error, because a
    machine-local folder is not visible to every executor.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder and return it."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    root = shared_root(spark)
    path = f"{root}/lakezones/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(source_root: str, name: str) -> str:
    return f"{source_root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    """Read one source table ``<source_root>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared root and read it back.

    It cuts the lineage: what follows reads a file that every executor can
    reach, and repeats none of the work before it when an executor is lost.
    """
    path = f"{fresh_dir(df.sparkSession, label)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for databases and views of one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def stored_rows(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """A stored copy of ``df`` in which every row has a number of its own, and that column's name.

    The numbers tell rows apart whose own ids are null or repeat.
    """
    name = unique_name("row")
    return stored(df.withColumn(name, F.monotonically_increasing_id()), label), name


def sending_dir(spark: SparkSession, label: str) -> str:
    """A new local folder for files that Spark's driver sends to every executor (``SparkContext.addFile``).

    It lies under the shared root where that is a mounted folder; where it is
    an object store, only the driver reads the files, and from its own disk.
    """
    root = shared_root(spark)
    local = root.removeprefix("file:") if (root.startswith("file:") or "://" not in root) else tempfile.mkdtemp(prefix="run-")
    path = os.path.join(local, "lakezones", f"{label}-{uuid.uuid4().hex[:12]}")
    os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Arrow-batched helpers run in Python worker processes, which import the
    package.  When it is not installed on the cluster, a zip of it is added
    to the session once (``SparkContext.addPyFile``), which Spark copies to
    every executor and puts on the workers' path.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(sending_dir(spark, "pyfiles"), "lakezones.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
