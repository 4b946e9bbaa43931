"""Parquet and CSV sinks that replace a path's contents safely."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lakezones.config import DIALECT, CsvDialect
from lakezones.sources.paths import paths_overlap


class OverlappingPathError(ValueError):
    """A sink was aimed at a path its own input is read from."""


def _writer(df: DataFrame, path: str, mode: str, parts: list[str], dynamic: bool, sources: Iterable[str] | None):
    if mode == "overwrite" and not (parts and dynamic):
        if sources is None:
            raise ValueError(f"name the paths that the rows for {path} are read from: overwriting clears it first")
        for source in sources:
            if paths_overlap(source, path):
                raise OverlappingPathError(f"refusing to overwrite {path}: it holds input {source}")
    writer = df.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    return writer


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Iterable[str] = (),
    sources: Iterable[str] | None = None,
    dynamic: bool = True,
) -> None:
    """Write ``df`` as a Parquet dataset, by default replacing what is there.

    With ``partition_by`` and ``dynamic`` the write uses dynamic partition
    overwrite, so only the partitions present in ``df`` are replaced, after
    every task has read its input; such a write may read the partitions it
    replaces (a merge).  Any other overwrite clears the target first, so it
    needs ``sources``, the paths its rows are read from (empty if none), and
    refuses to touch them.
    """
    _writer(df, path, mode, list(partition_by), dynamic, sources).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    dialect: CsvDialect = DIALECT,
    partition_by: Iterable[str] = (),
    sources: Iterable[str] | None = None,
    dynamic: bool = True,
) -> None:
    """Write ``df`` as CSV part files, each with a header line.

    Partitioned writes replace only the partitions present unless
    ``dynamic`` is off.  Arrays, maps and structs are refused by Spark's CSV
    writer.
    """
    _writer(df, path, mode, list(partition_by), dynamic, sources).options(**dialect.write_options()).csv(path)
