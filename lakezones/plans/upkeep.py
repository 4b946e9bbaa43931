"""Upkeep of a lake that is loaded file by file: loads, erasure and compaction together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakezones.config import SCHEMAS, parse_schema
from lakezones.plans import increment
from lakezones.plans.erasure import erase_late_arrivals
from lakezones.plans.lake import FREE_TEXT_DATASETS, Lake, side_by_side


def load_lake(spark: SparkSession, lake: Lake) -> dict[str, list[str]]:
    """Load the new and corrected landing files of every dataset; returns their names per dataset.

    Rows of people and orders that were erased before don't come back: landing
    files that bring some are cleaned first, which loads them as well.  A run
    stopped part way can be repeated.
    """

    def load(name: str) -> list[str]:
        erase_late_arrivals(spark, lake, name)
        return increment.load_new_files(
            spark, lake.landing(name), lake.processing(name), parse_schema(SCHEMAS[name]), name in FREE_TEXT_DATASETS
        )

    return dict(zip(lake.datasets, side_by_side(4, load, lake.datasets)))


def compact_lake(spark: SparkSession, lake: Lake) -> None:
    """Merge the many small loads of every dataset into few files."""
    side_by_side(4, lambda name: increment.compact(spark, lake.processing(name)), lake.datasets)


def read_dataset(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return increment.read_loaded(spark, lake.processing(name))
