"""From raw documents to sharded training data, one stage after another.

Each stage takes all that the stage before it kept and returns documents; the
last one adds the shard.  Stages are written to the cluster's shared folder and
read again, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm import decontaminate, fingerprints, languages, mixing, shards
from lakezones.session import read_table, stored


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name each document's language; texts that have none, being null or without a letter, go."""
    whole = docs.select("text", "lang", F.struct(*docs.columns).alias("document"))
    found = languages.with_language(whole, languages.fit_documents(docs))
    named = F.when(F.col("lang_pred") != languages.UNKNOWN, F.col("lang_pred")).otherwise(F.col("lang"))
    return (
        found.where(F.col("text").rlike(r"\p{L}"))
        .select(F.col("document").withField("lang", named).alias("document"))
        .select("document.*")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return fingerprints.one_per_group(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents out to shards."""
    return shards.with_shards(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("benchmark", benchmark),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
