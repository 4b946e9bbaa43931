"""Shards that keep nearly all rows in place when their number grows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones.operators.ranks import numbered
from lakezones.session import read_table, ship_package

SHARDS = 24
_FACTOR = np.uint64(2862933555777941757)  # of the generator that jump consistent hashing draws from


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Jump consistent hash: the shard, from 0, of each 64-bit key.

    A key draws the shard counts at which it would move; its shard is the last
    such count below ``shards``.  One more shard so takes its share of keys
    from all others, and no key moves between those.
    """
    state = keys.astype(np.uint64)
    shard, after = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = after[moving]
        state[moving] = state[moving] * _FACTOR + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        after[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[after[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row by its key; rows without a key go to one shard like any other key."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf(T.IntegerType())
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def with_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``shard``; a column of that name is replaced.

    The key and the number of shards alone decide, so rows that repeat a key
    stay together and a rerun changes nothing.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("shard", shard_of(F.col(key), shards))


def shard_plan(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where each row of ``docs`` (doc_id, text) goes, and where with one more shard.

    (doc_id, size, text_crc32, law, shard, slot, grown_shard).  ``size`` is the
    text's bytes in UTF-8 plus 8 for its id, ``slot`` the row's place in its
    shard, gapless from 0 in the order of ids.  A null text has no bytes.
    """
    ship_package(docs.sparkSession)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    narrow = docs.select(
        "doc_id",
        (F.octet_length(data) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    placed = numbered(narrow, "shard", [F.col("doc_id"), F.col("text_crc32")], "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def document_shards(spark: SparkSession, source_root: str) -> DataFrame:
    """Deal the documents table out to shards."""
    return shard_plan(read_table(spark, source_root, "documents"))
