"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents link where at most three differ.  To
find such pairs without comparing all, a fingerprint is mapped to the number of
set bits in each of its 32 two-bit segments.  The Manhattan distance of two
such vectors never exceeds the number of differing bits.  Of three differing
bits at most one lies in one of the two halves, so some half has vectors that
are equal or one step apart in one segment.  Cells of the grid of each half are
therefore joined with themselves and with the cells one step up, and the pairs
found are checked bit by bit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakezones.operators.graph import connected_components
from lakezones.session import read_table, ship_package, stored, stored_rows

SEED = 42
BLOCK = 1 << 16
MAX_DISTANCE = 3
_LANES = np.uint64(0x0101010101010101)
_EVEN_BITS = 0x55555555
_HALF = 0xFFFFFFFF


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes set each bit, bit 0 first.

    Eight counters of a byte each share one word, so up to 255 hashes are
    added without unpacking their bits.
    """
    padded = np.zeros(-len(hashes) % 255 + len(hashes), np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)
    for shift in range(8):
        lanes = ((padded >> np.uint64(shift)) & _LANES).reshape(-1, 255).sum(axis=1)
        counts[:, shift] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts.ravel()


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text, unsigned; 0 if it has no word.

    Words are runs without ASCII white space, A-Z in lower case.  A bit is set
    if more than half of the shingles' XXH64 hashes set it, repeats included.
    A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    first = np.concatenate([[0], ends[: len(words) - width] + 1])
    last = ends[width - 1 :]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(first), BLOCK):
        block = zip(first[at : at + BLOCK].tolist(), last[at : at + BLOCK].tolist())
        counts += _bit_counts(np.array([digest(joined[i:j], SEED) for i, j in block], np.uint64))
    return int(np.packbits(counts * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits): the fingerprint of each document as a signed long."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(T.LongType())
    def bits(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"))


def _segment_counts(half: Column) -> Column:
    """Set bits of the 16 two-bit segments of half a fingerprint, two bits each."""
    mask = F.lit(_EVEN_BITS)
    return half.bitwiseAND(mask) + F.shiftrightunsigned(half, 1).bitwiseAND(mask)


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b): all pairs of different fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per distinct value of ``bits``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}: a wider search needs cells more than a step apart")
    low, high = F.col("bits").bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned("bits", 32)
    halves = prints.select(
        "bits",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("half"), _segment_counts(low).alias("cell")),
                F.struct(F.lit(1).alias("half"), _segment_counts(high).alias("cell")),
            )
        ).alias("at"),
    ).select("bits", "at.half", "at.cell")
    up = [
        F.when(F.shiftright("cell", 2 * i).bitwiseAND(F.lit(3)) < 2, F.col("cell") + F.lit(1 << 2 * i))
        for i in range(16)
    ]
    probes = halves.select(
        F.col("bits").alias("other"), "half", F.col("cell").alias("home"), F.explode(F.array("cell", *up)).alias("cell")
    ).where("cell IS NOT NULL")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_distance
    once = (F.col("home") != F.col("cell")) | (F.col("bits") < F.col("other"))
    return (
        halves.join(probes, ["half", "cell"])
        .where(near & once & (F.col("bits") != F.col("other")))
        .select(F.least("bits", "other").alias("a"), F.greatest("bits", "other").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links, the
    row's own included.  Documents with equal fingerprints are joined as one,
    so a group of copies costs a row each, not a pair each.  Texts that are
    null or have no word have fingerprint 0 and link like any other; repeated
    rows return as often as they come.  Rows without a doc_id get the id of
    their equals, if any has one, but link no others.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "classes")
    first = classes.where("first_id IS NOT NULL")
    links = (
        close_pairs(classes.select("bits"), max_distance)
        .join(first.select(F.col("bits").alias("a"), F.col("first_id").alias("src")), "a")
        .join(first.select(F.col("bits").alias("b"), F.col("first_id").alias("dst")), "b")
    )
    components = connected_components(spark, links).withColumnRenamed("node", "first_id")
    named = classes.join(components, "first_id", "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one of the smallest doc_id.

    All columns stay.  Groups are of texts: rows without a doc_id and different
    texts that share one stay as well, unless they have a near-duplicate.  A
    row with a doc_id goes before one without.
    """
    rows, row = stored_rows(docs, "documents")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    kept = (
        rows.select("doc_id", row)
        .join(groups.select(F.col("doc_id").alias(row), "component_id"), row)
        .groupBy("component_id")
        .agg(first.alias("first"))
        .select(F.col(f"first.{row}").alias(row))
    )
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, source_root: str) -> DataFrame:
    """Group the documents table into near-duplicates by fingerprint."""
    return near_duplicates(read_table(spark, source_root, "documents"))
