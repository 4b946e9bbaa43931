"""Mix documents of many sources to target weights by systematic sampling."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.operators.ranks import numbered
from lakezones.session import read_table, stored, stored_rows

WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""
    blanks = r"[\x20\x09-\x0D]+"
    padded = F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), blanks, " ")
    gaps = F.length(padded) - F.length(F.translate(padded, " ", ""))
    return F.coalesce(gaps - 1, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target): words to take from each source.

    Sources by code point, null last, weigh ``weights``, repeating.  Together
    they get ``share`` of all words, each at most ``most`` times its own; what
    a source can't take goes to the others by weight.  So a source gets its
    weight times one common level, or its limit if that is lower.  Sources are
    sorted by the level at which they fill, and the level of the mix is the one
    at which the rest takes exactly what is left.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    fill = Window.orderBy("fills_at", "weight", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = (
        per.withColumn("weight", weight)
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("level", (F.lit(float(share)) * F.sum("source_size").over(everyone) - full) / open_weight)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everyone))
    )
    target = F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def copies(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    row: str | None = None,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often the mix takes each row.

    All documents of a source expect target / source_size copies.  They are laid
    end to end, the longest first, one random offset is added, and a document is
    taken once for each whole number its stretch reaches.  As neighbours are of
    similar size, the words taken stay within about one document of the target,
    and equal seeds give equal mixes.  Null texts and texts without words have
    size 0 and are taken like others, at no words; a source without any word
    gives nothing.  Null is a source of its own.  ``row`` may name a column that
    tells apart rows of equal doc_id; it is returned as well.
    """
    ids = ["doc_id", row] if row else ["doc_id"]
    sizes = stored(docs.select(*ids, "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, most)
    # Rank by a key that isn't null: the source with a mark before it.
    keyed = sizes.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    order = [F.col("size").desc(), F.xxhash64(F.col("doc_id"), F.lit(seed)), *ids]
    ranked = numbered(keyed, "key", order, "place")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.lit(random.Random(seed).random())
    taken = F.floor(offset + rate * (F.col("place") + 1)) - F.floor(offset + rate * F.col("place"))
    return (
        ranked.alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select(*ids, "r.source", "size", "source_size", "target", taken.cast("int").alias("copies"))
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, whatever its doc_id; all columns stay."""
    rows, row = stored_rows(docs, "documents")
    taken = copies(rows, row=row, **options).where("copies > 0").select(row, F.col("copies").alias(f"{row}_copies"))
    each = F.explode(F.sequence(F.lit(1), f"{row}_copies")).alias(f"{row}_copy")
    return rows.join(taken, row).select(*docs.columns, each).select(*docs.columns)


def document_mix(spark: SparkSession, source_root: str) -> DataFrame:
    """How many words the mix takes from each document."""
    taken = copies(read_table(spark, source_root, "documents"))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
