"""Find benchmark passages in training documents, also with words substituted.

Fixed masks over eight consecutive words leave two of them out, so a hash of
the rest still matches where such a word was changed.  Items too short for a
mask are hashed whole, and without each of their words in turn.  Hashes of documents and of benchmark items are joined,
and around each hit the two texts are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.words import buffers, byte_class, mixed, spans, word_hashes
from lakezones.session import read_table, ship_package, stored, stored_rows

# Wherever a fifth of 8 to 12 words in a row is changed, some mask still matches.
MASKS = ("01111011", "10111011", "11001111", "11010111", "11011011", "11111001", "11111010")
SPAN = len(MASKS[0])
WINDOW = 12
SIMILARITY = 0.8
FILTER_BITS = 26
LEAST_WORDS = 5


def text_words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, rows): the words of all texts in order, and the text each is from."""
    inside = byte_class(digits=True)
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for buffer, pieces, owners in buffers(texts):
        data, starts, ends = spans(buffer, inside)
        hashes.append(word_hashes(data, starts, ends))
        rows.append(owners[np.searchsorted(pieces, starts - 1, side="right") - 1])
    return np.concatenate(hashes), np.concatenate(rows)


def seeds(words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, (places, hashes) of all runs of SPAN words within one text."""
    n = len(words) - SPAN + 1
    if n <= 0:
        return
    places = np.flatnonzero(rows[:n] == rows[SPAN - 1 :])
    for number, mask in enumerate(MASKS):
        total = np.full(n, number + 1, np.uint64)
        for offset, cared in enumerate(mask):
            if cared == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + n]
        yield places, mixed(total[places])


def whole_runs(words: np.ndarray, rows: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, hashes) of all runs of ``size`` words, fewer than SPAN, within one text.

    First of whole runs, then with each word left out in turn, if the others
    are enough to agree.
    """
    n = max(0, len(words) - size + 1)
    places = np.flatnonzero(rows[:n] == rows[size - 1 :])
    for left_out in range(-1, size if size - 1 >= SIMILARITY * size else 0):
        total = np.full(len(places), len(MASKS) + SPAN * size + left_out + 2, np.uint64)
        for offset in range(size):
            if offset != left_out:
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[places + offset]
        yield places, mixed(total)


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)


def _item_seeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        words, rows = text_words(frame["text"])
        first = np.searchsorted(rows, np.arange(len(frame)))
        count = np.bincount(rows, minlength=len(frame))
        found = [(0, places, hashes) for places, hashes in seeds(words, rows)]
        for size in range(1, SPAN):
            for places, hashes in whole_runs(words, rows, size):
                whole = count[rows[places]] == size
                found.append((size, places[whole], hashes[whole]))
        for size, places, hashes in found:
            one, two = _slots(hashes)
            yield pd.DataFrame(
                {
                    "item": frame["item"].to_numpy()[rows[places]],
                    "item_at": places - first[rows[places]],
                    "seed": hashes.view(np.int64),
                    "one": one,
                    "two": two,
                    "size": size,
                }
            )


def _item_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        words, rows = text_words(frame["text"])
        cuts = np.searchsorted(rows, np.arange(1, len(frame)))
        yield pd.DataFrame({"item": frame["item"], "item_words": np.split(words.view(np.int64), cuts)})


def _seed_filter(found: DataFrame) -> np.ndarray:
    """A bitmap of 2**FILTER_BITS slots in which each seed sets two.

    Spark builds it in pieces of 4 KB, so at most 8 MB reach the driver,
    whatever the size of the benchmark.
    """
    slots = found.select(F.explode(F.array("one", "two")).alias("slot")).select((F.col("slot") + 1).alias("slot"))
    pieces = slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in pieces.toLocalIterator():
        piece = np.frombuffer(row["bits"], np.uint8)
        start = (row["bucket"] - 1) * 4096
        bits[start : start + len(piece)] = piece
    return bits


def _suspects(frames: Iterator[pd.DataFrame], bits: np.ndarray, sizes: list[int]) -> Iterator[pd.DataFrame]:
    """Stretches of documents around seeds that the benchmark may hold.

    ``sizes`` has the numbers of words of items that are hashed whole.  A run
    that may be such an item is a stretch of its own, once for each document.
    """

    def hit(slots: np.ndarray) -> np.ndarray:
        return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

    def known(hashes: np.ndarray) -> np.ndarray:
        one, two = _slots(hashes)
        maybe = np.flatnonzero(hit(one))
        return maybe[hit(two[maybe])]

    for frame in frames:
        words, rows = text_words(frame["text"])
        places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for at, found in seeds(words, rows):
            maybe = known(found)
            places.append(at[maybe])
            hashes.append(found[maybe])
        at, found = np.concatenate(places), np.concatenate(hashes)
        order = np.argsort(at, kind="stable")
        at, found = at[order], found[order]
        new = (np.diff(at) > 2 * WINDOW) | (np.diff(rows[at]) != 0)
        out = []
        for group in np.split(np.arange(len(at)), np.flatnonzero(new) + 1) if len(at) else []:
            row = rows[at[group[0]]]
            low, high = np.searchsorted(rows, [row, row + 1])
            low, high = max(low, at[group[0]] - WINDOW), min(high, at[group[-1]] + SPAN + WINDOW)
            out.append(
                (
                    frame["doc_id"].iat[row],
                    words[low:high].view(np.int64),
                    (at[group] - low).astype(np.int32),
                    found[group].view(np.int64),
                )
            )
        for size in sizes:
            for at, found in whole_runs(words, rows, size):
                maybe = known(found)
                runs = pd.DataFrame({"row": rows[at[maybe]], "at": at[maybe], "seed": found[maybe].view(np.int64)})
                for row, start, seed in runs.drop_duplicates(["row", "seed"]).itertuples(index=False):
                    run = words[start : start + size].view(np.int64)
                    out.append((frame["doc_id"].iat[row], run, np.zeros(1, np.int32), np.array([seed], np.int64)))
        if out:
            yield pd.DataFrame(out, columns=["doc_id", "words", "places", "seeds"])


def overlap(words: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Equal words of a document and an item laid ``shift`` apart, 0 if they don't overlap enough.

    Some window of WINDOW words, or the whole item if it is shorter, must agree
    in a share of SIMILARITY.
    """
    start, end = max(0, shift), min(len(words), shift + len(item))
    same = words[start:end] == item[start - shift : end - shift]
    width = min(WINDOW, len(item))
    if len(same) < width:
        return 0
    sums = np.concatenate([[0], np.cumsum(same)])
    enough = (sums[width:] - sums[:-width]).max() >= SIMILARITY * width
    return int(sums[-1]) if enough else 0


def _verified(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        same = [overlap(w, i, s) for w, i, s in zip(frame["words"], frame["item_words"], frame["shift"])]
        yield frame[["doc_id", "item_id"]].assign(same_words=same, item_words=frame["item_words"].map(len))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, same_words, item_words): benchmark items found in ``docs``.

    Words are runs of letters and digits, whatever their case.  A document holds
    an item if twelve consecutive words of both, or all of a shorter item, agree
    in at least 80 %; ``same_words`` counts equal words of the best such place.
    So an item of fewer than five words must be there word for word, and one that
    is a common word or phrase is found wherever that stands.  Items without a word find
    nothing.  Rows that repeat an id count as one, and rows whose doc_id is null
    are reported together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = stored(benchmark.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()), "items")
    found = stored(
        items.mapInPandas(_item_seeds, "item long, item_at long, seed long, one long, two long, size int"), "item-seeds"
    )
    sizes = sorted(row["size"] for row in found.where("size > 0").select("size").distinct().collect())
    shared = spark.sparkContext.broadcast(_seed_filter(found))
    kind = docs.schema["doc_id"].dataType.simpleString()
    suspects = stored(
        docs.select("doc_id", "text")
        .mapInPandas(
            lambda frames: _suspects(frames, shared.value, sizes),
            f"doc_id {kind}, words array<long>, places array<int>, seeds array<long>",
        )
        .withColumn("stretch", F.monotonically_increasing_id()),
        "suspects",
    )
    hits = suspects.select("stretch", F.explode(F.arrays_zip("places", "seeds")).alias("hit")).select(
        "stretch", F.col("hit.places").alias("at"), F.col("hit.seeds").alias("seed")
    )
    aligned = (
        hits.join(found, "seed").select("stretch", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    )
    words = items.mapInPandas(_item_words, "item long, item_words array<long>").join(items.drop("text"), "item")
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    return (
        aligned.join(words, "item")
        .join(suspects.select("stretch", "doc_id", "words"), "stretch")
        .select("doc_id", "item_id", "words", "item_words", "shift")
        .mapInPandas(_verified, f"doc_id {kind}, item_id {item_kind}, same_words long, item_words long")
        .where("same_words > 0")
        .groupBy("doc_id", "item_id")
        .agg(F.max("same_words").alias("same_words"), F.max("item_words").alias("item_words"))
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whatever their doc_id; all columns stay.

    Items of fewer than ``least_words`` words, such as "Yes", remove nothing:
    clean texts hold them too.
    """
    rows, row = stored_rows(docs, "documents")
    found = contaminated(rows.select(F.col(row).alias("doc_id"), "text"), benchmark)
    found = found.where(F.col("item_words") >= least_words)
    return rows.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, source_root: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return contaminated(read_table(spark, source_root, "documents"), read_table(spark, source_root, "benchmark"))
