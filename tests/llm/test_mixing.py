"""Source targets against repeated resharing, and the words taken against the targets."""

import random

import pytest
from pyspark.sql import functions as F

from lakezones.llm.mixing import copies, mix, word_count

SCHEMA = "doc_id long, text string, source string, copies int"


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = dict.fromkeys(names, 0.0), set(), share * sum(sizes.values())
    while left > 1e-9:
        free = [s for s in names if s not in full]
        part = left / sum(weight[s] for s in free)
        for s in free:
            target[s] += part * weight[s]
        left = 0.0
        for s in free:
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([1, 5, 50, 400]), rng.choice(["a", "a", "a", "b", "B", "é", None, "c"]), 9) for i in range(900)]
    rows += [(1000, None, "a", 1), (1001, " \n", "empty", 1), (1002, "x y\x0bz", "b", 1), (1002, "x y\x0bz", "b", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_words_taken(docs):
    rows = copies(docs).collect()
    assert len(rows) == docs.count()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        assert 0 <= r.copies <= 2
    for source, target in plain_targets(sizes).items():
        mine = [r for r in rows if r.source == source]
        assert mine[0].source_size == sizes[source]
        assert mine[0].target == pytest.approx(target)
        assert abs(sum(r.copies * r["size"] for r in mine) - target) <= max(r["size"] for r in mine)


def test_equal_seeds_give_equal_mixes(docs):
    first = sorted(map(tuple, copies(docs).select("doc_id", "copies").collect()))
    assert first == sorted(map(tuple, copies(docs.repartition(7)).select("doc_id", "copies").collect()))


def test_mixed_rows_keep_their_columns(docs):
    found = mix(docs)
    assert found.columns == docs.columns
    assert found.exceptAll(docs.unionByName(docs)).count() == 0


def test_targets_hold_whatever_the_ids(docs):
    """Half the rows lose their id and others share one."""
    size = word_count(F.col("text"))
    blurred = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id") % 40))
    taken = {r.source: r.n for r in mix(blurred).groupBy("source").agg(F.sum(size).alias("n")).collect()}
    targets = copies(docs).select("source", "target").distinct().collect()
    assert len(targets) == 7
    for r in targets:
        assert abs(taken.get(r.source, 0) - r.target) <= 400


def test_word_count(spark):
    texts = [None, "", " ", "a", " a\t\x0b b\r\nc ", "a b"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.n for r in rows.select("i", word_count(F.col("t")).alias("n")).orderBy("i").collect()] == [0, 0, 0, 1, 3, 1]


def test_empty_and_wordless_tables(spark):
    assert copies(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.copies for r in copies(spark.createDataFrame([(1, None, None, 0)], SCHEMA)).collect()] == [0]
