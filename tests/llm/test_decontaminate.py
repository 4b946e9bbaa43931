"""Planted benchmark passages are found, also with words changed; chance matches aren't."""

import random
from itertools import combinations

import numpy as np

from lakezones.llm.decontaminate import contaminated, overlap, without_benchmark

SCHEMA = "doc_id long, text string, words string"


def made_up(rng, n):
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(99)}" for _ in range(n)]


def test_planted_passages(spark):
    rng = random.Random(4)
    items = [made_up(rng, rng.choice([8, 15, 40, 60])) for _ in range(30)]
    docs, planted = [], set()
    for doc_id in range(200):
        words = made_up(rng, rng.choice([5, 100, 3000]))
        if doc_id % 4 == 0:
            k = rng.randrange(len(items))
            passage = [w.upper() for w in items[k]]
            for i in range(5, len(passage), 11):  # made-up substitutions, one word in eleven
                passage[i] = "changed"
            at = rng.randrange(len(words))
            words[at:at] = passage
            planted.add((doc_id, k))
        elif doc_id % 4 == 1:  # too short a share to be evidence
            words[2:2] = items[rng.randrange(len(items))][:6]
        docs.append((doc_id, ", ".join(words), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, "short", "x"), docs[0]]
    tests = [(i, "\n".join(w)) for i, w in enumerate(items)] + [(90, None), (91, ""), (92, "few words only")]
    frame = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame(tests, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(frame, benchmark).collect()}
    assert found == planted
    clean = without_benchmark(frame, benchmark)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(d for d, *_ in docs if d not in {p for p, _ in planted})


def test_every_allowed_change_of_a_short_passage_is_found(spark):
    rng = random.Random(6)
    items, docs = [], []
    for size, changes in [(8, 1), (9, 1), (10, 2), (11, 2), (12, 2)]:
        items.append((size, " ".join(made_up(rng, size))))
        for places in combinations(range(size), changes):
            words = items[-1][1].split()
            for place in places:  # made-up substitutions
                words[place] = "changed"
            docs.append((len(docs), " ".join(["before", *words, "after"]), str(size)))
    frame = spark.createDataFrame(docs, SCHEMA)
    found = contaminated(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, str(r.item_id)) for r in found} == {(doc_id, size) for doc_id, _, size in docs}


def test_items_of_few_words(spark):
    """Up to four words must all be there; of five to seven, one may be changed."""
    rng = random.Random(7)
    items = [(size, " ".join(made_up(rng, size))) for size in range(1, 8)]
    docs = [(size, f"Before, {text.upper()}; after. {text}", "x") for size, text in items]
    changed = [(100 * size + i, text.split(), i) for size, text in items for i in range(size)]
    docs += [(i, " ".join(["a", *words[:at], "changed", *words[at + 1 :], "b"]), "x") for i, words, at in changed]
    docs += [(20, items[2][1], "x"), (21, "other", "x"), (22, None, "x")]
    frame = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(map(tuple, contaminated(frame, benchmark).collect()))
    near = [(100 * size + i, size, size - 1, size) for size in (5, 6, 7) for i in range(size)]
    assert found == [(size, size, size, size) for size in range(1, 8)] + [(20, 3, 3, 3)] + near
    clean = {r.doc_id for r in without_benchmark(frame, benchmark).collect()}
    assert clean == {d for d, *_ in docs} - {5, 6, 7} - {n[0] for n in near}


def test_clean_rows_stay_whatever_their_id(spark):
    item = " ".join(made_up(random.Random(8), 15))
    docs = [(None, item, "x"), (None, "clean", "x"), (1, item, "x"), (1, "clean too", "x")]
    clean = without_benchmark(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.text for r in clean.collect()) == ["clean", "clean too"]


def test_overlap_needs_a_window_that_agrees():
    item = np.arange(20)
    doc = np.concatenate([[-1] * 5, item, [-1] * 5])
    assert overlap(doc, item, 5) == 20
    assert overlap(doc, item, 6) == 0
    changed = doc.copy()
    changed[5:25:3] = -9
    assert overlap(changed, item, 5) == 0
    assert overlap(doc[:16], item, 5) == 0
    assert overlap(doc[:17], item, 5) == 12


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j", "x")], SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(docs, none).count() == 0
    assert without_benchmark(docs, none).count() == 1
    assert contaminated(docs.limit(0), spark.createDataFrame([(1, "a b c d e f g h i j")], none.schema)).count() == 0
