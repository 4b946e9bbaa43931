"""SimHash groups against a plain comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from lakezones.llm.fingerprints import close_pairs, near_duplicates, one_per_group, simhash

SCHEMA = "doc_id long, text string, bits string"


def plain_simhash(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_simhash(text) for _, text in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    first = {}
    for (doc_id, _), x in zip(rows, label):
        first[x] = min(doc_id, first.get(x, doc_id))
    return sorted((doc_id, f"{p:016x}", first[x]) for (doc_id, _), p, x in zip(rows, prints, label))


def made_up_rows():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one two"), (6, "ONE\tTwo"), (7, " "), (8, "a b c")]
    for group in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([30, 300, 1500]))]
        for copy in range(6):
            edited = list(text)
            for _ in range(copy // 2):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            rows.append((100 * group + copy + 10, " ".join(edited)))
    return rows + [rows[-1]]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    found = near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    assert sorted(map(tuple, found.collect())) == plain_groups(rows)


def test_long_text_is_hashed_whole():
    text = "start " + "same words again " * 30000 + "end"
    assert simhash(text) == plain_simhash(text)


def test_pairs_of_bit_flips_are_all_found(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), n)) for n in range(5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {tuple(r) for r in close_pairs(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    assert found == {(a, b) for a in signed for b in signed if a < b and near(a, b)}
    with pytest.raises(ValueError):
        close_pairs(spark.createDataFrame([(1,)], "bits long"), 4)


def test_one_of_each_group_stays_with_all_columns(spark):
    rows = [(3, "a b c d", "x"), (1, "A b c d", "y"), (2, "other text here", None), (2, "other text here", None)]
    rows += [(2, "shares its id only", "x"), (None, "z", "z"), (None, "Z", "z"), (None, "a b c d", "z"), (None, "y", "z")]
    kept = one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "bits"]
    found = [(r.doc_id, (r.text or "").lower(), r.bits) for r in kept.collect()]
    assert sorted(found, key=str) == [
        (1, "a b c d", "y"),
        (2, "other text here", None),
        (2, "shares its id only", "x"),
        (None, "y", "z"),
        (None, "z", "z"),
    ]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == 0
    assert one_per_group(none.withColumn("n", F.lit(1))).count() == 0
