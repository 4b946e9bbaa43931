"""Shards are even, gapless and nearly still when their number grows."""

import zlib

import numpy as np
import pytest

from lakezones.llm.shards import jump_hash, shard_plan, with_shards


def plain_jump(key, shards):
    place, after = -1, 0
    while after < shards:
        place = after
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        after = int((place + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return place


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 20000).astype(np.uint64)
    before = jump_hash(keys, 1)
    assert not before.any()
    for shards in (2, 3, 24, 25):
        before, after = jump_hash(keys, shards - 1), jump_hash(keys, shards)
        assert after[:50].tolist() == [plain_jump(int(k), shards) for k in keys[:50]]
        assert set(after[before != after]) == {shards - 1}
        assert np.bincount(after).max() < 1.2 * len(keys) / shards


def test_plan(spark):
    rows = [(i, f"text é {i}", "x") for i in range(3000)] + [(3000, None, "x"), (None, "no id", "x"), (5, "text é 5", "x")]
    found = shard_plan(spark.createDataFrame(rows, "doc_id long, text string, slot string")).collect()
    assert len(found) == len(rows)
    texts = {i: (t or "").encode() for i, t, _ in rows}
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r["size"] == len(texts[r.doc_id]) + 8
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id])
        assert r.law == "key"
        assert r.grown_shard in (r.shard, 24)
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shard_column_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, "old"), (1, "old")], "doc_id long, shard string")
    assert len({r.shard for r in with_shards(docs).collect()}) == 1
    assert shard_plan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        with_shards(docs, 0)
