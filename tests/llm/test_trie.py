"""The prefix tree against a plain one built from all conversations at once."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from lakezones.llm import trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, path string"


def plain(chats):
    """Every node, from the lists of turns alone."""
    members = defaultdict(list)
    for conv_id, turns in chats:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns) == depth))
    rows = set()
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c, last in sorted(found) if last)
        rows.add(
            (
                min(found)[0],
                len(node),
                min(members[node[:-1]])[0] if node else None,
                len(found),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def tree(spark, chats, shards):
    df = spark.createDataFrame([(c, t, "kept out") for c, t in chats], SCHEMA)
    rows = [tuple(r) for r in trie.prefix_tree(df, shards).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_equals_a_plain_tree(spark, shards, monkeypatch):
    monkeypatch.setattr(trie, "SAMPLE_PER_SHARD", 2)
    rng = random.Random(shards)
    # Made-up turns; many conversations are equal, and some have none.
    turns = [("user", "a b c"), ("assistant", "a b c"), ("user", ""), ("", "x  y\tz")]
    chats = [(i, rng.choices(turns, [9, 2, 1, 1], k=rng.randrange(5))) for i in range(120)]
    chats += [(i, [turns[0]] * 3) for i in range(120, 200)]
    assert tree(spark, chats, shards) == plain(chats)


def test_odd_rows(spark):
    rows = [(7, None), (3, [(None, None)]), (5, [("", "")]), (5, [("", "")]), (None, [("user", "gone")])]
    assert tree(spark, rows, 2) == plain([(7, []), (3, [("", "")]), (5, [("", "")]), (5, [("", "")])])
    assert tree(spark, [], 2) == set()
    assert tree(spark, [(1, [])], 2) == plain([(1, [])])


def test_whole_chats_order_their_turns(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "b")]
    found = trie.whole_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert [tuple(t) for t in found.turns] == [("", "a"), ("user", ""), ("user", "b"), ("user", "c")]


def test_shards_share_the_largest_group(spark):
    """Equal conversations are cut apart too, so no task gets them all."""
    paths = spark.createDataFrame([(i, [b"same"], [1]) for i in range(1000)], "conv_id long, path array<binary>, words array<long>")
    skeleton = trie.Skeleton(trie._splitters(paths, 10))
    shards = [skeleton.shard([b"same"], i) for i in range(1000)]
    assert max(shards.count(s) for s in set(shards)) < 250 and len(skeleton.nodes) == 2
