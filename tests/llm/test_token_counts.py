"""Counts after edits against encoding the edited texts from scratch."""

import os
import random

import pytest

from lakezones.llm import token_counts
from lakezones.llm.token_counts import TokenTree, apply_edits, count_tokens, leaves, tokenizer

PIECES = ["word", " ", "  ", "\n", "\n\n ", "'s", "it's", "12", "é", "日本", "!?", " the", " ", "x" * 700, "\t", "😀"]


@pytest.fixture(scope="module")
def encoding():
    return tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))


def test_leaves_add_up(encoding):
    rng = random.Random(1)
    for _ in range(150):
        text = "".join(rng.choices(PIECES, k=rng.choice([0, 1, 9, 300])))
        cut = leaves(text, 20)
        assert "".join(cut) == text
        assert sum(len(encoding.encode_ordinary(t)) for t in cut) == len(encoding.encode_ordinary(text))


def test_edited_counts_equal_a_fresh_count(encoding, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 24)
    monkeypatch.setattr(leaves, "__defaults__", (24,))
    rng = random.Random(2)
    for _ in range(60):
        text = "".join(rng.choices(PIECES, k=rng.choice([0, 1, 60, 200])))
        tree = TokenTree.of(text, encoding)
        for _ in range(12):
            start, removed = rng.randint(0, len(text)), rng.choice([0, 1, 3, 80])
            inserted = "".join(rng.choices(PIECES, k=rng.choice([0, 1, 4])))
            text = text[:start] + inserted + text[start + removed :]
            tree.edit(start, removed, inserted, encoding)
            assert "".join(tree.texts) == text
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encoding.encode_ordinary(text)))


def test_only_touched_leaves_are_encoded_again(spark, encoding):
    text = "some words to count " * 5000
    rows = [(1, text, "x"), (2, None, "x"), (3, "", "x"), (3, "", "x")]
    counted = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, edits string"))
    edits = "array(named_struct('start', 70000, 'removed', 4, 'inserted', 'new'), named_struct('start', 0, 'removed', 0, 'inserted', cast(null as string)))"
    found = {r.doc_id: r for r in apply_edits(counted.selectExpr("*", f"{edits} edits")).collect()}
    assert found[1].n_tokens == len(encoding.encode_ordinary(text[:70000] + "new" + text[70004:]))
    assert found[1].tokens_before == len(encoding.encode_ordinary(text))
    assert found[1].encoded_chars < 5000
    assert found[2].n_tokens == found[3].n_tokens == 1
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_without_blanks_are_cut_too(encoding):
    text = "北京大学在北京，东京大学在东京。" * 3000
    tree = TokenTree.of(text, encoding)
    assert tree.edit(20000, 1, "京", encoding) < 2000
    assert tree.tokens[1] == len(encoding.encode_ordinary("".join(tree.texts)))
