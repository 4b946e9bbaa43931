"""Held-out accuracy, code-switched text, and forward-backward against all labellings."""

import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest

from lakezones.llm import languages

# Made-up syllables of two invented languages.
SOUNDS = {"aa": ["ka", "lo", "mi", "ta", "ru"], "zz": ["sch", "öb", "ung", "ze", "wort"]}


def text_in(language, words, rng):
    return " ".join("".join(rng.choices(SOUNDS[language], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    names = ["aa", "zz"] * 60
    return languages.fit([text_in(n, 80, rng) for n in names], names)


def test_forward_backward_equals_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    scores, move = rng.normal(size=(1, 5, 3)), rng.normal(size=(3, 3))
    held = np.array([[True] * 4 + [False]])
    found, pairs = languages.forward_backward(scores, held, move, np.array([False]), transitions=True)
    expected, moves, total = np.zeros((4, 3)), np.zeros((3, 3)), 0.0
    for labels in itertools.product(range(3), repeat=4):
        steps = list(itertools.pairwise(labels))
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(labels)) + sum(move[s] for s in steps))
        total += weight
        for t, k in enumerate(labels):
            expected[t, k] += weight
        for s in steps:
            moves[s] += weight
    np.testing.assert_allclose(found[0, :4], expected / total, rtol=1e-9)
    np.testing.assert_allclose(pairs, moves / total, rtol=1e-9)


@pytest.mark.parametrize("size", [1, 7, 300])
def test_the_length_of_blocks_makes_no_difference(model, monkeypatch, size):
    rng = random.Random(2)
    texts = pd.Series([text_in(*part, rng) for part in (("aa", 150), ("zz", 1), ("aa", 65))] + ["", "ka öb " * 70])
    expected = [p for _, p in languages._labelled(texts, model)]
    monkeypatch.setattr(languages, "BLOCK", size)
    np.testing.assert_allclose([p for _, p in languages._labelled(texts, model)], expected, atol=1e-9)


def test_switches_of_language_are_labelled(spark, model):
    rng = random.Random(3)
    text = f"{text_in('aa', 90, rng)}, {text_in('zz', 70, rng)}. {text_in('aa', 30, rng)}"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "12")], "doc_id long, text string")
    runs = [r.language_runs for r in languages.with_language_runs(docs, model).orderBy("doc_id").collect()]
    assert [r.lang for r in runs[0]] == ["aa", "zz", "aa"] and runs[1:] == [[], []]
    assert [r.n_words for r in runs[0]] == pytest.approx([90, 70, 30], abs=2) and sum(r.n_words for r in runs[0]) == 190


def test_training_reads_all_parts_of_a_text_and_rows_without_ids(spark):
    rng = random.Random(5)
    late = "ka " * 2000 + text_in("zz", 4000, rng)
    rows = [(None, late, "zz"), (None, text_in("aa", 500, rng), "aa")] * 20
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fitted = languages.fit_documents(docs)
    assert languages.identify(pd.Series([text_in("zz", 50, rng), text_in("aa", 50, rng)]), fitted)[0] == ["zz", "aa"]
    part = docs.select(languages._sampled(docs.text, 1500).alias("t")).first().t
    assert len(part) <= 1510 and set(part.split()) <= set(late.split())


def test_mixed_text_gets_the_language_of_most_words(model):
    rng = random.Random(7)
    texts = [text_in("aa", 30, rng) + " " + text_in("zz", 10, rng), text_in("zz", 9000, rng) + " " + text_in("aa", 4000, rng)]
    found, scores = languages.identify(pd.Series(texts), model)
    assert found == ["aa", "zz"]
    assert scores == pytest.approx([30 / 40, 9 / 13], abs=0.05)


def test_texts_without_letters(model):
    found, scores = languages.identify(pd.Series([None, "", " 12, — 3!", "…", "kalomi"]), model)
    assert found == ["und"] * 4 + ["aa"]
    assert not scores[:4].any()


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = languages.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97


def test_no_language_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None, 0.5), (None, None, "en", 0.5)], "doc_id long, text string, lang string, score double")
    found = languages.with_language(docs, languages.fit_documents(docs))
    assert [(r.lang_pred, r.score) for r in found.collect()] == [("und", 0.0)] * 2
    assert languages.with_language(docs.limit(0), languages.fit_documents(docs.limit(0))).count() == 0
