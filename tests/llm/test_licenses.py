"""Licence scans against a word by word search, and expressions against truth tables."""

import random
import re

import pytest

from lakezones.llm import licenses


def plain_places(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = []
    for phrase, label in licenses.NOTICES.items():
        want = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(want)] == want]
    return len(words), sorted(places)


def test_places_equal_a_plain_search(spark):
    rng = random.Random(8)
    words = "under the mit license apache License, version 2 2.0 CC BY-NC by nc ümlaut x gnu".split()
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 40, 4000])))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "under the MIT licenses"), (903, "Under-the\nmit_license" * 2)]
    found = licenses.licence_notices(spark.createDataFrame(rows + rows[:1], "doc_id long, text string")).collect()
    assert len(found) == len(rows) + 1
    texts = dict(rows)
    for r in found:
        n_words, places = plain_places(texts[r.doc_id])
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (n_words, len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


@pytest.mark.parametrize(
    ("expression", "labels", "fits"),
    [
        ("MIT", {"mit"}, True),
        ("MIT OR GPL-3.0-only AND GPL-2.0-only", {"mit", "gpl-3", "gpl-2"}, True),
        ("(MIT OR GPL-3.0-only) AND GPL-2.0-only", {"mit", "gpl-3", "gpl-2"}, False),
        ("GPL-2.0-or-later WITH Classpath-exception-2.0 or Apache-2.0 */", {"gpl-2", "apache-2"}, True),
        ("MIT and", {"mit"}, True),
        ("((MIT", {"mit"}, True),
        ("MIT ) and GPL-3.0", {"mit"}, True),
        ("and MIT", set(), False),
        ("", set(), False),
    ],
)
def test_expressions(expression, labels, fits):
    assert licenses.evaluate(expression) == (labels, fits)


def test_identifier_tags_add_labels():
    text = "# SPDX-License-Identifier: (MIT OR GPL-3.0-only)\ncode\n// SPDX-License-Identifier: BSD-3-Clause"
    assert licenses.scan(text)[5:] == ("bsd,gpl-3,mit", 2 / 3)
    assert licenses.scan("SPDX-License-Identifier: GPL-2.0-only\nunder the MIT license")[4:] == ("mit", "gpl-2,mit", 0.0)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released as GPLv3.", "gpl-3"),
        ("GPL v2 or the BSD 3-Clause License", "bsd,gpl-2"),
        ("ISC License", "isc"),
        ("Licensed under the Apache License 2.0", "apache-2"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
        ("the limits of a license", ""),
    ],
)
def test_usual_spellings(text, labels):
    assert licenses.scan(text)[5] == labels
