"""Licence scans: identifier tags and notice phrases found in one pass over each text.

An Aho-Corasick automaton finds all phrases at once.  Where it meets a licence
identifier tag, the expression behind the tag is read with a shunting-yard
parser and evaluated against the licences that are allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.session import read_table, ship_package

# Notices that always count as places, by phrase.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices, which only add labels.
MORE_NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
    "mit license": "mit",
    "apache license 2": "apache-2",
    "gplv2": "gpl-2",
    "gplv3": "gpl-3",
    "gpl v2": "gpl-2",
    "gpl v3": "gpl-3",
    "gpl version 2": "gpl-2",
    "gpl version 3": "gpl-3",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "isc license": "isc",
    "eclipse public license": "epl",
    "boost software license": "bsl-1.0",
    "free and unencumbered software released into the public domain": "unlicense",
}
TAG = "spdx license identifier"
# Labels of the licences that identifiers name, by how the identifiers begin.
FAMILIES = {"apache-2": "apache-2", "gpl-2": "gpl-2", "gpl-3": "gpl-3", "lgpl": "lgpl", "agpl": "agpl", "mpl-2": "mpl-2", "bsd": "bsd"}
ALLOWED = frozenset({"mit", "apache-2", "bsd", "mpl-2", "isc", "cc0-1.0", "cc-by", "unlicense"})
RANK = {"or": 1, "and": 2, "with": 3}

_BLANKS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_TAG_TEXT = re.compile(r"spdx[^0-9a-z\x80-\U0010ffff]+license[^0-9a-z\x80-\U0010ffff]+identifier[ \t]*:?[ \t]*([^\r\n]*)", re.I | re.A)
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")


def licence_label(identifier: str) -> str:
    """The label of a licence identifier: its family's, or itself in lower case."""
    name = identifier.lower()
    return next((label for start, label in FAMILIES.items() if name.startswith(start)), name)


def postfix(expression: str) -> list[str]:
    """The leading licence expression of a line in postfix order (shunting-yard).

    ``with`` binds closer than ``and``, ``and`` closer than ``or``.  Reading
    stops at the first token that can't go on the expression, as comment marks
    or prose may follow; open parentheses are closed and a trailing operator
    is dropped.
    """
    out: list[str] = []
    held: list[str] = []
    at, operand_next = 0, True
    while match := _TOKEN.match(expression, at):
        token = match[1]
        word = token.lower()
        if operand_next == (word in RANK or token == ")"):
            break
        if token == "(":
            held.append(token)
        elif token == ")":
            if "(" not in held:
                break
            while (top := held.pop()) != "(":
                out.append(top)
        elif word in RANK:
            while held and held[-1] != "(" and RANK[held[-1]] >= RANK[word]:
                out.append(held.pop())
            held.append(word)
            operand_next = True
        else:
            out.append(token)
            operand_next = False
        at = match.end()
    if operand_next and held:  # nothing follows the last operator
        while held and held[-1] == "(":
            held.pop()
        if held:
            held.pop()
    out += [op for op in reversed(held) if op != "("]
    return out


def evaluate(expression: str, allowed: frozenset[str] = ALLOWED) -> tuple[set[str], bool]:
    """The labels a licence expression names, and whether its terms can be met.

    ``or`` needs one side to be allowed, ``and`` both; an exception added by
    ``with`` leaves its licence's verdict as it is.
    """
    stack: list[tuple[set[str], bool]] = []
    for token in postfix(expression):
        if token.lower() not in RANK:
            label = licence_label(token)
            stack.append(({label}, label in allowed))
            continue
        (more, right), (labels, left) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((labels, left))
        else:
            stack.append((labels | more, (left or right) if token == "or" else (left and right)))
    return stack[-1] if stack else (set(), False)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**MORE_NOTICES, **NOTICES, TAG: None}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text."""
    text = text or ""
    words = text.encode().translate(_BLANKS).split()
    line = " " + b" ".join(words).decode() + " "
    places: list[int] = []
    base: set[str] = set()
    more: set[str] = set()
    refused = tagged = False
    at = word = 0
    for end, (phrase, label) in _automaton().iter(line):
        start = end - len(phrase) - 1
        # Ends only grow, but a longer phrase can start before the last one did.
        word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        if phrase in NOTICES:
            places.append(word)
            base.add(label)
        elif label:
            more.add(label)
        else:
            tagged = True
    if tagged:
        for expression in _TAG_TEXT.findall(text):
            named, fits = evaluate(expression)
            more |= named
            refused |= bool(named) and not fits
    labels = base | more
    free = sum(x in ALLOWED for x in labels)
    score = 0.0 if refused or not labels else free / len(labels)
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        score,
    )


COLUMNS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def licence_notices(docs: DataFrame) -> DataFrame:
    """Scan every text of ``docs`` (doc_id, text) for licence notices and tags.

    ``n_words`` counts words of letters, digits and non-ASCII characters;
    ``n_base`` the places of the base notices, ``first_word`` and ``last_word``
    the smallest and largest word they start at, null if there is none.
    ``base_labels`` and ``labels`` list the licences of the base notices, and
    with those of other notices and identifier tags.  ``score`` is the share of
    the named licences that allow reuse, 0 if none is named or the terms of a
    tag can't be met.  A null text counts as empty; repeated rows stay.
    """
    ship_package(docs.sparkSession)
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def scanned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([scan(t) for t in frame["text"]], columns=names)
            found = found.astype({"first_word": "Int64", "last_word": "Int64"})
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), found], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scanned, f"doc_id {kind}, {COLUMNS}")


def document_licences(spark: SparkSession, source_root: str) -> DataFrame:
    """Licence notices in the documents table."""
    return licence_notices(read_table(spark, source_root, "documents"))
