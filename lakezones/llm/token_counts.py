"""Token counts of documents that stay right as the documents are edited.

A text is cut into leaves where a word ends and white space or punctuation
begins.  No token of a byte-pair tokenizer with the usual split pattern reaches
over such a cut, so the leaves' counts add up to the text's.  A segment tree per document holds
the characters and tokens below each node.  An edit re-encodes only the leaves
it touches, with their neighbours where a cut has gone, and updates the sums
above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakezones.session import ship_package

LEAF_CHARS = 512
VOCABULARY = "byte_bpe_50k.tiktoken"
# Splits text into words before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space after anything else, or punctuation (also of Chinese and Japanese) after a letter or digit.
_CUT = re.compile(r"(?<=\S)(?=[ \t-\r])|(?<=[^\W_])(?=[!-/:-@\[-`{-~\u2010-\u2027\u3001-\u3003\u3008-\u3011\uff01-\uff0f])")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-pair tokenizer whose ranks stand in the file ``path``."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """Cut a text at the first end of a word that is ``size`` or more characters after the last cut."""
    out, at = [], 0
    while at < len(text):
        cut = _CUT.search(text, at + size) if at + size < len(text) else None
        end = cut.start() if cut else len(text)
        out.append(text[at:end])
        at = end
    return out


def _parted(left: str, right: str) -> bool:
    """Whether no token can reach from one text into the next."""
    return bool(left and right and _CUT.match(left[-1] + right[0], 1))


class TokenTree:
    """Segment trees of the characters and tokens of a text's leaves.

    Node 1 is the root, node k has the children 2k and 2k + 1, and the leaves
    stand in the last ``width`` nodes.
    """

    def __init__(self, texts: list[str], tokens: list[int]):
        self.texts = texts
        self.width = 1 << max(0, len(texts) - 1).bit_length()
        self.chars = [0] * (2 * self.width)
        self.tokens = [0] * (2 * self.width)
        self.chars[self.width : self.width + len(texts)] = map(len, texts)
        self.tokens[self.width : self.width + len(texts)] = tokens
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    @classmethod
    def of(cls, text: str, encoding: tiktoken.Encoding) -> TokenTree:
        texts = leaves(text)
        return cls(texts, [len(encoding.encode_ordinary(t)) for t in texts])

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, place: int) -> tuple[int, int]:
        """(leaf, place in it) of a character; the end of the text is in the last leaf."""
        place = min(max(place, 0), self.chars[1])
        node = 1
        if place == self.chars[1]:
            last = max(0, len(self.texts) - 1)
            return last, self.chars[self.width + last]
        while node < self.width:
            node *= 2
            if place >= self.chars[node]:
                place -= self.chars[node]
                node += 1
        return node - self.width, place

    def _put(self, leaf: int, text: str, tokens: int) -> None:
        self.texts[leaf] = text
        node = self.width + leaf
        self.chars[node], self.tokens[node] = len(text), tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def edit(self, start: int, removed: int, inserted: str, encoding: tiktoken.Encoding) -> int:
        """Replace ``removed`` characters from ``start`` on; returns how many were re-encoded.

        Places beyond the text's end mean its end.
        """
        start = min(max(start, 0), self.chars[1])
        first, begin = self.find(start)
        last, end = self.find(start + max(removed, 0))
        if not self.texts:
            self.texts = [""]
        text = self.texts[first][:begin] + inserted + self.texts[last][end:]
        # Take in the neighbours, past leaves that earlier edits have emptied,
        # where the edit has left no place to cut.
        while (before := self._filled(first - 1, -1)) is not None and not _parted(self.texts[before], text):
            first, text = before, self.texts[before] + text
        while (after := self._filled(last + 1, 1)) is not None and not _parted(text, self.texts[after]):
            last, text = after, text + self.texts[after]
        self._put(first, text, len(encoding.encode_ordinary(text)))
        for leaf in range(first + 1, last + 1):
            if self.texts[leaf]:
                self._put(leaf, "", 0)
        return len(text)

    def _filled(self, leaf: int, step: int) -> int | None:
        while 0 <= leaf < len(self.texts):
            if self.texts[leaf]:
                return leaf
            leaf += step
        return None


STATE = "doc_id long, leaves array<string>, leaf_tokens array<int>, n_tokens long, encoded_chars long"
EDITED = f"{STATE}, tokens_before long"


def _rows(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of a few megabytes, whatever the length of the texts."""
    held, size = [], 0
    for row in rows:
        held.append(dict(zip(schema.names, row)))
        size += sum(map(len, row[1]))
        if size > 1 << 22:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _state(doc_id: int | None, tree: TokenTree, encoded: int) -> tuple:
    return doc_id, tree.texts, tree.tokens[tree.width : tree.width + len(tree.texts)], tree.tokens[1], encoded


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) once and keep its leaves.

    (doc_id, leaves, leaf_tokens, n_tokens, encoded_chars).  ``tokenizer_dir``
    is a folder with VOCABULARY that every executor has; it defaults to the
    environment variable TOKENIZER_DIR.  Null texts are empty and have no token.
    """
    ship_package(docs.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    schema = to_arrow_schema(StructType.fromDDL(STATE))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(path)
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            yield from _rows((_state(i, TokenTree.of(t or "", encoding), len(t or "")) for i, t in rows), schema)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encoded, STATE)


def apply_edits(states: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Apply edits to counted documents and return their new state.

    ``states`` has the columns of ``count_tokens`` and ``edits``, an array of
    (start, removed, inserted) in the order they were made, each placed in the
    text as the one before left it.  ``encoded_chars`` is what the edits made
    it encode again, ``tokens_before`` the count without them.  Null edits are none.
    """
    ship_package(states.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    schema = to_arrow_schema(StructType.fromDDL(EDITED))

    def edited(row: dict, encoding: tiktoken.Encoding) -> tuple:
        tree = TokenTree(row["leaves"] or [], row["leaf_tokens"] or [])
        before = tree.tokens[1]
        encoded = sum(
            tree.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "", encoding) for e in row["edits"] or []
        )
        return *_state(row["doc_id"], tree, encoded), before

    def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(path)
        for batch in batches:
            yield from _rows((edited(row, encoding) for row in batch.to_pylist()), schema)

    return states.select("doc_id", "leaves", "leaf_tokens", "edits").mapInArrow(updated, EDITED)
