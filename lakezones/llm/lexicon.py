"""Byte-pair encoding and decoding with a compiled lexicon of frequent words.

The words that a corpus uses most are encoded once and compiled into a minimal
acyclic transducer: an automaton that shares beginnings and endings, and whose
arcs carry numbers that add up to the word's own, under which its token ids
stand.  The file is sent to every executor and memory-mapped there, so all
Python workers of a machine share one copy.  Words that it doesn't hold are
merged pair by pair, as the vocabulary prescribes, with the same result.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from lakezones.llm.token_counts import leaves
from lakezones.session import read_table, sending_dir, ship_package, stored

VOCABULARY = "byte_bpe_50k.json"
MAX_WORDS = 1 << 17
WORD_BYTES = 48
STRETCH = 1 << 20
HELD_WORDS = 1 << 18
HELD_PIECES = 1 << 16
HELD_ROWS = 512
NEVER = 1 << 40
# Splits like the vocabulary's own splitter where no character of _unsure occurs.
_WORDS = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Words are merged in tables of these widths.
WIDTHS = (8, 12, 18, 28, WORD_BYTES)


@lru_cache(maxsize=1)
def _unsure() -> re.Pattern:
    """Characters that ``_WORDS`` may not class as the vocabulary's splitter does, and all beyond the first plane.

    These are numbers other than decimal digits, separators among the control
    characters, and those that only some versions of Unicode define.
    """
    free = [c for c in range(0x10000) if unicodedata.category(chr(c)) in ("Cn", "Nl", "No") or 0x1C <= c < 0x20]
    edges = [free[0], *chain.from_iterable((a, b) for a, b in pairwise(free) if b > a + 1), free[-1]]
    ranges = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(edges[::2], edges[1::2]))
    return re.compile(f"[{ranges}\U00010000-\U0010ffff]")


def split_words(text: str) -> list[str]:
    """The words that byte pairs are merged within; joined, they are the text."""
    if not _unsure().search(text):
        return _WORDS.findall(text)
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return [text[i:j] for _, (i, j) in splitter.pre_tokenize_str(text)]


def _byte_names() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """A byte-level vocabulary: its tokens, and the pairs that merge, first ones first."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        plain = not (spec["normalizer"] or splitter.get("add_prefix_space") or model.get("ignore_merges"))
        marked = any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or not plain or marked:
            raise ValueError(f"{path} is not a plain byte-level byte-pair vocabulary")
        ids, names = model["vocab"], _byte_names()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.byte_ids = [ids[name] for name in names]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {name: byte for byte, name in enumerate(names)}
        self.tokens = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.tokens |= {i: token.encode() for token, i in self.added.items()}
        # One more than there are ids: it stands for unknown ones, and is empty.
        self._spellings = pa.array([self.tokens.get(i, b"") for i in range(max(self.tokens) + 2)], pa.binary())
        longest = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, longest))})") if longest else None
        first, second, ranks, merged = np.array([(*p, *m) for p, m in self.merges.items()] or np.zeros((0, 4)), np.int64).T
        order = np.argsort(first << 32 | second)
        self._pairs, self._ranks, self._merged = (first << 32 | second)[order], ranks[order], merged[order]

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one word: the pair that merges first, and of equals the leftmost, is merged next."""
        ids = [self.byte_ids[b] for b in word]
        get, end = self.merges.get, len(ids)
        heap = [(found[0], i, found[1]) for i, pair in enumerate(pairwise(ids)) if (found := get(pair))]
        heapq.heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            _, i, merged = heapq.heappop(heap)
            j = after[i]
            # Pairs that an earlier merge has changed are out of date.
            if ids[i] < 0 or j >= end or (found := get((ids[i], ids[j]))) is None or found[1] != merged:
                continue
            ids[i], ids[j], k = merged, -1, after[j]
            after[i] = k
            if k < end:
                before[k] = i
                if found := get((merged, ids[k])):
                    heapq.heappush(heap, (found[0], i, found[1]))
            if (h := before[i]) >= 0 and (found := get((ids[h], merged))):
                heapq.heappush(heap, (found[0], h, found[1]))
        return [i for i in ids if i >= 0]

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word, as ``merge`` gives them.  Short words are merged side by side."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found: list[list[int]] = [[]] * len(words)
        for place in np.flatnonzero(sizes > WORD_BYTES).tolist():
            found[place] = self.merge(words[place])
        for low, high in pairwise((0, *WIDTHS)):
            places = np.flatnonzero((sizes > low) & (sizes <= high))
            for place, ids in zip(places.tolist(), self._merged_table([words[i] for i in places.tolist()], high)):
                found[place] = ids
        return found

    def _looked_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged id) of pairs; those that never merge have the rank NEVER."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._ranks[at], NEVER), self._merged[at]

    def _merged_table(self, words: list[bytes], width: int) -> list[list[int]]:
        """The token ids of words of 1 to ``width`` bytes: in each step every word merges one pair."""
        data = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        columns = np.arange(width)
        ids = np.where(columns < sizes[:, None], np.array(self.byte_ids, np.int64)[data], -1)
        if len(self._pairs) and len(words):
            ranks, merged = self._looked_up(ids[:, :-1], ids[:, 1:])
            rows = np.arange(len(words))
            table = ids
            while True:
                at = ranks.argmin(axis=1)
                going = ranks[np.arange(len(at)), at] < NEVER
                ids[rows[~going], : table.shape[1]] = table[~going]
                rows, table, ranks, merged, at = rows[going], table[going], ranks[going], merged[going], at[going]
                if not len(rows):
                    break
                every = np.arange(len(rows))
                table[every, at] = merged[every, at]
                # The second of the pair goes, and what follows moves up.
                table[:, :-1] = np.where(columns[:-1] > at[:, None], table[:, 1:], table[:, :-1])
                table[:, -1] = -1
                ranks[:, :-1] = np.where(columns[:-2] > at[:, None], ranks[:, 1:], ranks[:, :-1])
                merged[:, :-1] = np.where(columns[:-2] > at[:, None], merged[:, 1:], merged[:, :-1])
                ranks[:, -1] = NEVER
                for place in (np.maximum(at - 1, 0), at):
                    pair = self._looked_up(table[every, place], table[every, place + 1])
                    ranks[every, place], merged[every, place] = pair
        ends = (ids >= 0).sum(axis=1).tolist()
        return [row[:end] for row, end in zip(ids.tolist(), ends)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids.  Unknown ids have none; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.get, ids, repeat(b""))).decode("utf-8", "replace")

    def decode_all(self, lists: pa.ListArray) -> pa.StringArray:
        """The text of each list of token ids, as ``decode`` gives it; a null list has a null text."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        unknown = len(self._spellings) - 1
        ids = lists.flatten().fill_null(unknown).to_numpy()
        spelled = self._spellings.take(pa.array(np.where((ids >= 0) & (ids < unknown), ids, unknown)))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, spelled), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that aren't UTF-8
            texts = pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())
        return pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def minimal_automaton(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """The smallest automaton that accepts ``words``, which are sorted and differ.

    A state is (whether a word ends here, its arcs as (byte, state)); targets
    stand before their sources and the start is last.  States that no longer
    change are replaced by an equal one at once, so endings are shared.
    """
    states, numbers = [], {}
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            (final,), arcs = path.pop()
            state = final, tuple(arcs)
            if state not in numbers:
                numbers[state] = len(states)
                states.append(state)
            path[-1][1].append((last[len(path) - 1], numbers[state]))

    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        path.extend(([False], []) for _ in word[shared:])
        path[-1][0][0] = True
        last = word
    close(0)
    (final,), arcs = path[0]
    return [*states, (final, tuple(arcs))]


def write_lexicon(path: str, words: Iterable[str], vocab: Vocabulary) -> None:
    """Compile ``words`` with their token ids into the file ``path``."""
    entries = sorted({w.encode() for w in words})
    states = minimal_automaton(entries)
    below = []  # words that end at or after each state
    arcs = []
    for state, (final, out) in enumerate(states):
        number = int(final)
        for byte, target in out:
            arcs.append((state << 8 | byte, target, number))
            number += below[target]
        below.append(number)
    ids = vocab.merge_all(entries)
    keys, targets, numbers = zip(*arcs) if arcs else ((), (), ())
    columns = {
        "keys": keys,
        "targets": targets,
        "numbers": numbers,
        "finals": [int(final) for final, _ in states],
        "starts": np.cumsum([0, *map(len, ids)]),
        "ids": list(chain.from_iterable(ids)),
    }
    batch = pa.RecordBatch.from_pydict({k: pa.array([np.array(v, np.int64)]) for k, v in columns.items()})
    with pa.OSFile(path, "wb") as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)


class Lexicon:
    """A compiled lexicon, memory-mapped."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        for name in batch.schema.names:
            setattr(self, name, batch[name].values.to_numpy(zero_copy_only=True))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for those that the lexicon doesn't hold.  All words walk at once."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(sizes) - sizes
        numbers = np.full(len(words), -1)
        if not len(self.keys):
            return numbers
        at = np.flatnonzero(sizes <= WORD_BYTES)
        states, sums = np.full(len(at), len(self.finals) - 1), np.zeros(len(at), np.int64)
        for step in range(WORD_BYTES + 1):
            ended = sizes[at] == step
            stop = ended & (self.finals[states] > 0)
            numbers[at[stop]] = sums[stop]
            at, states, sums = at[~ended], states[~ended], sums[~ended]
            if not len(at):
                break
            keys = states << 8 | data[begins[at] + step]
            arcs = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[arcs] == keys
            at, arcs = at[known], arcs[known]
            states, sums = self.targets[arcs], sums[known] + self.numbers[arcs]
        return numbers


def _pieces(text: str, vocab: Vocabulary) -> Iterator[list[str | int]]:
    """A text's words, in stretches of bounded length; added tokens are their ids."""
    parts = vocab.added_pattern.split(text) if vocab.added_pattern else [text]
    for place, part in enumerate(parts):
        if place % 2:
            yield [vocab.added[part]]
        else:
            yield from map(split_words, leaves(part, STRETCH))


class Encoder:
    """Finds the token ids of words, and remembers up to about HELD_PIECES words between calls."""

    def __init__(self, vocab: Vocabulary, lexicon: Lexicon):
        self.vocab, self.lexicon = vocab, lexicon
        self._forget()

    def _forget(self) -> None:
        self._places: defaultdict[str | int, int] = defaultdict()
        self._places.default_factory = self._places.__len__  # the next free number
        self._starts = self._sizes = np.zeros(0, np.int64)
        self._pool = self.lexicon.ids

    def _learn(self, pieces: list[str | int]) -> None:
        """Look up new pieces in the lexicon, and merge those that it doesn't hold."""
        words = [piece.encode() if isinstance(piece, str) else b"" for piece in pieces]
        numbers = self.lexicon.find(words)
        starts = self.lexicon.starts[numbers]
        sizes = self.lexicon.starts[numbers + 1] - starts
        unseen = np.flatnonzero(numbers < 0)
        merged = self.vocab.merge_all([words[place] for place in unseen.tolist()])
        merged = [ids if isinstance(pieces[place], str) else [pieces[place]] for place, ids in zip(unseen.tolist(), merged)]
        sizes[unseen] = list(map(len, merged))
        starts[unseen] = len(self._pool) + np.cumsum(sizes[unseen]) - sizes[unseen]
        self._starts, self._sizes = np.concatenate([self._starts, starts]), np.concatenate([self._sizes, sizes])
        self._pool = np.concatenate([self._pool, np.fromiter(chain.from_iterable(merged), np.int64)])

    def ids(self, pieces: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces in order, and how many each has.  Pieces are words, or ids of added tokens."""
        if len(self._places) >= HELD_PIECES:
            self._forget()
        known = len(self._places)
        order = np.fromiter(map(self._places.__getitem__, pieces), np.int64, len(pieces))
        if len(self._places) > known:
            self._learn(list(islice(self._places, known, None)))
        counts = self._sizes[order]
        shift = self._starts[order] - (np.cumsum(counts) - counts)
        return self._pool[np.repeat(shift, counts) + np.arange(counts.sum())].astype(np.int32), counts


@lru_cache(maxsize=2)
def _encoder(path: str, name: str) -> Encoder:
    return Encoder(vocabulary(path), Lexicon(SparkFiles.get(name)))


def encode_texts(texts: Iterable[str | None], encoder: Encoder) -> pa.ListArray:
    """The token ids of each text; a null text is empty."""
    lengths, values, pieces, owners = [], [], [], []

    def flush() -> None:
        ids, counts = encoder.ids(pieces)
        values.append(ids)
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = 0
        for row, n in owners:
            lengths[row] += int(ends[at + n] - ends[at])
            at += n
        pieces.clear()
        owners.clear()

    for row, text in enumerate(texts):
        lengths.append(0)
        for stretch in _pieces(text or "", encoder.vocab):
            pieces.extend(stretch)
            owners.append((row, len(stretch)))
            if len(pieces) >= HELD_PIECES:
                flush()
    flush()
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch["text"]:
            for stretch in leaves(text.as_py() or "", STRETCH):
                counts.update(split_words(stretch))
            if len(counts) >= HELD_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def frequent_words(docs: DataFrame, most: int = MAX_WORDS) -> list[str]:
    """The words that the texts of ``docs`` hold most often, ``most`` at most.

    Words are counted over all texts.  They go in by classes of like frequency,
    as long as whole classes fit; words of over WORD_BYTES bytes are left out.
    """
    ship_package(docs.sparkSession)
    counts = stored(
        docs.select("text")
        .mapInArrow(_counted, "word string, n long")
        .where(F.octet_length("word") <= WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .select("word", F.floor(F.log2("n") * 16).cast("int").alias("class")),
        "words",
    )
    taken, lowest = 0, None
    for row in sorted(counts.groupBy("class").count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        lowest = row["class"]
    return [] if lowest is None else [r.word for r in counts.where(F.col("class") >= lowest).select("word").collect()]


def _few_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most HELD_ROWS, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, HELD_ROWS):
            yield batch.slice(start, HELD_ROWS)


def _path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def send_lexicon(spark: SparkSession, words: Iterable[str], tokenizer_dir: str | None = None) -> str:
    """Compile ``words`` and send the file to every executor; returns the name that ``encode`` takes."""
    name = f"lexicon-{uuid.uuid4().hex[:12]}.arrow"
    path = os.path.join(sending_dir(spark, "lexicon"), name)
    write_lexicon(path, words, vocabulary(_path(tokenizer_dir)))
    spark.sparkContext.addFile(path)
    return name


def encode(docs: DataFrame, lexicon: str, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, ids): the token ids of every row of ``docs`` (doc_id, text).

    Which words ``lexicon`` holds changes the speed, never the ids.  The strings
    of added tokens in a text become their ids.  A null text is empty and has no
    token; rows without a doc_id and repeated rows stay.  ``tokenizer_dir`` is a
    folder with VOCABULARY that every executor has; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)
    path = _path(tokenizer_dir)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            ids = encode_texts(batch["text"].to_pylist(), _encoder(path, lexicon))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``tokens`` (doc_id, ids) with the ``text`` that the ids spell; null ids have a null text."""
    ship_package(tokens.sparkSession)
    path = _path(tokenizer_dir)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            texts = vocabulary(path).decode_all(batch["ids"])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, source_root: str) -> DataFrame:
    """Encode the documents table, decode it again, and digest both."""
    docs = read_table(spark, source_root, "documents")
    tokens = decode(encode(docs, send_lexicon(spark, frequent_words(docs))))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
