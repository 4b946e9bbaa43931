"""Language identification with a linear-chain conditional random field.

Every word is scored from its affixes and inner letter groups, which are the
byte n-grams of the word between blanks, and from a lexicon of whole words.
Learned transitions tie neighbouring words together, and forward-backward gives
each word its probability per language, so a text may switch languages.  The
language of a text is the one that most of it is in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.llm.words import buffers, byte_class, mixed, spans, word_hashes
from lakezones.session import read_table, ship_package, unique_name

UNKNOWN = "und"
TABLE_BITS = 17
BLOCK = 64
TRAIN_ROWS = 600
TRAIN_CHARS = 1500
STRETCHES = 10
_LETTERS = byte_class(digits=False)


@dataclass
class LanguageModel:
    """Weights per n-gram or lexicon slot and language, and of transitions."""

    languages: list[str]
    emit: np.ndarray
    move: np.ndarray


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slots, words): the feature slots of all words, and the word each is of.

    Two to four bytes count as an n-gram of a word if all but the outermost are
    its letters; with the blank before or behind they are its affixes.
    """
    top = np.uint64(64 - TABLE_BITS)
    letters = _LETTERS[data]
    owner = np.cumsum(np.bincount(starts, minlength=len(data))) - 1
    code = padded = np.where(letters, data, 32).astype(np.uint64)
    slots = [word_hashes(data, starts, ends) >> top]
    words = [np.arange(len(starts))]
    for size in (2, 3, 4):
        n = len(data) - size + 1
        if n <= 0:
            break
        code = (code[:n] << np.uint64(8)) | padded[size - 1 :]
        inner = letters[:n] | letters[1:] if size == 2 else letters[1 : n + 1]
        at = np.flatnonzero(inner & letters[2 : n + 2] if size == 4 else inner)
        slots.append(mixed(code[at] + np.uint64(size << 40)) >> top)
        words.append(owner[at + ~letters[at]])
    return np.concatenate(slots).astype(np.int64), np.concatenate(words)


def _scores(model: LanguageModel, slots: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
    """Each word's score per language: the mean weight of its features, scaled."""
    each = np.bincount(words, minlength=count)[:, None] ** 0.5
    sums = [np.bincount(words, model.emit[slots, k], count) for k in range(len(model.languages))]
    return np.stack(sums, axis=1) / each


def _block_effects(local: np.ndarray, held: np.ndarray, step: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """A matrix per block of words that carries sums over it: from the word before the block to its last."""
    size = len(step)
    effect = np.where(follows[:, None, None], step, 1.0) * local[:, 0, None, :]
    for t in range(1, local.shape[1]):
        longer = (effect @ step) * local[:, t, None, :]
        longer /= longer.sum(axis=(1, 2), keepdims=True)
        effect = np.where(held[:, t, None, None], longer, effect)
    return effect.reshape(-1, size, size)


def forward_backward(
    scores: np.ndarray, held: np.ndarray, move: np.ndarray, follows: np.ndarray, *, transitions: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """Word probabilities (blocks, places, languages) and, if asked for, expected transitions within blocks.

    A text's words stand in one or more blocks; ``follows`` marks those that go
    on with the text of the block before.  Blocks are worked on side by side,
    and what one does to the sums is carried into the next, so the result is
    that of one chain per text.  ``held`` marks the places that have a word; the
    rest, at a text's end, change nothing.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True)) + 1e-30
    local[~held] = 1.0
    step = np.exp(move - move.max())
    enter, leave = np.full_like(local[:, 0], 1 / len(step)), np.ones_like(local[:, 0])
    later = np.flatnonzero(follows)
    if len(later):
        effects = _block_effects(local, held, step, follows)
        for block in later.tolist():
            enter[block] = enter[block - 1] @ effects[block - 1]
            enter[block] /= enter[block].sum()
        for block in later[::-1].tolist():
            leave[block - 1] = effects[block] @ leave[block]
            leave[block - 1] /= leave[block - 1].sum()
    ahead, behind = np.empty_like(local), np.ones_like(local)
    now = np.where(follows[:, None], enter @ step, 1.0) * local[:, 0]
    ahead[:, 0] = now / now.sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    behind[:, -1] = leave
    for t in range(local.shape[1] - 2, -1, -1):
        now = (behind[:, t + 1] * local[:, t + 1]) @ step.T
        behind[:, t] = np.where(held[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    found = ahead * behind
    found /= found.sum(axis=2, keepdims=True)
    if not transitions:
        return found, None
    pairs = ahead[:, :-1, :, None] * step * (behind[:, 1:] * local[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return found, (pairs * held[:, 1:, None, None]).sum(axis=(0, 1))


def _blocks(scores: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word scores in blocks of up to BLOCK words of one text: (blocks, held, follows, block, place)."""
    new = np.concatenate([[True], rows[1:] != rows[:-1]])
    firsts = np.flatnonzero(new)
    place = (np.arange(len(rows)) - firsts[np.cumsum(new) - 1]) % BLOCK
    block = np.cumsum(place == 0) - 1
    blocks = np.zeros((block[-1] + 1, BLOCK, scores.shape[1]))
    held = np.zeros(blocks.shape[:2], bool)
    blocks[block, place] = scores
    held[block, place] = True
    return blocks, held, ~new[place == 0], block, place


def fit(texts: list[str], languages: list[str], epochs: int = 4, seed: int = 0) -> LanguageModel:
    """Fit the field on texts of known language.

    Stretches of 4 to 40 words of all texts are shuffled and laid end to end, so
    the field sees languages change within a chain and learns how rarely.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    model = LanguageModel(names, np.zeros((1 << TABLE_BITS, len(names))), np.zeros((len(names), len(names))))
    stretches: list[tuple[int, list[bytes]]] = []
    for text, language in zip(texts, languages):
        for buffer, _, _ in buffers([text]):
            _, starts, ends = spans(buffer, _LETTERS)
            words = [buffer[i:j] for i, j in zip(starts.tolist(), ends.tolist())]
            at = 0
            while at < len(words):
                size = int(rng.integers(4, 41))
                stretches.append((names.index(language), words[at : at + size]))
                at += size
    seen_emit, seen_move = np.full_like(model.emit, 1e-8), np.full_like(model.move, 1e-8)
    for _ in range(epochs):
        rng.shuffle(stretches)
        words = [w for _, stretch in stretches for w in stretch]
        truth = np.repeat([k for k, _ in stretches], [len(x) for _, x in stretches])
        for at in range(0, len(words), 256 * BLOCK):
            some, right = words[at : at + 256 * BLOCK], truth[at : at + 256 * BLOCK]
            slots, owner = word_features(*spans(b" " + b" ".join(some) + b" ", _LETTERS))
            blocks, held, follows, block, place = _blocks(_scores(model, slots, owner, len(some)), np.zeros(len(some), int))
            found, moves = forward_backward(blocks, held, model.move, follows, transitions=True)
            error = -found[block, place]
            error[np.arange(len(some)), right] += 1
            error /= np.bincount(owner, minlength=len(some))[:, None] ** 0.5
            slope = np.stack([np.bincount(slots, e[owner], 1 << TABLE_BITS) for e in error.T], axis=1)
            seen_emit += slope**2
            model.emit += 0.5 * slope / np.sqrt(seen_emit)
            inside = block[1:] == block[:-1]
            np.add.at(moves := -moves, (right[:-1][inside], right[1:][inside]), 1)
            seen_move += moves**2
            model.move += 0.5 * moves / np.sqrt(seen_move)
    return model


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def _labelled(texts: pd.Series, model: LanguageModel) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, probabilities) of the words of all texts in order; texts beyond a megabyte in parts."""
    for buffer, pieces, owners in buffers(texts):
        data, starts, ends = spans(buffer, _LETTERS)
        if not len(starts) or not model.languages:
            continue
        rows = owners[np.searchsorted(pieces, starts - 1, side="right") - 1]
        scores = _scores(model, *word_features(data, starts, ends), len(starts))
        blocks, held, follows, block, place = _blocks(scores, rows)
        yield rows, forward_backward(blocks, held, model.move, follows)[0][block, place]


def identify(texts: pd.Series, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The language of each text and the share of its words that are in it."""
    total = np.zeros((len(texts), len(model.languages)))
    count = np.zeros(len(texts))
    for rows, found in _labelled(texts, model):
        total += np.stack([np.bincount(rows, p, len(texts)) for p in found.T], axis=1)
        count += np.bincount(rows, minlength=len(texts))
    known = np.array([has_letter(t) for t in texts], bool) & (count > 0)
    best = total.argmax(axis=1) if model.languages else np.zeros(len(texts), int)
    score = np.where(known, total.max(axis=1, initial=0) / np.maximum(count, 1), 0.0)
    return [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)], np.clip(score, 0, 1)


def language_runs(texts: pd.Series, model: LanguageModel) -> list[list[dict]]:
    """The stretches of each text that are in one language, as (lang, n_words) in order."""
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    for rows, found in _labelled(texts, model):
        best = found.argmax(axis=1)
        ends = np.flatnonzero(np.concatenate([(np.diff(rows) != 0) | (np.diff(best) != 0), [True]])) + 1
        for end, n_words in zip(ends.tolist(), np.diff(ends, prepend=0).tolist()):
            run = runs[rows[end - 1]]
            lang = model.languages[best[end - 1]]
            if run and run[-1]["lang"] == lang:
                run[-1]["n_words"] += n_words
            else:
                run.append({"lang": lang, "n_words": n_words})
    return runs


def held_out() -> Column:
    """Whether a document is kept from training, by its doc_id; a null id isn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _sampled(text: Column, chars: int) -> Column:
    """A text of up to ``chars`` characters, or whole words of STRETCHES evenly spread places of a longer one."""
    size = chars // STRETCHES
    gap = (F.length(text) - size) / (STRETCHES - 1)

    def stretch(number: Column) -> Column:
        return F.regexp_replace(F.substring(text, (number * gap).cast("int") + 1, F.lit(size)), r"^\S*\s|\s\S*$", "")

    parts = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), stretch)
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(parts, " "))


def fit_documents(docs: DataFrame, rows: int = TRAIN_ROWS, chars: int = TRAIN_CHARS) -> LanguageModel:
    """Fit on documents with a known language that aren't held out.

    The sample is bounded: up to ``rows`` documents of each language, those with
    the smallest hash of their doc_id and text, and about ``chars`` characters of
    each, in stretches from all over the text.  A language without such a
    document isn't learned; without any, nothing is.
    """
    known = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Only the share of a language's documents that is likely to hold the
    # smallest hashes, and a margin, goes through the shuffle.  The shares are
    # one row per language, as many as the model has columns, so they are
    # broadcast: a join by language would shuffle every document first.
    place = F.xxhash64("doc_id", "text").cast("double") / 2.0**64 + 0.5
    shares = known.groupBy("lang").agg((F.lit(2.0 * rows + 100) / F.count(F.lit(1))).alias("share"))
    picked = Window.partitionBy("lang").orderBy("at", "text")
    sample = (
        known.select("lang", place.alias("at"), "text")
        .join(F.broadcast(shares), "lang")
        .where(F.col("at") <= F.col("share"))
        .withColumn("text", _sampled(F.col("text"), chars))
        .withColumn("place", F.row_number().over(picked))
        .where(F.col("place") <= rows)
        .select("lang", "text")
        .toPandas()
        .sort_values(["lang", "text"])
    )
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    ``lang_pred`` is ``und`` and ``score`` 0 if the text is null or has no
    letter, or if the model knows no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores = identify(texts, shared.value)
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    name = unique_name("language")
    found = docs.withColumn(name, predict("text"))
    return found.withColumns({"lang_pred": F.col(f"{name}.lang_pred"), "score": F.col(f"{name}.score")}).drop(name)


def with_language_runs(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language_runs``: which language each stretch of words is in, for texts that switch.

    A word is a run of letters.  Null texts and texts without a word have no
    runs; a column of this name is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<lang: string, n_words: int>>")
    def runs(texts: pd.Series) -> pd.Series:
        return pd.Series(language_runs(texts, shared.value))

    return docs.withColumn("language_runs", runs("text"))


def document_languages(spark: SparkSession, source_root: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, source_root, "documents")
    narrow = docs.select("doc_id", held_out().alias("held_out"), "text")
    return with_language(narrow, fit_documents(docs)).select("doc_id", "held_out", "lang_pred", "score")
