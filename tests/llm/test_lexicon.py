"""The lexicon's encoder against the tokenizer library, and its automaton against all endings."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakezones.llm import lexicon

PATH = os.path.join(os.environ["TOKENIZER_DIR"], lexicon.VOCABULARY)
# Made up for the test.
ODD_TEXTS = [
    "",
    " ",
    "the cat isn't here,  they'll say;\n\n  x='s'   ",
    "São Paulo naïve 北京大学在北京。東京　駅 ①②½ ٣٤ áe‍",
    "<|endoftext|>a<|endoftext|><|endoftext|> <|endoftext |>",
    "\x00\x01\x1c!\x1c \x85\x85a\xa0\xa0b",
    "👩‍👩‍👧 𝒳𝒴 \U0001e6c0՘\U000187f8x",
    "x" * 3000 + "ab" * 2000 + "!?" * 999,
    "\r\n\t\t  end",
]
WORDS = ["the", " the", " cat", " cats", " rats", "isn", "'t", " 北京", "\n\n", "<"]


@pytest.fixture(scope="module")
def parts(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lexicon") / "words.arrow")
    vocab = lexicon.vocabulary(PATH)
    lexicon.write_lexicon(path, WORDS, vocab)
    library = Tokenizer.from_file(PATH)
    return vocab, lexicon.Lexicon(path), library


def encoded(texts, parts):
    return lexicon.encode_texts(texts, lexicon.Encoder(parts[0], parts[1])).to_pylist()


def expected(texts, parts):
    return [e.ids for e in parts[2].encode_batch(texts, add_special_tokens=False)]


def test_odd_texts_match_the_library(parts):
    assert encoded(ODD_TEXTS, parts) == expected(ODD_TEXTS, parts)
    for ids in expected(ODD_TEXTS, parts):
        assert parts[0].decode(ids) == parts[2].decode(ids, skip_special_tokens=False)


def test_every_character_is_split_as_in_the_library(parts):
    splitter = parts[2].pre_tokenizer
    for code in (c for c in range(0x10000) if not 0xD800 <= c < 0xE000):
        text = f"a{chr(code)}1{chr(code)} {chr(code)}."
        assert lexicon.split_words(text) == [text[i:j] for _, (i, j) in splitter.pre_tokenize_str(text)], hex(code)


def test_words_merged_side_by_side_equal_words_merged_alone(parts):
    words = [w.encode() for w in {t[i : i + n] for t in ODD_TEXTS for n in (1, 2, 5, 11, 23, 60) for i in range(0, len(t), 7)}]
    assert parts[0].merge_all([b"", *words]) == [[], *map(parts[0].merge, words)]


def test_cut_characters_and_unknown_ids_decode_as_in_the_library(parts):
    ids = parts[2].encode("北京👩é", add_special_tokens=False).ids
    for part in (ids[1:], ids[:-1], ids[::-1], [*ids, 10**6]):
        assert parts[0].decode(part) == parts[2].decode(part, skip_special_tokens=False)


def test_lists_of_ids_decode_side_by_side_as_alone(parts):
    ids = parts[2].encode("北京👩é", add_special_tokens=False).ids
    whole = [*expected(ODD_TEXTS, parts), None, []]
    for lists in (whole, [*whole, ids[1:], [*ids, -1, 10**6], ids[::-1]]):
        texts = [None if one is None else parts[0].decode(one) for one in lists]
        column = pa.array(lists, pa.list_(pa.int32()))
        assert parts[0].decode_all(column).to_pylist() == texts
        assert parts[0].decode_all(column.slice(3)).to_pylist() == texts[3:]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" the'sll catr\n\t.1_"), st.characters(exclude_categories=["Cs"]))), max_size=4))
def test_random_texts_match_the_library(parts, texts):
    assert encoded(texts, parts) == expected(texts, parts)


def test_long_texts_are_split_without_a_trace(parts, monkeypatch):
    monkeypatch.setattr(lexicon, "STRETCH", 5)
    monkeypatch.setattr(lexicon, "HELD_WORDS", 3)
    monkeypatch.setattr(lexicon, "HELD_PIECES", 2)
    assert encoded(ODD_TEXTS, parts) == expected(ODD_TEXTS, parts)


def test_the_automaton_is_minimal_and_numbers_words_in_order(parts):
    words = sorted(w.encode() for w in WORDS)
    beginnings = {w[:i] for w in words for i in range(len(w) + 1)}
    endings = {frozenset(w[len(b) :] for w in words if w.startswith(b)) for b in beginnings}
    assert len(lexicon.minimal_automaton(words)) == len(endings)
    assert parts[1].find([*words, b"", b"th", b"thee", b"x" * 99]).tolist() == [*range(len(words)), -1, -1, -1, -1]


def test_an_empty_lexicon_holds_nothing(parts, tmp_path):
    lexicon.write_lexicon(str(tmp_path / "none.arrow"), [], parts[0])
    none = lexicon.Lexicon(str(tmp_path / "none.arrow"))
    assert encoded(ODD_TEXTS, (parts[0], none)) == expected(ODD_TEXTS, parts)


def test_rows_stay_whole(spark, parts):
    rows = [(1, "the cat the cat", 5), (1, "the cat the cat", 6), (None, "the cats", 7), (2, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int")
    words = lexicon.frequent_words(docs)
    assert set(words) == {"the", " the", " cat"}
    found = lexicon.decode(lexicon.encode(docs, lexicon.send_lexicon(spark, words))).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, "the cats"), (1, rows[0][1]), (1, rows[0][1]), (2, "")]
    assert all(r.ids == expected([r.text], parts)[0] for r in found)
    nothing = docs.limit(0)
    assert lexicon.frequent_words(nothing) == []
    assert lexicon.encode(nothing, lexicon.send_lexicon(spark, [])).count() == 0


def test_frequent_words_keep_to_their_number(spark):
    docs = spark.createDataFrame([(1, " a" * 900 + " b" * 90 + " c" * 9)], "doc_id long, text string")
    assert set(lexicon.frequent_words(docs, most=2)) == {" a", " b"}


def test_documents_match_the_library(spark, sf0001, parts):
    from hashlib import sha256

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in lexicon.document_tokens(spark, sf0001).collect():
        ids = parts[2].encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()


def test_few_texts_are_taken_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2 * lexicon.HELD_ROWS + 1)})
    parts = list(lexicon._few_rows([batch, batch.slice(0, 0), batch.slice(5, 2)]))
    assert [part.num_rows for part in parts] == [lexicon.HELD_ROWS, lexicon.HELD_ROWS, 1, 2]
    assert [i for part in parts[:3] for i in part["doc_id"].to_pylist()] == batch["doc_id"].to_pylist()
