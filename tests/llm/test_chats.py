"""Chats read back from their streams equal what went in; all turns here are made up."""

import random
from hashlib import sha256

import pytest

from lakezones.llm import chats
from lakezones.llm.chats import chat_digests, escape, pack_chats, parse_turns, read_chats, unescape

SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL = ["<|end|>\n", "<|user|>", "</s>", "[INST]", "[/INST]", "\\", "<\\|", "<", "[", "|", "<<SYS>>", "a", "é", "\n"]


def test_escapes_are_reversible_and_leave_no_control_string():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(CONTROL, k=rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert not any(x in escape(text) for x in ("<|", "</s>", "[INST]", "[/INST]"))


def made_up_chats():
    rng = random.Random(2)
    rows = []
    for conv_id in range(150):
        shared = conv_id % 3
        for turn in range(rng.randint(1, 7)):
            text = f"shared {shared} {turn}" if turn <= conv_id % 4 else "".join(rng.choices(CONTROL, k=6))
            rows.append((conv_id, turn, rng.choice(["user", "a|>b"]) if turn > 5 else ["user", "assistant"][turn % 2], text))
    rows += [(500, 0, None, None), (501, 0, "assistant", ""), (501, 0, "assistant", ""), (502, 3, "user", "</s>[INST] ok [/INST]")]
    rows += [(600 + i, t, r, "same") for i in range(40) for t, r in enumerate(["user", "assistant"])]
    rng.shuffle(rows)
    return rows


def expected(rows):
    out = {}
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[0], r[1], r[2] or "", r[3] or "")):
        out.setdefault(conv_id, []).append((role or "", text or ""))
    return out


def test_digests(spark):
    rows = made_up_chats()
    digest = lambda text: sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in chat_digests(pack_chats(spark.createDataFrame(rows, SCHEMA))).collect()}
    turns = expected(rows)
    assert found.keys() == turns.keys()
    for conv_id, chat in turns.items():
        learned = "".join(text for role, text in chat if role == "assistant")
        r = found[conv_id]
        assert r.n_turns == len(chat)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in chat))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


def test_shared_turns_are_written_once_and_attention_stays_on_the_path(spark):
    rows = made_up_chats()
    turns = expected(rows)
    packs = [r.asDict(recursive=True) for r in pack_chats(spark.createDataFrame(rows, SCHEMA).coalesce(1)).coalesce(1).collect()]
    for pack in packs:
        paths = {tuple(turns[c["conv_id"]][: i + 1]) for c in pack["chats"] for i in range(len(turns[c["conv_id"]]))}
        assert len(pack["nodes"]) == len(paths)
        for node in pack["nodes"]:
            assert node["position"] == sum(x["end"] - x["start"] for x in node["attends"])
        for conv_id, formatted, _ in read_chats(pack):
            assert parse_turns(formatted) == turns[conv_id]


@pytest.mark.parametrize("limit", [{"stream_chats": 1}, {"stream_chars": 1}])
def test_streams_end_at_their_limit(spark, limit):
    rows = made_up_chats()
    packs = pack_chats(spark.createDataFrame(rows, SCHEMA), **limit)
    assert packs.count() == len(expected(rows))
    assert pack_chats(spark.createDataFrame([], SCHEMA)).count() == 0
