"""Format conversations for training, with shared beginnings written once.

Conversations are sorted by their turns, so those that begin alike are
neighbours, and each adds to a stream only the turns that the one before it
doesn't share: a depth-first walk of the prefix tree.  A turn's position ids go
on from its parent turn, and its attention reaches its ancestors alone, given
as intervals of the stream.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakezones.session import ship_package

PACK_CHARS = 200_000
PACK_CHATS = 2_000
LEARNED_ROLE = "assistant"
END = "<|end|>\n"
# Control strings of this template and of other common ones.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
_TURN = re.compile(r"<\|([^|]*)\|>(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """Put a backslash into every control string, so that none is left."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """A turn in the template, and where its text begins and ends in it."""
    head = f"<|{quote(role or '', safe='')}|>"
    body = escape(text or "")
    return head + body + END, len(head), len(head) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class _Pack:
    """One stream: a piece of the prefix tree, walked depth first."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.nodes: list[dict] = []
        self.losses: list[dict] = []
        self.chats: list[dict] = []
        self.turns: list[tuple[str, str]] = []  # of the last conversation
        self.path: list[int] = []  # their nodes

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.turns)) and self.turns[shared] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            piece, begin, end = format_turn(role, text)
            parent = self.nodes[self.path[-1]] if self.path else None
            self.nodes.append(
                {
                    "start": self.size,
                    "end": self.size + len(piece),
                    "position": parent["position"] + parent["end"] - parent["start"] if parent else 0,
                    "attends": whole_context(parent) if parent else [],
                }
            )
            if role == LEARNED_ROLE:
                self.losses.append({"start": self.size + begin, "end": self.size + end})
            self.path.append(len(self.nodes) - 1)
            self.parts.append(piece)
            self.size += len(piece)
        self.turns = turns
        self.chats.append({"conv_id": conv_id, "node": self.path[-1]})

    def row(self) -> dict:
        return {"stream": "".join(self.parts), "nodes": self.nodes, "losses": self.losses, "chats": self.chats}


def whole_context(node: dict) -> list[dict]:
    """What a turn attends to and the turn itself, touching intervals as one."""
    before = node["attends"]
    if before and before[-1]["end"] == node["start"]:
        return [*before[:-1], {"start": before[-1]["start"], "end": node["end"]}]
    return [*before, {"start": node["start"], "end": node["end"]}]


def _packs(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, stream_chars: int, stream_chats: int
) -> Iterator[pa.RecordBatch]:
    pack = _Pack()
    for batch in batches:
        for chat in batch.to_pylist():
            pack.add(chat["conv_id"], [(t["role"] or "", t["text"] or "") for t in chat["turns"]])
            if pack.size >= stream_chars or len(pack.chats) >= stream_chats:
                yield pa.RecordBatch.from_pylist([pack.row()], schema)
                pack = _Pack()
    if pack.chats:
        yield pa.RecordBatch.from_pylist([pack.row()], schema)


PACKS = (
    "stream string, nodes array<struct<start:int,end:int,position:int,attends:array<struct<start:int,end:int>>>>, "
    "losses array<struct<start:int,end:int>>, chats array<struct<conv_id:long,node:int>>"
)


def pack_chats(turns: DataFrame, stream_chars: int = PACK_CHARS, stream_chats: int = PACK_CHATS) -> DataFrame:
    """Pack conversations, given as rows of (conv_id, turn, role, text), into streams.

    ``stream`` is template text, counted in characters.  ``nodes`` are its turns:
    where they start and end, the position id of their first character, and the
    earlier intervals they attend to.  ``losses`` are the assistants' texts, and
    ``chats`` name each conversation's last turn.  A stream ends after
    ``stream_chars`` characters or ``stream_chats`` conversations, so a beginning
    shared by any number of conversations is written once per stream, and no
    stream outgrows a task.

    Turns go by number, equal numbers by role and text; repeated rows are turns
    of their own.  Null roles and texts are empty.  A conversation is one
    training text and is held as one row.
    """
    ship_package(turns.sparkSession)
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    # Equal beginnings have equal hashes at the front of the sort key.
    key = F.transform("turns", lambda t: F.xxhash64(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))))
    ordered = (
        chats.select(F.col("conv_id").cast("long"), "turns", key.alias("key"))
        .repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
    )
    schema = to_arrow_schema(StructType.fromDDL(PACKS))
    return ordered.select("conv_id", "turns").mapInArrow(
        lambda batches: _packs(batches, schema, stream_chars, stream_chats), PACKS
    )


def read_chats(pack: dict) -> Iterator[tuple[int, str, list[str]]]:
    """(conv_id, formatted text, learned texts) of each conversation of a stream.

    A conversation is what its last turn attends to, and that turn.
    """
    stream, losses = pack["stream"], pack["losses"]
    starts = [x["start"] for x in losses]
    for chat in pack["chats"]:
        seen = whole_context(pack["nodes"][chat["node"]])
        learned = [
            stream[x["start"] : x["end"]]
            for part in seen
            for x in losses[bisect_left(starts, part["start"]) : bisect_left(starts, part["end"])]
        ]
        yield chat["conv_id"], "".join(stream[x["start"] : x["end"]] for x in seen), [unescape(x) for x in learned]


def _digests(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch.to_pylist():
            rows = []
            for conv_id, formatted, learned in read_chats(pack):
                turns, loss = parse_turns(formatted), "".join(learned)
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append(
                    (
                        conv_id,
                        len(turns),
                        sha256(whole.encode()).hexdigest(),
                        len(loss),
                        sha256(loss.encode()).hexdigest(),
                        len(formatted),
                    )
                )
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def chat_digests(packs: DataFrame) -> DataFrame:
    """Read every conversation back from its stream and digest it.

    ``turns_sha256`` covers each turn's role and text, a line break after both;
    ``loss_chars`` and ``loss_sha256`` the text that training learns from, one
    assistant's text after another; ``formatted_chars`` is the length of the
    conversation in the template.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGESTS))
    return packs.mapInArrow(lambda batches: _digests(batches, schema), DIGESTS)
