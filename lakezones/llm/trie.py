"""The tree of conversations that begin alike, with statistics of every node.

Conversations are sorted by their turns and cut into shards at splitters, which
are conversations themselves.  Only a node on the path of a splitter can have
members in several shards; those nodes are the skeleton of the tree, and every
task gets it.  A task finishes all other nodes of its shard alone, branch by
branch, and leaves partial sums for the skeleton, which are added up at the end.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakezones.llm.mixing import word_count
from lakezones.session import ship_package, stored

SAMPLE_PER_SHARD = 20
BATCH = 10_000
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
# ``node`` is set for partial sums of the skeleton, ``parent`` for nodes that hang from it.
PARTS = f"{NODES}, node int, parent int, shard int, ends string"


@dataclass
class Node:
    """Sums over the conversations below a turn; a parent's are complete once its children's are added."""

    depth: int
    words: int = 0
    parent: int = -1
    conv_id: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)

    def end(self, conv_id: int) -> None:
        """Count a conversation whose last turn this is."""
        self.ends.append(conv_id)
        self.count(conv_id, 1)

    def count(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += convs

    def close(self) -> None:
        """Finish the sums, all conversations being counted."""
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.words

    def add(self, child: Node) -> None:
        self.count(child.conv_id, child.convs)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved

    def sums(self, parent_conv_id: int | None, digest: str | None) -> tuple:
        return self.conv_id, self.depth, parent_conv_id, self.convs, self.children, self.leaves, self.saved, digest


class Skeleton:
    """The tree of the splitters' paths.  Nodes are numbered, parents first; 0 is the root."""

    def __init__(self, splitters: list[tuple[list[bytes], int, list[int]]]):
        self.cuts = [(path, conv_id) for path, conv_id, _ in splitters]
        self.numbers: dict[tuple[int, bytes], int] = {}
        self.nodes = [Node(depth=0)]
        for path, _, words in splitters:
            at = 0
            for depth, (turn, n_words) in enumerate(zip(path, words), 1):
                if (at, turn) not in self.numbers:
                    self.numbers[at, turn] = len(self.nodes)
                    self.nodes.append(Node(depth, n_words, parent=at))
                at = self.numbers[at, turn]

    def shard(self, path: list[bytes], conv_id: int) -> int:
        return bisect_right(self.cuts, (path, conv_id))

    def walk(self, path: list[bytes]) -> int:
        """The last node of the skeleton on a path."""
        at = 0
        for turn in path:
            if (following := self.numbers.get((at, turn))) is None:
                break
            at = following
        return at


class Branch:
    """All nodes below one turn that hangs from the skeleton; conversations come sorted."""

    def __init__(self, parent: int, depth: int):
        self.parent, self.depth = parent, depth
        self.nodes: list[Node] = []
        self.path: list[bytes] = []  # of the last conversation, from the branch's first turn on
        self.open: list[int] = []  # its nodes

    def add(self, conv_id: int, path: list[bytes], words: list[int]) -> None:
        shared = 0
        while shared < min(len(path), len(self.path)) and path[shared] == self.path[shared]:
            shared += 1
        del self.open[shared:]
        for place in range(shared, len(path)):
            self.nodes.append(Node(self.depth + place, words[place], self.open[-1] if self.open else -1))
            self.open.append(len(self.nodes) - 1)
        self.nodes[self.open[-1]].end(conv_id)
        self.path = path

    def close(self, above: Node) -> Iterator[tuple]:
        """Add the branch to the skeleton's node ``above`` it; yields the finished nodes."""
        for node in reversed(self.nodes):
            node.close()
            (self.nodes[node.parent] if node.parent >= 0 else above).add(node)
        for node in self.nodes:
            first = node.parent < 0
            digest = sha256(",".join(map(str, node.ends)).encode()).hexdigest()
            parent = None if first else self.nodes[node.parent].conv_id
            yield *node.sums(parent, digest), None, self.parent if first else None, None, None


def _shard_rows(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[tuple]:
    """The nodes of one shard: finished ones, then partial sums of the skeleton."""
    partial_sums: dict[int, Node] = {}
    branch, key, shard = None, None, None
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("conv_id", "path", "words", "shard"))
        for conv_id, path, words, shard in zip(*columns):
            above = skeleton.walk(path)
            depth = skeleton.nodes[above].depth
            held = partial_sums.setdefault(above, Node(depth))
            if branch and key != (above, path[depth : depth + 1]):
                yield from branch.close(partial_sums[branch.parent])
                branch = None
            if depth == len(path):
                held.end(conv_id)
                continue
            if not branch:
                branch, key = Branch(above, depth + 1), (above, path[depth : depth + 1])
            branch.add(conv_id, path[depth:], words[depth:])
    if branch:
        yield from branch.close(partial_sums[branch.parent])
    for number, node in partial_sums.items():
        yield *node.sums(None, None), number, None, shard, ",".join(map(str, node.ends))


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) >= BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _finish(batches: Iterator[pa.RecordBatch], skeleton: Broadcast, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return _batched(_shard_rows(batches, skeleton.value), schema)


def _deal(batches: Iterator[pa.RecordBatch], skeleton: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
        shards = pa.array([skeleton.value.shard(path, conv_id) for path, conv_id in rows], pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns, shards], [*batch.schema.names, "shard"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its ids, which come in order and in pieces."""
    at, digest, found = None, None, []
    for batch in batches:
        for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if node != at:
                at, digest = node, sha256()
                found.append((node, digest))
            else:
                digest.update(b",")
            digest.update(ends.encode())
    columns = [pa.array([n for n, _ in found], pa.int32()), pa.array([d.hexdigest() for _, d in found], pa.string())]
    yield pa.RecordBatch.from_arrays(columns, ["node", "digest"])


def _splitters(paths: DataFrame, shards: int) -> list[tuple[list[bytes], int, list[int]]]:
    """Conversations that cut the sorted table into about ``shards`` equal parts, picked from a hashed sample."""
    sample = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * SAMPLE_PER_SHARD).collect()
    ordered = sorted(([bytes(turn) for turn in r.path], r.conv_id, r.words) for r in sample)
    return ordered[SAMPLE_PER_SHARD::SAMPLE_PER_SHARD]


def _skeleton_rows(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Add up the shards' partial sums, children before parents; the skeleton's finished nodes with their numbers."""
    own = parts.where("node IS NOT NULL")
    sums = own.groupBy("node").agg(
        F.min("conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens")
    )
    # A node's ids are hashed in order, so by one task, which reads them piece by piece.
    texts = own.where("ends <> ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    digests = dict(texts.select("node", "ends").mapInArrow(_digests, "node int, digest string").collect())
    nodes = skeleton.nodes
    for number, conv_id, convs, children, leaves, saved in sums.collect():
        node = nodes[number]
        node.count(conv_id, convs)
        node.children, node.leaves, node.saved = children, leaves, saved
    for node in reversed(nodes):
        node.close()
        if node.parent >= 0:
            nodes[node.parent].add(node)
    nothing = sha256().hexdigest()
    return [
        (*node.sums(nodes[node.parent].conv_id if node.parent >= 0 else None, digests.get(number, nothing)), number)
        for number, node in enumerate(nodes)
    ]


def whole_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, turns array<struct<role, text>>) from rows of (conv_id, turn, role, text).

    Turns go by number, null first, equal numbers by role and text.  Null roles
    and texts become empty.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    plain = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("conv_id").agg(plain.alias("turns"))


def prefix_tree(chats: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations ``chats`` (conv_id, turns array<struct<role, text>>).

    A node of depth d is a sequence of d turns that some conversation begins
    with: the first d turns of conversation ``conv_id``, the smallest id among
    its members.  ``parent_conv_id`` names the node a turn above (null for the
    root), ``n_convs`` counts members, ``n_children`` the nodes a turn below and
    ``n_leaves`` the childless nodes below it or itself.  ``saved_tokens`` is how
    many words needn't be repeated if everything from this node on is written
    once: over its subtree, the words of each node's last turn times all members
    but one.  ``ends_sha256`` digests the ids of the conversations that end with
    the node, in order and joined by commas.

    Null roles and texts are empty, a null list of turns has none.  Repeated
    ids are members of their own; rows without an id are left out.  A table
    without conversations has no nodes.  ``shards`` defaults to the session's
    number of shuffle partitions.  A task holds one branch off the skeleton at
    a time; the skeleton has at most ``shards`` times the longest conversation's
    turns.
    """
    spark = chats.sparkSession
    ship_package(spark)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    turns = F.coalesce("turns", F.array().cast(chats.schema["turns"].dataType))

    def turn_key(turn):
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.unhex(F.md5(F.concat(F.md5(role), text)))

    paths = stored(
        chats.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.transform(turns, turn_key).alias("path"),
            F.transform(turns, lambda t: word_count(t["text"])).alias("words"),
        ),
        "paths",
    )
    skeleton = Skeleton(_splitters(paths, shards))
    sent = spark.sparkContext.broadcast(skeleton)
    dealt = paths.mapInArrow(
        partial(_deal, skeleton=sent), "conv_id long, path array<binary>, words array<long>, shard int"
    )
    ordered = dealt.repartitionById(len(skeleton.cuts) + 1, "shard").sortWithinPartitions("path", "conv_id")
    finish = partial(_finish, skeleton=sent, schema=to_arrow_schema(StructType.fromDDL(PARTS)))
    parts = stored(ordered.mapInArrow(finish, PARTS), "nodes")
    if parts.isEmpty():
        return parts.select(*StructType.fromDDL(NODES).names)
    top = spark.createDataFrame(_skeleton_rows(parts, skeleton), f"{NODES}, node int")
    above = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    names = [name for name in StructType.fromDDL(NODES).names if name != "parent_conv_id"]
    parent = F.coalesce("parent_conv_id", "above").alias("parent_conv_id")
    finished = parts.where("node IS NULL").join(above, "parent", "left").select(*names, parent)
    return finished.unionByName(top.drop("node")).select(*StructType.fromDDL(NODES).names)
