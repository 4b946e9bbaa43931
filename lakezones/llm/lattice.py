"""Near-duplicate embeddings by lattice hashing.

Random projections map a unit vector to a few tables of eight dimensions each,
where it is decoded to the nearest point of the E8 lattice, its home cell, and
to the next nearest points.  Vectors meet if one's home is among the other's
cells in some table, and only those that meet are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.operators.graph import connected_components
from lakezones.session import read_table, ship_package, stored

TABLES = 4
PROBES = 4
SCALE = 4.0
PART = 4096
STEP = 1024


@lru_cache(maxsize=1)
def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8, from a lattice point to its neighbours."""
    whole = [
        [s if k == i else t if k == j else 0.0 for k in range(8)]
        for i, j in itertools.combinations(range(8), 2)
        for s in (1.0, -1.0)
        for t in (1.0, -1.0)
    ]
    halves = [s for s in itertools.product((0.5, -0.5), repeat=8) if np.prod(s) > 0]
    return np.array(whole + halves)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number point whose coordinates have an even sum."""
    point = np.rint(x)
    rest = x - point
    worst = np.abs(rest).argmax(axis=1)
    rows = np.arange(len(x))
    odd = point.sum(axis=1) % 2 != 0
    point[rows, worst] += np.where(rest[rows, worst] >= 0, 1, -1) * odd
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: all coordinates whole, or all halves."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@lru_cache(maxsize=8)
def _projections(dims: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(dims)
    planes = rng.normal(size=(tables, dims, 8))
    if dims >= 8:
        planes = np.linalg.qr(planes)[0] * np.sqrt(dims / 64)
    return planes, rng.integers(-(2**62), 2**62, 8) * 2 + 1


def lattice_cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """(rows, tables, 1 + probes) cell numbers: the home cell first, then the next nearest."""
    planes, odd = _projections(unit.shape[1], tables)
    out = np.empty((len(unit), tables, 1 + probes), np.int64)
    for t in range(tables):
        at = unit @ planes[t] * scale
        home = nearest_e8(at)
        toward = np.argsort(-((at - home) @ _roots().T), axis=1, kind="stable")[:, :probes]
        points = np.concatenate([home[:, None], home[:, None] + _roots()[toward]], axis=1)
        # Twice a point is whole; odd factors keep different points apart.
        out[:, t] = (points * 2).astype(np.int64) @ odd
    return out


def _unit(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def _first_meeting(mine: np.ndarray, theirs: np.ndarray, table: int) -> np.ndarray:
    """Whether pairs of rows meet first in the home cell of ``mine`` in ``table``.

    A pair may meet in several tables, and twice in one table if each probes
    the other's home.  It is counted at its first meeting alone.
    """
    met = np.zeros(len(mine), bool)
    for t in range(table):
        met |= (theirs[:, t] == mine[:, t, :1]).any(axis=1) | (mine[:, t] == theirs[:, t, :1]).any(axis=1)
    here, there = mine[:, table, 0], theirs[:, table, 0]
    also_there = (mine[:, table, 1:] == there[:, None]).any(axis=1)
    return ~met & ~(also_there & (there < here))


class _Members:
    """Some rows of one cell; their unit vectors are made when first compared."""

    def __init__(self, rows: pd.DataFrame, how: tuple):
        self.ids = rows["id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.vectors = rows["embedding"].to_numpy()
        self.how = how

    @cached_property
    def unit(self) -> np.ndarray:
        return _unit(self.vectors)

    @cached_property
    def cells(self) -> np.ndarray:
        return lattice_cells(self.unit, *self.how)

    def blocks(self) -> list[slice]:
        return [slice(i, i + STEP) for i in range(0, len(self.ids), STEP)]


def _linked(owners: _Members, others: _Members, table: int, threshold: float) -> Iterator[pd.DataFrame]:
    """(id, other, links) of the pairs that are close enough, block by block.

    ``links`` adds up to the number of linked vectors, and the edges from ``id``
    to ``other`` connect what the pairs connect, at a row per vector.
    """
    for i, j in itertools.product(owners.blocks(), others.blocks()):
        if owners is others and j.start < i.start:
            continue
        p, q = np.nonzero(owners.unit[i] @ others.unit[j].T >= threshold)
        if owners is others and i == j:
            p, q = p[p < q], q[p < q]
        if len(p):
            first = _first_meeting(owners.cells[i][p], others.cells[j][q], table)
            p, q = p[first], q[first]
        if not len(p):
            continue
        a, b = owners.ids[i], others.ids[j]
        links_a = np.bincount(p, others.copies[j][q], len(a))
        links_b = np.bincount(q, owners.copies[i][p], len(b))
        # Spread the smallest owner's place over each connected set of pairs.
        label_a, label_b = np.arange(len(a)), np.full(len(b), len(a))
        while True:
            before = label_a.copy()
            np.minimum.at(label_b, q, label_a[p])
            np.minimum.at(label_a, p, label_b[q])
            if (before == label_a).all():
                break
        p, q = np.unique(p), np.unique(q)
        yield pd.DataFrame(
            {
                "id": np.concatenate([a[p], b[q]]),
                "other": a[np.concatenate([label_a[p], label_b[q]])],
                "links": np.concatenate([links_a[p], links_b[q]]).astype(np.int64),
            }
        )


def _compare(frames: Iterator[pd.DataFrame], threshold: float, how: tuple) -> Iterator[pd.DataFrame]:
    """Compare the owners of each part of a cell with each other and with its visitors.

    Rows come sorted by cell and part, owners first, so only the owners of the
    part at hand are held; visitors pass by.
    """
    at, owners = None, []
    for frame in frames:
        keys = frame[["cell", "part", "visits"]].to_numpy()
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for i, j in itertools.pairwise([0, *starts.tolist(), len(frame)]):
            if i == j:
                continue
            cell, part, visits = keys[i]
            if at != (cell, part):
                at, owners = (cell, part), []
            rows, table = _Members(frame.iloc[i:j], how), int(frame["table"].iat[i])
            for held in owners:
                yield from _linked(held, rows, table, threshold)
            if not visits:
                if j - i > 1:
                    yield from _linked(rows, rows, table, threshold)
                owners.append(rows)


def _comparable(embedding: Column) -> Column:
    """Not null or empty, only finite numbers, and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _meetings(classes: DataFrame, how: tuple) -> DataFrame:
    """(id, table, cell, part, visits): where each vector is compared.

    Cells in which nothing can meet are left out.  A cell of more than PART
    home vectors is dealt out into parts; its later owners visit the earlier
    parts, and its visitors visit all, so no task holds a large cell.
    """

    def cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, rows in frame.groupby(frame["embedding"].map(len)):
                found = lattice_cells(_unit(rows["embedding"]), *how)
                n, tables, each = found.shape
                yield pd.DataFrame(
                    {
                        "id": np.repeat(rows["id"].to_numpy(), tables * each),
                        "kind": np.repeat(rows["kind"].to_numpy(), tables * each),
                        "table": np.tile(np.repeat(np.arange(tables), each), n),
                        "point": found.ravel(),
                        "visits": np.tile(np.arange(each) > 0, n * tables),
                    }
                )

    # Vectors of another label or length never share a cell.
    kinds = classes.select("id", F.xxhash64("label", F.size("embedding")).alias("kind"), "embedding")
    found = stored(
        kinds.mapInPandas(cells, "id long, kind long, table int, point long, visits boolean").select(
            "id", "table", F.xxhash64("kind", "table", "point").alias("cell"), "visits"
        ),
        "cells",
    )
    crowded = (
        found.groupBy("cell")
        .agg(F.count(F.when(~F.col("visits"), 1)).alias("owners"), F.count(F.lit(1)).alias("rows"))
        .where("owners > 0 AND rows > 1")
        .select("cell", F.ceil(F.col("owners") / PART).cast("int").alias("parts"))
    )
    home = F.pmod(F.xxhash64("id"), F.col("parts"))
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        found.join(crowded, "cell")
        .select("id", "table", "cell", "visits", home.alias("home"), parts.alias("part"))
        .where("visits OR part <= home")
        .select("id", "table", "cell", "part", (F.col("visits") | (F.col("part") < F.col("home"))).alias("visits"))
    )


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    tables: int = TABLES,
    probes: int = PROBES,
    scale: float = SCALE,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine, in double
    precision, is at least ``threshold``.  ``n_links`` counts the other rows a
    row links to directly, ``component_id`` is the smallest vec_id that can be
    reached over links, and ``kept`` marks the row that has it.  Equal vectors
    are searched as one and counted as many.  No pair below the threshold is
    linked; at a cosine of 0.93 the defaults miss about one pair in a thousand,
    at 0.97 one in a million.  A larger ``scale`` makes smaller cells, for more
    vectors, and wants more probes.

    Rows whose vec_id or label is null, and vectors that are null, empty, zero
    or hold null or non-finite numbers, link with nothing.  Rows that share a
    vec_id but not the vector are vectors of their own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    how = (tables, probes, scale)
    rows = vectors.select("vec_id", "embedding", "label")
    able = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _comparable(F.col("embedding"))
    classes = stored(
        rows.where(able)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()),
        "classes",
    )
    compared = (
        _meetings(classes, how)
        .join(classes.select("id", "copies", "embedding"), "id")
        .repartition("cell", "part")
        .sortWithinPartitions("cell", "part", "visits")
    )
    found = stored(
        compared.mapInPandas(lambda frames: _compare(frames, threshold, how), "id long, other long, links long"),
        "links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(spark, found, "id", "other").withColumnRenamed("node", "id")
    grouped = classes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = (
        grouped.join(links, "id", "left")
        .join(names, "component")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            "component_id",
        )
    )
    linked = rows.where(able).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    apart = rows.where(~able).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(apart).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, source_root: str) -> DataFrame:
    """Group the embeddings table into near-duplicates within each label."""
    return near_duplicates(read_table(spark, source_root, "embeddings"))
