"""Embedding groups against the cosines of all pairs."""

import numpy as np
import pytest

from lakezones.llm import lattice

SCHEMA = "vec_id long, embedding array<float>, label int, cell int"


def plain_links(rows, threshold=0.93):
    able = {}
    for vec_id, vector, label, _ in rows:
        x = np.array([np.nan if v is None else v for v in vector or [0.0]], float)
        if label is not None and np.isfinite(x).all() and x.any():
            able[vec_id] = (x / np.linalg.norm(x), label)
    links = {vec_id: set() for vec_id, *_ in rows}
    for a, (x, label) in able.items():
        for b, (y, other) in able.items():
            if a != b and label == other and len(x) == len(y) and x @ y >= threshold:
                links[a].add(b)
    return links


def plain_component(links, start):
    seen, todo = {start}, [start]
    while todo:
        new = links[todo.pop()] - seen
        seen |= new
        todo += new
    return min(seen)


def made_up_vectors(groups, size, dims=64, label=lambda g: g % 3):
    rng = np.random.default_rng(2)
    rows = []
    for g in range(groups):
        centre = rng.normal(size=dims)
        for _ in range(size):
            near = centre + rng.normal(size=dims) * rng.choice([0, 0.1, 0.17])
            rows.append((len(rows), [float(np.float32(v)) for v in near], label(g), 0))
    return rows


def check(spark, rows):
    links = plain_links(rows)
    for r in lattice.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r.n_links == len(links[r.vec_id]), r
        assert r.component_id == plain_component(links, r.vec_id)
        assert r.kept == (r.vec_id == r.component_id)


def test_links_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_vectors(40, 8)
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1e30] * 64, [1e-30] * 64]
    rows += [(1000 + i, v, 1, 0) for i, v in enumerate(odd)]
    rows += [(2000, rows[0][1], None, 0), (2001, rows[0][1], 2, 0), (2002, rows[0][1], 0, 0), (2003, [1.0, 2.0], 0, 0)]
    check(spark, rows)


def test_vectors_that_share_an_id_stay_apart(spark):
    """Numbered by place, the rows must link as they do under ids that repeat."""
    rows = made_up_vectors(12, 4, label=lambda g: 1)
    links = plain_links(rows)
    shared = [(i % 11, *row[1:3], i) for i, row in enumerate(rows)]
    df = spark.createDataFrame(shared, SCHEMA)
    groups = {i: min(shared[j][0] for j in links if plain_component(links, j) == plain_component(links, i)) for i in links}
    expected = sorted((shared[i][0], len(links[i]), groups[i]) for i in links)
    assert sorted(tuple(r)[:3] for r in lattice.near_duplicates(df).collect()) == expected


def test_a_crowded_cell_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(lattice, "PART", 20)
    check(spark, made_up_vectors(3, 120, label=lambda g: 1))


def test_recall_at_the_threshold():
    rng = np.random.default_rng(4)
    a = rng.normal(size=(4000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1)[:, None]
    x, y = lattice.lattice_cells(a), lattice.lattice_cells(b)
    met = ((x == y[:, :, :1]) | (y == x[:, :, :1])).any(axis=(1, 2))
    assert met.mean() > 0.99


def test_decoding_finds_the_nearest_lattice_point():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(2000, 8)) * 2
    point = lattice.nearest_e8(x)
    own = ((x - point) ** 2).sum(axis=1)
    near = ((x[:, None] - point[:, None] - lattice._roots()) ** 2).sum(axis=2)
    assert (own <= near.min(axis=1) + 1e-9).all()
    assert own.max() <= 1 + 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None, 0)]])
def test_nothing_to_compare(spark, rows):
    found = lattice.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(r[0], 0, r[0], True) for r in rows]
