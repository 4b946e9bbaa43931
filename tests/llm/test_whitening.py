"""Whitening against a plain computation over all rows at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakezones.llm import whitening

SCHEMA = "vec_id long, x array<long>, weight string"


def vectors(n, dims=6, seed=3):
    rng = np.random.default_rng(seed)
    x = np.rint(rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims)) * 50).astype(int) + 100_000
    return np.concatenate([x, np.repeat(x[:3], [40, 1, 7], axis=0)])


def plain(x, fit, components):
    """Whitened values (up to sign), shares of variance and squared deviations."""
    n, sums = len(fit), fit.sum(axis=0)
    cov = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return (x - sums / n) @ axes / np.sqrt(values), values / np.trace(cov), ((x * n - sums) ** 2).sum(axis=1)


@pytest.mark.parametrize("count_copies", [True, False])
def test_equals_a_plain_computation(spark, count_copies):
    x = vectors(60)
    df = spark.createDataFrame([(i, v.tolist(), "kept out") for i, v in enumerate(x)], SCHEMA)
    rows = sorted(whitening.whiten(df, 4, count_copies).collect())
    fit = x if count_copies else np.unique(x, axis=0)
    z, shares, deviation = plain(x, fit, 4)
    got = np.array([r.whitened for r in rows])
    signs = np.sign((got * z).sum(axis=0))
    assert np.allclose(got, z * signs, atol=1e-9)
    assert np.allclose(rows[0].explained, shares, rtol=1e-9)
    assert [int(r.deviation) for r in rows] == deviation.tolist()
    assert {r.n for r in rows} == {len(fit)} and rows[0].identity_error < 1e-9


def test_hot_and_rare_vectors_are_joined_alike(spark, monkeypatch):
    monkeypatch.setattr(whitening, "HOT_SHARE", 4)
    x = vectors(60)
    df = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], SCHEMA)
    found = {r.vec_id: r.whitened for r in whitening.whiten(df).collect()}
    assert sorted(found) == list(range(len(x)))
    assert found[0] == found[60] and np.allclose(found[5], plain(x, x, 8)[0][5] * np.sign(plain(x, x, 8)[0][5] * found[5]))


def test_odd_rows(spark):
    rows = [(1, [1, 2], ""), (1, [1, 2], ""), (None, [3, 5], ""), (4, None, ""), (5, [], ""), (6, [1, 2, 3], "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n, len(r.whitened)) for r in found) == [(0, 3, 1), (1, 3, 1), (1, 3, 1)]
    same = whitening.whiten(spark.createDataFrame(rows[:2], SCHEMA)).collect()
    assert [(r.whitened, r.explained, r.deviation) for r in same] == [([], [], 0)] * 2
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_deviations_beyond_a_long_are_exact(spark):
    rows = [(1, [2**40], ""), (2, [0], ""), (3, [1], "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    sums = 2**40 + 1
    assert {r.vec_id: int(r.deviation) for r in found} == {i: (3 * x[0] - sums) ** 2 for i, x, _ in rows}


def test_fixed_point(spark):
    rows = [([0.5, -0.0001],), ([1.0, None],), ([float("nan"), 0.0],), ([float("-inf"), 0.0],), (None,)]
    df = spark.createDataFrame(rows, "e array<float>").select(whitening.fixed_point(F.col("e")).alias("x"))
    assert [r.x for r in df.collect()] == [[100_512, 99_999], None, None, None, None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, sf001, folder):
    root = sf001.replace("sf0.01", folder)
    rows = whitening.whitened_embeddings(spark, root).toPandas()
    able = spark.read.parquet(f"{root}/embeddings.parquet").where(whitening.fixed_point(F.col("embedding")).isNotNull())
    assert len(rows) == able.count() * 8 and rows["identity_error"].max() <= 1e-4
    z = rows.pivot_table(index=["vec_id", "deviation"], columns="component", values="whitened", aggfunc="first")
    assert z.shape[1] == 8
