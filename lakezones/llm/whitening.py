"""Whitening of embeddings: principal components of unit variance.

Vectors hold whole numbers, such as embeddings in fixed point, so equal ones
are the same and sums are exact.  Each distinct vector is kept once with its
number of copies, which weighs it in the mean and the covariance.  It is also
whitened once, and every row gets its result by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.session import read_table, ship_package, stored

COMPONENTS = 8
HOT_SHARE = 256  # a vector with more than one in so many rows is joined by broadcast
KEY = ["key", "second_key"]


def fixed_point(embedding: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """Each entry in steps of 1/scale, rounded down and moved by ``offset``; null if an entry is null or not finite."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(c.cast("double") * scale) + offset))


def column_sums(vectors: DataFrame, column: str) -> np.ndarray:
    """The sum of each dimension of ``column``, every vector taken ``weight`` times."""
    places = vectors.select("weight", F.posexplode(column).alias("place", "value"))
    sums = places.groupBy("place").agg(F.sum(F.col("value") * F.col("weight")).alias("sum")).collect()
    return np.array([r["sum"] for r in sorted(sums)])


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(batches: Iterator[pa.RecordBatch], sums: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
    """Weighted products of centred dimensions, summed over a partition; each pair of dimensions once."""
    total = np.zeros((len(sums), len(sums)))
    for batch in batches:
        if len(batch):
            centred = (_matrix(batch["vector"]) * n - sums) / n
            total += centred.T @ (centred * batch["weight"].to_numpy()[:, None])
    i, j = np.triu_indices(len(sums))
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "product"])


def covariance(vectors: DataFrame, column: str, sums: np.ndarray, n: int) -> np.ndarray:
    """The covariance (divisor ``n``) of ``column``, every vector taken ``weight`` times."""
    parts = vectors.select(F.col(column).alias("vector"), "weight").mapInArrow(
        partial(_products, sums=sums, n=n), "i long, j long, product double"
    )
    out = np.zeros((len(sums), len(sums)))
    for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect():
        out[i, j] = out[j, i] = product / n
    return out


def principal_components(cov: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) by falling eigenvalue, up to ``most``.

    Directions without variance, up to rounding, are left out.  The largest
    entry of an eigenvector is positive, so reruns agree on its sign.
    """
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    real = values > values.max(initial=0) * len(cov) * np.finfo(float).eps
    values, vectors = values[real], vectors[:, real]
    upward = vectors.max(axis=0, initial=0) >= -vectors.min(axis=0, initial=0)
    return values, np.where(upward, vectors, -vectors)


def _whitened(batches: Iterator[pa.RecordBatch], sums: np.ndarray, n: int, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        apart = _matrix(batch["x"]) * n - sums
        z = apart / n @ axes
        # Python's whole numbers have no limit; they are only needed for very many or very long vectors.
        exact = apart if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] < 2**62 else apart.astype(object)
        squares = pa.array([Decimal(int(s)) for s in (exact * exact).sum(axis=1)], pa.decimal128(38, 0))
        offsets = pa.array(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1])
        arrays = [*(batch[k] for k in KEY), batch["weight"], squares, pa.ListArray.from_arrays(offsets, pa.array(z.ravel()))]
        yield pa.RecordBatch.from_arrays(arrays, [*KEY, "weight", "deviation", "whitened"])


def _rejoined(rows: DataFrame, distinct: DataFrame, hot: DataFrame) -> DataFrame:
    """Join on KEY; ``hot`` has the few keys that would crowd a task."""
    few = F.broadcast(distinct.join(F.broadcast(hot), KEY, "left_semi"))
    return rows.join(few, KEY).unionByName(rows.join(F.broadcast(hot), KEY, "left_anti").join(distinct, KEY))


def whiten(vectors: DataFrame, components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for rows of (vec_id, x array<long>).

    ``whitened`` has the vector's place along each principal component, in
    standard deviations, up to ``components``, and ``explained`` the components'
    shares of all variance.  ``deviation`` is the exact sum over all dimensions
    of (n*x - sum of x)^2, and ``identity_error`` how far the whitened vectors'
    covariance is from the identity.  The fit takes each distinct vector as
    often as it comes (``n`` vectors), or once if ``count_copies`` is off.

    Null ids and repeated rows stay.  Rows without a vector, or of another
    length than most (of equally common lengths the longest counts), are left
    out.  Directions without variance are no components, so equal vectors have
    empty results.  ``n`` times an entry must fit a long.
    """
    ship_package(vectors.sparkSession)
    x, copies = F.col("x"), F.count(F.lit(1)).alias("copies")
    keyed = vectors.select("vec_id", "x", F.xxhash64("x").alias(KEY[0]), F.xxhash64(F.lit(1), "x").alias(KEY[1]))
    found = stored(keyed.where(F.size(x) > 0).groupBy("x", *KEY).agg(copies), "distinct")
    lengths = found.groupBy(F.size(x).alias("length")).agg(F.sum("copies").alias("copies"))
    dims = max(((r["copies"], r["length"]) for r in lengths.collect()), default=(0, 0))
    usual = found.where(F.size(x) == dims[1]).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
    n = usual.agg(F.sum("weight")).first()[0] or 0
    sums = column_sums(usual, "x")
    cov = covariance(usual, "x", sums, n)
    values, axes = principal_components(cov, components)
    whitened = stored(
        usual.select(*KEY, "x", "weight").mapInArrow(
            partial(_whitened, sums=sums, n=n, axes=axes / np.sqrt(values)),
            "key long, second_key long, weight long, deviation decimal(38,0), whitened array<double>",
        ),
        "whitened",
    )
    error = 0.0
    if len(values):
        error = float(np.abs(covariance(whitened, "whitened", column_sums(whitened, "whitened"), n) - np.eye(len(values))).max())
    # Fewer than HOT_SHARE vectors can each hold more than that share of the rows.
    hot = usual.where(F.col("copies") * HOT_SHARE > dims[0]).select(*KEY)
    shares = F.array(*[F.lit(float(v / np.trace(cov))) for v in values]).cast("array<double>")
    return _rejoined(keyed.select("vec_id", *KEY), whitened, hot).select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares.alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, source_root: str) -> DataFrame:
    """Whiten the embeddings table; one row per vector and component."""
    vectors = read_table(spark, source_root, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("x"))
    rows = whiten(vectors.where("x IS NOT NULL"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at")
    return rows.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", each).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "at.whitened",
        "at.explained",
        "identity_error",
    )
