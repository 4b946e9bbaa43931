"""Reproducible Bernoulli sampling by key hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 2**53


def hash_uniform(key: str, seed: int) -> Column:
    """A value in [0, 1) fixed by the key and the seed."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_SCALE)) / F.lit(float(_SCALE))


def bernoulli_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key independently with probability ``fraction``.

    The draw depends only on the key and the seed, never on partitioning or
    row order, so the same seed gives the same sample on any cluster; every
    stratum is sampled at the same rate.
    """
    return df.where(hash_uniform(key, seed) < F.lit(fraction))
