"""Sums of money that don't depend on the order of their rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(amount: Column | str) -> Column:
    """An amount in whole cents."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(38,2)")


def exact_sum(amount: Column | str) -> Column:
    """The sum in whole cents, so equal totals compare as equal."""
    return F.sum(exact(amount))
