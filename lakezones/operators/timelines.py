"""What was true at a moment: the state in effect, and how many spans overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakezones.operators.ranks import running_total


def as_of(events: DataFrame, states: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """``events`` with the columns of the last row of ``states`` whose ``since`` isn't after ``at``.

    Both series of a key are merged in order of time, and every event takes the
    last state seen so far, so no event meets all states of its key.  A state of
    exactly the event's moment counts.  Every event stays; its new columns are
    null if there is no state by then, or if its key or time is null.  Apart from
    ``key``, the two must have different column names, and states of one key and
    moment must be copies.
    """
    columns = [name for name in states.columns if name != key]
    known = states.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    merged = events.select(
        key, F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.struct(*events.columns).alias("_event")
    ).unionByName(
        known.select(key, F.col(since).alias("_at"), F.lit(0).alias("_kind"), F.struct(*columns).alias("_state")),
        allowMissingColumns=True,
    )
    so_far = Window.partitionBy(key).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        merged.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far))
        .where("_kind = 1")
        .select("_event.*", *[F.col(f"_state.{name}") for name in columns])
    )


def peak_overlap(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(key, max_open, peak_at): the most spans of each key that are open at once, and since when first.

    A span is open from ``start`` on and no longer at ``end``.  Starts count up
    and ends count down, and the running sum is taken over ranges of time, so a
    key with very many spans is spread over tasks.  Spans that don't end after
    their start, or lack a time, are never open.
    """
    step = F.explode(
        F.array(
            F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
            F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")),
        )
    )
    steps = (
        spans.where(F.col(key).isNotNull() & (F.col(end) > F.col(start)))
        .select(key, step.alias("_move"))
        .groupBy(key, F.col("_move.at").alias("at"))
        .agg(F.sum("_move.step").alias("step"))
    )
    top = F.min(F.struct((-F.col("open")).alias("rank"), "at")).alias("top")
    return (
        running_total(steps, key, [F.col("at")], "step", "open")
        .groupBy(key)
        .agg(top)
        .select(key, (-F.col("top.rank")).alias("max_open"), F.col("top.at").alias("peak_at"))
    )
