"""Lookups as of a moment and peaks of overlapping spans, against plain versions."""

import datetime as dt
import random

import pytest

from lakezones.operators.timelines import as_of, peak_overlap
from lakezones.plans import timing
from tests.oracle import assert_same_bag


def day(n):
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=n)


def test_as_of_takes_the_last_state_by_then(spark):
    rng = random.Random(1)
    states = {(rng.choice("abc"), rng.randrange(30)) for _ in range(25)}
    events = [(i, rng.choice("abcd"), rng.randrange(30)) for i in range(80)]
    left = spark.createDataFrame(
        [(i, k, day(t)) for i, k, t in events] + [(90, None, day(1)), (91, "a", None)], "id int, key string, at timestamp_ntz"
    )
    right = spark.createDataFrame(
        [(k, day(t), f"{k}{t}") for k, t in states] + [(None, day(0), "x"), ("a", None, "y")],
        "key string, since timestamp_ntz, state string",
    )
    found = {r.id: r.state for r in as_of(left, right, "key", "at", "since").collect()}
    expected = {90: None, 91: None}
    for i, key, t in events:
        last = max((s for k, s in states if k == key and s <= t), default=None)
        expected[i] = None if last is None else f"{key}{last}"
    assert found == expected


def test_peaks_equal_a_count_at_every_moment(spark):
    rng = random.Random(2)
    spans = [("hot" if rng.random() < 0.7 else rng.choice("ab"), s := rng.randrange(200), s + rng.randrange(-1, 9)) for _ in range(900)]
    df = spark.createDataFrame([(k, day(s), day(e)) for k, s, e in spans], "k string, s timestamp_ntz, e timestamp_ntz")
    df = df.unionByName(spark.createDataFrame([("none", day(1), None), (None, day(1), day(2))], df.schema))
    found = {r.k: (r.max_open, r.peak_at) for r in peak_overlap(df, "k", "s", "e").collect()}
    for key in ("hot", "a", "b"):
        counts = [sum(k == key and s <= t < e for k, s, e in spans) for t in range(210)]
        assert found.pop(key) == (max(counts), day(counts.index(max(counts))))
    assert not found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (timing.review_time_order_status, timing.REVIEW_TIME_ORDER_STATUS_SQL),
        (timing.seller_peak_open_orders, timing.SELLER_PEAK_OPEN_ORDERS_SQL),
    ],
)
def test_reports_match_reference_sql(spark, sf001, folder, job, sql):
    root = sf001.replace("sf0.01", folder)
    assert_same_bag(job(spark, root), root, sql)
