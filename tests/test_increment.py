"""Incremental loads over small landing files that the test writes."""

from __future__ import annotations

import os

import pytest

from lakezones.config import parse_schema
from lakezones.plans import increment

SCHEMA = parse_schema("id string, n int")


@pytest.fixture
def zone(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path


def land(zone, name, *rows, seconds=0):
    """Write a landing file whose time of change is ``seconds`` after a fixed one."""
    path = zone / "landing" / name
    path.write_text("id,n\n" + "".join(f"{r}\n" for r in rows))
    os.utime(path, (1_700_000_000 + seconds,) * 2)


def load(spark, zone):
    return increment.load_new_files(spark, str(zone / "landing"), str(zone / "table"), SCHEMA)


def rows(spark, zone):
    return sorted(map(tuple, increment.read_loaded(spark, str(zone / "table")).collect()))


def test_loads_new_and_corrected_files_once(spark, zone):
    land(zone, "a b%20.csv", "x,1", "x,1")
    land(zone, "b.csv", "y,2")
    assert load(spark, zone) == ["a%20b%2520.csv", "b.csv"]
    assert load(spark, zone) == []
    land(zone, "a b%20.csv", "x,1", "x,1", seconds=5)  # again, unchanged
    land(zone, "c.csv")  # a header only
    assert load(spark, zone) == ["c.csv"]
    land(zone, "b.csv", "y,3", seconds=9)  # as long as before
    assert load(spark, zone) == ["b.csv"]
    assert rows(spark, zone) == [("x", 1), ("x", 1), ("y", 3)]
    land(zone, "b.csv", seconds=12)
    assert load(spark, zone) == ["b.csv"]
    assert rows(spark, zone) == [("x", 1), ("x", 1)]


def test_a_run_stopped_before_its_ledger_leaves_no_trace(spark, zone, monkeypatch):
    land(zone, "a.csv", "x,1")
    load(spark, zone)
    land(zone, "a.csv", "x,1", "z,4", seconds=5)

    def stop(_rows):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(increment, "_digests", stop)
        with pytest.raises(KeyboardInterrupt):
            load(spark, zone)
    assert rows(spark, zone) == [("x", 1)]
    assert load(spark, zone) == ["a.csv"]
    assert rows(spark, zone) == [("x", 1), ("z", 4)]


def test_compaction_keeps_the_record_of_files_without_counting_their_rows(spark, zone, monkeypatch):
    land(zone, "a.csv", "x,1", "y,")
    land(zone, "b.csv")  # a header only
    load(spark, zone)
    land(zone, "c.csv", "x,1", "x,1")
    load(spark, zone)

    def record():
        ledger = increment.current_ledger(spark, str(zone / "table"))[1]
        return sorted(map(tuple, ledger.drop(increment.LOAD).collect()))

    before, counted = record(), []
    with monkeypatch.context() as patched:
        patched.setattr(increment, "_digests", counted.append)
        increment.compact(spark, str(zone / "table"))
    assert not counted and record() == before
    land(zone, "a.csv", "x,1", "y,", seconds=5)  # again, unchanged
    land(zone, "c.csv", "x,1", "x,2", seconds=5)
    assert load(spark, zone) == ["c.csv"]
    assert rows(spark, zone) == [("x", 1), ("x", 1), ("x", 2), ("y", None)]


def test_finding_the_ledger_and_emptied_data_runs_no_job(spark, zone):
    land(zone, "a.csv", "x,1")
    load(spark, zone)
    increment.compact(spark, str(zone / "table"))
    tag = "listed only"
    spark.sparkContext.setJobGroup(tag, tag)
    try:
        assert increment.current_ledger(spark, str(zone / "table"))[0] == 2
        increment._empty_before(spark, str(zone / "table"), 1)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(tag)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_nothing_loaded_is_an_error(spark, zone):
    with pytest.raises(ValueError):
        rows(spark, zone)
