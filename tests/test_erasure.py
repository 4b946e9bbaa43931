"""Erasure of inactive people from a small lake that the test builds."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from lakezones.config import Zones, schema_of
from lakezones.plans import erasure
from lakezones.plans.lake import Lake, run_lake
from lakezones.sources.sinks import write_csv


@pytest.fixture
def lake(spark, tmp_path):
    """``old`` last bought in 2021 and shares order o1 with ``new``; ``none`` never bought."""
    lake = Lake(Zones.under(str(tmp_path)), f"lake_{uuid.uuid4().hex[:10]}", tuple(erasure.PERSONAL_DATASETS))
    people = {"c1": "old", "c2": "new", "c3": "new", "c4": "none", "c5": None}
    bought = [("o1", "c1", "2021-01-01"), ("o1", "c2", "2021-01-02"), ("o2", "c3", "2023-06-01"), ("o3", "c5", "2020-01-01")]
    values = {
        "customers": [{"customer_id": c, "customer_unique_id": p, "customer_state": "RJ"} for c, p in people.items()],
        "purchase_orders": [{"order_id": o, "customer_id": c, "day": d} for o, c, d in bought],
    }
    for name in lake.datasets:
        given = values.get(name) or [{"order_id": o} for o in ("o1", "o1", "o2", None)]
        rows = spark.createDataFrame(given, "order_id string, customer_id string, customer_unique_id string, customer_state string, day string")
        rows = rows.withColumn("order_purchase_timestamp", F.col("day").cast("timestamp_ntz"))
        columns = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema_of(name)
        ]
        write_csv(rows.select(*columns), lake.landing(name), sources=())
    run_lake(spark, lake)
    return lake


EXPECTED = {
    "customers": (5, 1), "purchase_orders": (4, 2), "order_items": (4, 2), "order_payments": (4, 2),
    "order_reviews": (4, 2), "review_followups": (4, 2),
}


def report(df):
    return {r["dataset"]: (r["n_rows"], r["n_erased"]) for r in df.collect()}


def assert_clean(spark, lake):
    for suffix in ("", "_pqt"):
        people = spark.table(f"{lake.database}.customers{suffix}")
        assert {r[0] for r in people.select("customer_unique_id").collect()} == {"new", "none", None}
        for name in list(lake.datasets)[1:]:
            assert spark.table(f"{lake.database}.{name}{suffix}").where("order_id = 'o1'").isEmpty()
    for table in ("customers_rj_pqt", "customers_rj_csv"):
        assert spark.table(f"{lake.database}.{table}").count() == 4
    files = spark.read.text(lake.zones.landing, recursiveFileLookup=True)
    assert files.where(F.col("value").rlike("old|o1")).isEmpty()
    for stored in ("erasure-customer_unique_id", "erasure-order_id", "erasure-kept-customers"):
        assert spark.read.parquet(lake.state_path(stored)).isEmpty()


def test_erases_every_zone_and_then_nothing(spark, lake):
    assert report(erasure.erase_inactive_people(spark, lake)) == EXPECTED
    assert_clean(spark, lake)
    again = report(erasure.erase_inactive_people(spark, lake))
    assert again == {name: (rows - gone, 0) for name, (rows, gone) in EXPECTED.items()}


@pytest.mark.parametrize("shared", [False, True])
def test_reads_a_dataset_once_to_clean_it_unless_keys_share_a_number(spark, lake, monkeypatch, shared):
    reads = set()

    def reading(df, path, **options):
        if "-kept-" in path:
            reads.add(df._jdf.queryExecution().optimizedPlan().toString().count("] csv"))
        write(df, path, **options)

    write = erasure.write_parquet
    monkeypatch.setattr(erasure, "write_parquet", reading)
    if shared:  # o1 and o2 get the same number
        monkeypatch.setattr(erasure, "_number", lambda key: F.length(key).cast("long"))
    assert report(erasure.erase_inactive_people(spark, lake)) == EXPECTED
    assert max(reads) == (2 if shared else 1)
    assert_clean(spark, lake)


@pytest.mark.parametrize("stop_at", [1, 4, 9])
def test_a_stopped_run_can_be_repeated(spark, lake, monkeypatch, stop_at):
    written = []

    def stopping(*args):
        written.append(args)
        if len(written) == stop_at:
            raise KeyboardInterrupt
        return write(*args)

    write = erasure.write_manifest
    with monkeypatch.context() as patched:
        patched.setattr(erasure, "write_manifest", stopping)
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_inactive_people(spark, lake)
    assert report(erasure.erase_inactive_people(spark, lake)) == EXPECTED
    assert_clean(spark, lake)
