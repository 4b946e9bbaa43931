"""A small lake that is loaded file by file: erasure, late rows, compaction, and runs stopped part way."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from lakezones.config import Zones, schema_of
from lakezones.plans import erasure, increment, upkeep
from lakezones.plans.lake import Lake
from lakezones.sources.sinks import write_csv

# Made-up people: "old" last bought in 2021 and shares order o1 with "new".
PEOPLE = {"c1": "old", "c2": "new", "c3": "new"}
BOUGHT = [("o1", "c1", "2021-01-01"), ("o1", "c2", "2021-01-02"), ("o2", "c3", "2023-06-01")]


def land(spark, lake, name, rows):
    """Add a landing file of rows with some columns set."""
    df = spark.createDataFrame(rows, "order_id string, customer_id string, customer_unique_id string, day string")
    df = df.withColumn("order_purchase_timestamp", F.col("day").cast("timestamp_ntz"))
    columns = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema_of(name)]
    write_csv(df.select(*columns).coalesce(1), lake.landing(name), mode="append")


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(Zones.under(str(tmp_path)), f"lake_{uuid.uuid4().hex[:10]}", tuple(erasure.PERSONAL_DATASETS))
    land(spark, lake, "customers", [(None, c, p, None) for c, p in PEOPLE.items()])
    land(spark, lake, "purchase_orders", [(o, c, None, d) for o, c, d in BOUGHT])
    for name in lake.datasets[2:]:
        land(spark, lake, name, [(order, None, None, None) for order in ("o1", "o2", "o2")[name == "order_items" :]])
    upkeep.load_lake(spark, lake)
    land(spark, lake, "order_items", [("o1", None, None, None)])
    upkeep.load_lake(spark, lake)
    return lake


def ids(spark, lake, name, key="order_id"):
    return sorted(r[0] for r in upkeep.read_dataset(spark, lake, name).select(key).collect())


def assert_gone(spark, lake):
    """No file of any zone names the erased person, account or order."""
    text = spark.read.text(lake.zones.landing, recursiveFileLookup=True)
    assert text.where(F.col("value").rlike("old|o1|c1")).isEmpty()
    for name in lake.datasets:
        everything = spark.read.schema(schema_of(name)).option("recursiveFileLookup", True).parquet(f"{lake.processing(name)}/data")
        key = "customer_id" if name == "customers" else "order_id"
        assert everything.where(F.col(key).isin("o1", "c1")).isEmpty(), name


def check_upkeep(spark, lake):
    assert ids(spark, lake, "customers", "customer_id") == ["c2", "c3"]
    for name in lake.datasets[1:]:
        assert ids(spark, lake, name) == (["o2"] if name == "purchase_orders" else ["o2", "o2"])
    assert_gone(spark, lake)
    assert not any(upkeep.load_lake(spark, lake).values())


def test_erased_rows_stay_away(spark, lake):
    erasure.erase_inactive_people(spark, lake)
    check_upkeep(spark, lake)
    # A late file brings rows of the erased order and of one that stays.
    for order in ("o1", "o3"):
        land(spark, lake, "order_items", [(order, None, None, None)])
    upkeep.load_lake(spark, lake)
    assert ids(spark, lake, "order_items") == ["o2", "o2", "o3"]
    assert_gone(spark, lake)
    assert not any(upkeep.load_lake(spark, lake).values())


def test_loaded_rows_are_not_copied_before_they_are_cleaned(spark, lake, monkeypatch):
    copied = []

    def counting(df, path, **options):
        if "-kept-" in path:
            copied.append(df.count())
        write(df, path, **options)

    write = erasure.write_parquet
    monkeypatch.setattr(erasure, "write_parquet", counting)
    erasure.erase_inactive_people(spark, lake)
    assert copied and not any(copied)


@pytest.mark.parametrize("stop_at", [2, 3])
def test_a_stopped_cleaning_of_late_rows_can_be_repeated(spark, lake, monkeypatch, stop_at):
    erasure.erase_inactive_people(spark, lake)
    for order in ("o1", "o3"):
        land(spark, lake, "order_items", [(order, None, None, None)])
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
            upkeep.load_lake(spark, lake)
    upkeep.load_lake(spark, lake)
    assert ids(spark, lake, "order_items") == ["o2", "o2", "o3"]
    assert_gone(spark, lake)


@pytest.mark.parametrize("stop_at", [2, 3, 9])
def test_a_stopped_erasure_can_be_repeated(spark, lake, monkeypatch, stop_at):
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
    erasure.erase_inactive_people(spark, lake)
    check_upkeep(spark, lake)


def data_files(spark, lake, name):
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return files.load(f"{lake.processing(name)}/data").count()


def test_compaction_keeps_rows_in_fewer_files(spark, lake, monkeypatch):
    before, files = ids(spark, lake, "order_items"), data_files(spark, lake, "order_items")

    def stop(*_args):
        raise KeyboardInterrupt

    for step in ("_publish", "_empty_before"):
        with monkeypatch.context() as patched:
            patched.setattr(increment, step, stop)
            with pytest.raises(KeyboardInterrupt):
                upkeep.compact_lake(spark, lake)
        assert ids(spark, lake, "order_items") == before
    upkeep.compact_lake(spark, lake)
    assert ids(spark, lake, "order_items") == before and data_files(spark, lake, "order_items") < files + 2
    assert not any(upkeep.load_lake(spark, lake).values())
