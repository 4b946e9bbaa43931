"""File jobs: CSV round trips, dropped tables, partitioned writes, the lake load."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakezones import catalog
from lakezones.config import Zones
from lakezones.operators import marketplace as M
from lakezones.plans import files
from lakezones.plans import lake as L
from lakezones.session import fresh_dir, read_table
from lakezones.sources.inventory import zone_inventory
from lakezones.sources.sinks import OverlappingPathError, write_csv, write_parquet
from tests.oracle import assert_same_bag


def test_reviews_roundtrip_keeps_every_value(spark, odd):
    back = files.reviews_csv_roundtrip(spark, odd)
    source = read_table(spark, odd, "order_reviews")
    assert back.schema == source.schema
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_roundtrip_edge_values(spark):
    # Made-up values: blanks, quotes, commas, accents, backslashes, line breaks.
    values = ["", None, " a ", 'x"y,z', "são", "a\\b", "a\nb", "a\r\nb", "\\N", '"', ",", " "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    path = f"{fresh_dir(spark, 'edge')}/edge.csv"
    back = files.csv_roundtrip(spark, df, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_timestamps_keep_microseconds(spark):
    df = spark.sql("SELECT 1 AS i, TIMESTAMP_NTZ'2021-03-04 05:06:07.123456' AS t")
    back = files.csv_roundtrip(spark, df, f"{fresh_dir(spark, 'ts')}/ts.csv")
    assert back.collect() == df.collect()


def test_csv_sink_rejects_arrays(spark):
    df = spark.sql("SELECT array(1, 2) AS a")
    with pytest.raises(Exception):
        write_csv(df, f"{fresh_dir(spark, 'arr')}/a.csv", sources=())


def test_drop_table_keeps_files(spark, sf001):
    assert_same_bag(files.drop_table_keep_files(spark, sf001), sf001, files.DROP_TABLE_KEEP_FILES_SQL)


def test_orders_partitioned_by_month(spark, sf001):
    assert_same_bag(files.orders_partitioned_by_month(spark, sf001), sf001, files.ORDERS_PARTITIONED_BY_MONTH_SQL)


def test_rewriting_one_month_keeps_the_others(spark, sf001):
    path = f"{fresh_dir(spark, 'months')}/orders.parquet"
    current = M.current_orders(read_table(spark, sf001, "purchase_orders"))
    files.write_orders_by_month(current, path)
    before = {r.purchase_month: r.n_orders for r in files.partition_sizes(spark, path).collect()}
    month = sorted(before)[0]
    one = current.where(F.date_format("order_purchase_timestamp", "yyyy-MM") == month).limit(1)
    files.write_orders_by_month(one, path)
    after = {r.purchase_month: r.n_orders for r in files.partition_sizes(spark, path).collect()}
    assert after[month] == 1
    assert {k: v for k, v in after.items() if k != month} == {k: v for k, v in before.items() if k != month}


def _lake(spark, datasets):
    return L.Lake(Zones.under(fresh_dir(spark, "lake")), f"t_{uuid.uuid4().hex[:8]}", tuple(datasets))


def _stage(spark, root, lake):
    for name in lake.datasets:
        write_csv(read_table(spark, root, name).coalesce(1), lake.landing(name), sources=())


def test_full_reload_twice_gives_same_rows(spark, odd):
    lake = _lake(spark, ["customers", "order_reviews", "category_translation"])
    _stage(spark, odd, lake)
    first = sorted(L.lake_full_reload(spark, lake).collect())
    second = sorted(L.lake_full_reload(spark, lake).collect())
    assert first == second
    counts = {(r.zone, r.table_name): r.n_rows for r in first}
    customers = read_table(spark, odd, "customers")
    assert counts[("landing", "customers")] == customers.count()
    assert counts[("processing", "order_reviews_pqt")] == read_table(spark, odd, "order_reviews").count()
    rj = customers.where(F.col("customer_state") == "RJ").count()
    assert counts[("processing", "customers_rj_pqt")] == rj == counts[("curated", "customers_rj_csv")]


def test_processing_keeps_values_byte_for_byte(spark, odd):
    lake = _lake(spark, ["customers", "order_reviews"])
    _stage(spark, odd, lake)
    L.convert_landing(spark, lake).collect()
    for name in lake.datasets:
        got = spark.read.parquet(lake.processing(name))
        src = read_table(spark, odd, name)
        assert got.schema == src.schema
        assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_resume_skips_finished_and_redoes_unfinished(spark, sf001):
    lake = _lake(spark, ["customers", "sellers"])
    _stage(spark, sf001, lake)
    L.convert_dataset(spark, lake, "customers")
    partial = read_table(spark, sf001, "sellers").limit(3)
    partial.write.mode("overwrite").parquet(lake.processing("sellers"))
    report = {(r.zone, r.table_name): r.n_rows for r in L.lake_resume(spark, lake).collect()}
    assert report[("processing", "sellers_pqt")] == read_table(spark, sf001, "sellers").count()
    assert report[("processing", "customers_pqt")] == read_table(spark, sf001, "customers").count()


def test_resume_redoes_output_left_half_written_by_a_second_run(spark, sf001):
    lake = _lake(spark, ["customers"])
    _stage(spark, sf001, lake)
    whole = sorted(L.lake_full_reload(spark, lake).collect())
    customers = spark.read.parquet(f"{sf001}/customers.parquet").where("customer_state = 'RJ'").limit(2)
    steps = {
        "convert-customers": lambda: customers.write.mode("overwrite").parquet(lake.processing("customers")),
        "subset": lambda: customers.write.mode("overwrite").parquet(lake.subset_path),
        "publish": lambda: customers.write.mode("overwrite").csv(lake.curated_path, header=True),
    }
    for step, leave_partial_output in steps.items():

        def stop(df, path, **options):
            leave_partial_output()
            raise RuntimeError("stopped")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(L, "write_csv" if step == "publish" else "write_parquet", stop)
            patch.setattr(L, "_step_done", lambda spark, lake, name, *rest, step=step, **more: name != step)
            with pytest.raises(RuntimeError):
                L.lake_full_reload(spark, lake)
        assert sorted(L.lake_resume(spark, lake).collect()) == whole, step


def test_corrected_file_leaves_no_old_quarantined_line(spark):
    root = fresh_dir(spark, "quarantine")
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
    for line, ok in (("a,1,b", False), ("a,1,b,SP", True)):  # made-up lines, the first one short of a field
        spark.createDataFrame([(f"{header}\n{line}",)], "v string").coalesce(1).write.mode("overwrite").text(f"{root}/in")
        loaded = files.load_with_quarantine(spark, f"{root}/in", "sellers", f"{root}/out").collect()
        assert [r.ok for r in loaded] == [ok]


def test_a_large_month_gets_several_files(spark):
    rows = spark.range(200000).selectExpr("uuid() order_id", "timestamp_ntz'2022-01-05 00:00:00' order_purchase_timestamp")
    path = f"{fresh_dir(spark, 'months')}/orders"
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        files.write_orders_by_month(rows.repartition(8), path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(spark.read.parquet(path).inputFiles()) > 1


def test_publish_refuses_overlapping_target(spark, sf001):
    df = read_table(spark, sf001, "customers")
    target = os.path.join(sf001, "customers.parquet", "nested")
    with pytest.raises(OverlappingPathError):
        write_parquet(df, target, sources=[os.path.join(sf001, "customers.parquet")])
    with pytest.raises(ValueError):
        write_parquet(df, target)


def test_inventory_counts_part_files(spark, sf001):
    root = fresh_dir(spark, "zone")
    write_csv(read_table(spark, sf001, "customers").repartition(3), f"{root}/customers", sources=())
    write_csv(read_table(spark, sf001, "sellers").coalesce(1), f"{root}/sellers", sources=())
    rows = {r.dataset: (r.n_files, r.total_bytes) for r in zone_inventory(spark, root).collect()}
    assert rows["customers"][0] == 3 and rows["sellers"][0] == 1
    local = root.removeprefix("file:")
    size = sum(
        os.path.getsize(os.path.join(local, "sellers", f))
        for f in os.listdir(os.path.join(local, "sellers"))
        if not f.startswith((".", "_"))
    )
    assert rows["sellers"][1] == size


def test_register_keeps_or_repoints(spark, sf001):
    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, db)
    a = f"{fresh_dir(spark, 'a')}/x.parquet"
    b = f"{fresh_dir(spark, 'b')}/x.parquet"
    write_parquet(read_table(spark, sf001, "sellers"), a, sources=())
    write_parquet(read_table(spark, sf001, "sellers").limit(2), b, sources=())
    catalog.register_parquet_table(spark, db, "x", a)
    catalog.register_parquet_table(spark, db, "x", b, repoint=False)
    assert spark.table(f"{db}.x").count() == read_table(spark, sf001, "sellers").count()
    catalog.register_parquet_table(spark, db, "x", b)
    assert spark.table(f"{db}.x").count() == 2


def test_refresh_shows_rewritten_files(spark, sf001):
    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, db)
    path = f"{fresh_dir(spark, 'refresh')}/c.parquet"
    customers = read_table(spark, sf001, "customers")
    write_parquet(customers, path, sources=())
    catalog.register_parquet_table(spark, db, "c", path)
    assert spark.table(f"{db}.c").count() == customers.count()
    write_parquet(customers.where(F.col("customer_state") == "RJ"), path, sources=())
    catalog.refresh_table(spark, db, "c")
    assert spark.table(f"{db}.c").count() == customers.where(F.col("customer_state") == "RJ").count()


def test_resume_redoes_a_step_whose_output_is_missing(spark, sf001):
    lake = _lake(spark, ["sellers"])
    _stage(spark, sf001, lake)
    fingerprint = L.landing_fingerprints(spark, lake)["sellers"]
    L.write_manifest(spark, lake, "convert-sellers", fingerprint)
    report = {(r.zone, r.table_name): r.n_rows for r in L.lake_resume(spark, lake).collect()}
    assert report[("processing", "sellers_pqt")] == read_table(spark, sf001, "sellers").count()


def test_malformed_landing_line_fails_the_load(spark):
    # Made-up landing file whose second data line lost a field.
    lake = _lake(spark, ["category_translation"])
    folder = lake.landing("category_translation").removeprefix("file:")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("product_category_name,product_category_name_english\nbeleza_saude,health_beauty\nesporte_lazer\n")
    with pytest.raises(Exception):
        L.convert_landing(spark, lake).collect()


def test_random_text_survives_csv(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Any text but the NUL character, which the reader reserves for NULL.
    texts = st.text(alphabet=st.characters(blacklist_characters="\x00", blacklist_categories=("Cs",)), max_size=40)

    @settings(max_examples=4, deadline=None)
    @given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=150))
    def roundtrip(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
        back = files.csv_roundtrip(spark, df, f"{fresh_dir(spark, 'prop')}/p.csv", writes=1)
        assert sorted(back.collect()) == sorted(df.collect())

    roundtrip()


@pytest.mark.parametrize(
    "job,sql",
    [
        (files.parquet_scan, files.PARQUET_SCAN_SQL),
        (files.table_scan, files.TABLE_SCAN_SQL),
        (files.select_all, files.SELECT_ALL_SQL),
        (files.filter_conjunction, files.FILTER_CONJUNCTION_SQL),
        (files.count_rows, files.COUNT_ROWS_SQL),
        (files.parquet_overwrite, files.PARQUET_OVERWRITE_SQL),
        (files.refresh_table, files.REFRESH_TABLE_SQL),
        (files.create_database, files.CREATE_DATABASE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_single_operators_match_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_bag(job(spark, root), root, sql)


def test_static_partitioned_overwrite_drops_missing_partitions(spark, sf001):
    path = f"{fresh_dir(spark, 'parts')}/c.csv"
    customers = read_table(spark, sf001, "customers").where(F.col("customer_state").isin("SP", "RJ"))
    write_csv(customers, path, partition_by=["customer_state"], dynamic=False, sources=())
    write_csv(customers.where(F.col("customer_state") == "SP"), path, partition_by=["customer_state"], dynamic=False, sources=())
    states = {r[0] for r in spark.read.options(header=True).csv(path).select("customer_state").distinct().collect()}
    assert states == {"SP"}
    write_csv(customers.where(F.col("customer_state") == "RJ"), path, partition_by=["customer_state"], sources=())
    states = {r[0] for r in spark.read.options(header=True).csv(path).select("customer_state").distinct().collect()}
    assert states == {"SP", "RJ"}
