"""Order lines in a layout by two keys: nothing is lost, and either filter reads few files."""

import pytest

from lakezones.operators.layout import grid_layout
from lakezones.plans import layout
from lakezones.session import fresh_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_both_filters_read_few_files(spark, sf001, folder):
    root = sf001.replace("sf0.01", folder)
    rows = layout.order_items_two_key_layout(spark, root).toPandas()
    source = spark.read.parquet(f"{root}/order_items.parquet")
    for kind, found in rows.groupby("kind"):
        assert found["n_rows"].sum() == source.count() and 40 <= found["n_files"].iloc[0] <= 70
        assert (found["n_files_read"] / found["n_files"]).mean() <= 1 / 3, kind
    stored = spark.table(f"lake.{layout.TABLE}")
    assert stored.exceptAll(source).isEmpty() and source.exceptAll(stored).isEmpty()
    assert len(rows[rows.kind == "seller"]) == source.select("seller_id").distinct().count()


def test_nulls_and_few_values(spark):
    df = spark.createDataFrame([(None, "a"), (1, None), (1, "a"), (1, "b")] * 5, "x int, y string")
    path = f"{fresh_dir(spark, 'layout')}/t"
    grid_layout(df, "x", "y", 16).write.parquet(path)
    assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, df.collect()))
    assert grid_layout(df.limit(0), "x", "y").count() == 0
