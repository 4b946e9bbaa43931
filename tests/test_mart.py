"""The sales mart and column profiles against their reference SQL, reruns and empty tables."""

from __future__ import annotations

import pytest

from lakezones.plans import mart, profile
from lakezones.session import fresh_dir, unique_name
from tests.oracle import assert_same_bag

CASES = [(mart.sales_mart, mart.SALES_MART_SQL), (profile.lake_column_profile, profile.COLUMN_PROFILE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_bag(job(spark, root), root, sql)


def test_a_rerun_replaces_the_mart(spark, sf0001, odd):
    folder, database = fresh_dir(spark, "mart"), unique_name("mart")
    mart.build_sales_mart(spark, sf0001, folder, database)
    names = mart.build_sales_mart(spark, odd, folder, database)
    assert len(names) == 5
    assert_same_bag(mart.sales_lines(spark, names), odd, mart.SALES_MART_SQL)


def test_profile_of_empty_null_and_signed_zero_columns(spark):
    empty = spark.createDataFrame([], "a string, b int")
    mixed = spark.createDataFrame([(None, 0.0), (None, -0.0), (None, 1.5)], "`c.d` string, e double")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in profile.column_profile({"x": empty, "y": mixed}).collect()}
    assert rows == {
        ("x", "a"): (0, 0, 0, 0),
        ("x", "b"): (0, 0, 0, 0),
        ("y", "c.d"): (3, 3, 0, 0),
        ("y", "e"): (3, 0, 2, 2),
    }
