"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "customers",
    "purchase_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "sellers",
    "products",
    "geolocation",
    "category_translation",
    "review_followups",
)


def duck_rows(source_root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_bag(spark_df, source_root: str, sql: str) -> None:
    cols, expected = duck_rows(source_root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    key = lambda row: tuple((x is None, str(_norm(x))) for x in row)
    got_sorted = sorted(got, key=key)
    exp_sorted = sorted((tuple(r) for r in expected), key=key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_close(_to_py(x), _to_py(y)) for x, y in zip(g, e)), (g, e)


def _to_py(v):
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v
