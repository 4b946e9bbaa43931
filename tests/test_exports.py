"""Differences between exports against a comparison of dictionaries."""

import random

from lakezones.operators.merge import read_merged
from lakezones.plans.exports import apply_changes, export_changes, store_export

SCHEMA = "id int, name string, price double"


def export(rng):
    return {i: (i, rng.choice(["a", "b", None]), rng.choice([1.0, None])) for i in [None, *range(60)] if rng.random() < 0.7}


def test_changes_turn_one_export_into_the_other(spark, tmp_path):
    rng = random.Random(3)
    old, new = export(rng), export(rng)
    earlier, later = (spark.createDataFrame(list(rows.values()), SCHEMA) for rows in (old, new))
    expected = {}
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            expected[key] = ("deleted" if key in old else "inserted", None)
        elif old[key] != new[key]:
            expected[key] = ("updated", [n for n, a, b in zip(("id", "name", "price"), old[key], new[key]) if a != b])
    changes = export_changes(earlier, later, ["id"])
    assert {r.id: (r.change, r.changed_columns) for r in changes.collect()} == expected
    swapped = {"inserted": "deleted", "deleted": "inserted", "updated": "updated"}
    back = {r.id: r.change for r in export_changes(later, earlier, ["id"]).collect()}
    assert back == {key: swapped[change] for key, (change, _) in expected.items()}

    table = str(tmp_path / "copy")
    store_export(spark, table, earlier, ["id"])
    for _ in range(2):
        apply_changes(spark, table, changes, ["id"])
        assert sorted(map(str, read_merged(spark, table).collect())) == sorted(map(str, later.collect()))


def test_empty_exports(spark, tmp_path):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a", 2.0)], SCHEMA)
    assert export_changes(none, none, ["id"]).count() == 0
    assert [r.change for r in export_changes(none, one, ["id"]).collect()] == ["inserted"]
    assert [r.change for r in export_changes(one, none, ["id"]).collect()] == ["deleted"]
