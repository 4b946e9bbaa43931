"""Session helpers: shared folder and shipping the package to workers."""

from __future__ import annotations

import zipfile

from lakezones import session


def test_fresh_dirs_are_new_and_under_the_shared_root(spark):
    a, b = session.fresh_dir(spark, "x"), session.fresh_dir(spark, "x")
    assert a != b and a.startswith(session.shared_root(spark))


def test_package_is_shipped_once(spark):
    session.ship_package(spark)
    session.ship_package(spark)
    shipped = [f for f in spark.sparkContext.listFiles if f.endswith("lakezones.zip")]
    assert len(shipped) == 1
    with zipfile.ZipFile(shipped[0].removeprefix("file:")) as zf:
        names = zf.namelist()
    assert "lakezones/__init__.py" in names and "lakezones/functions/text.py" in names
