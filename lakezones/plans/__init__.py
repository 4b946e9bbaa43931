"""Jobs bound to a folder of source tables: ``job(spark, source_root)``.

``source_root`` holds one Parquet dataset per table, ``<name>.parquet``.
Jobs that write lake zones take a ``zone_root``; without one they write under
a fresh folder below the session's shared checkpoint folder.
"""
