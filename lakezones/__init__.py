"""lakezones: a three-zone marketplace data lake and its analytics, on Spark.

Raw CSV exports land in a *landing* zone, are converted to Parquet in a
*processing* zone, filtered extracts are published as CSV in a *curated* zone,
and every stage is exposed as a Spark SQL table.  On top of the lake sit the
reporting, data-quality, streaming, approximate and model-training jobs of an
online marketplace (customers, orders, items, payments, reviews, sellers,
products, geolocation).

Every job is a plain function over DataFrames; the ``plans`` modules bind
them to a folder of source tables as ``job(spark, source_root)``.
"""

__version__ = "0.1.0"
