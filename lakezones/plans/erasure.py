"""Erase people who stopped buying from every zone of a lake.

The landing files are cleaned first; the other zones hold nothing but what the
load makes of them, so the load then rebuilds what changed.  Whom to erase is
decided once and stored, and each landing dataset is replaced from stored
rows, so a run stopped at any point can be repeated: it goes on with the same
people and loses no row.  Repeat a stopped run before new files land.

In a lake that is loaded file by file, the loaded tables take over the cleaned
landing files instead of being rebuilt.  Hashes of the erased accounts and orders
are kept, so that rows of theirs that arrive later are erased as well.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones import catalog
from lakezones.config import SCHEMAS, CsvDialect, parse_schema
from lakezones.operators import marketplace as M
from lakezones.plans import increment
from lakezones.plans.lake import FREE_TEXT_DATASETS, Lake, read_landing, read_manifest, run_lake, write_manifest
from lakezones.sources.csv import read_csv
from lakezones.sources.sinks import write_csv, write_parquet

# The column by which each dataset's rows belong to a person or to a person's order.
PERSONAL_DATASETS = {
    "customers": "customer_unique_id",
    "purchase_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "review_followups": "order_id",
}
LATE_KEYS = ("customer_id", "order_id")
STEP = "erasure"
DECIDED, ERASED, STAGED, LANDED, DONE = "decided", "erased", "staged", "landed", "done"
PACKED = CsvDialect(extra={"compression": "gzip"})
_REPORT = "dataset string, n_rows long, n_erased long, n_alike long"

INACTIVE_PEOPLE_ERASURE_SQL = """
WITH links AS (
  SELECT DISTINCT customer_unique_id, order_id FROM customers JOIN purchase_orders USING (customer_id)
  WHERE customer_unique_id IS NOT NULL
), last_purchases AS (
  SELECT order_id, MAX(order_purchase_timestamp) AS last_purchase FROM purchase_orders GROUP BY order_id
), people AS (
  SELECT customer_unique_id FROM links JOIN last_purchases USING (order_id) GROUP BY customer_unique_id
  HAVING MAX(last_purchase) < (SELECT MAX(order_purchase_timestamp) FROM purchase_orders) - INTERVAL 730 DAY
), orders AS (SELECT DISTINCT order_id FROM links SEMI JOIN people USING (customer_unique_id))
SELECT 'customers' AS dataset, COUNT(*) AS n_rows,
       COUNT(*) FILTER (customer_unique_id IN (SELECT customer_unique_id FROM people)) AS n_erased FROM customers
""" + "".join(
    f"UNION ALL SELECT '{name}', COUNT(*), COUNT(*) FILTER (order_id IN (SELECT order_id FROM orders)) FROM {name}\n"
    for name, key in PERSONAL_DATASETS.items()
    if key == "order_id"
)


def inactive_people(person_orders: DataFrame, purchase_orders: DataFrame, days: int = 730) -> DataFrame:
    """People whose last purchase lies more than ``days`` times 24 hours before the newest one of all.

    ``person_orders`` says whose each order is.  People without orders are not among them.
    """
    bought = purchase_orders.groupBy("order_id").agg(F.max("order_purchase_timestamp").alias("last_purchase"))
    newest = purchase_orders.agg(F.max("order_purchase_timestamp")).scalar()
    return (
        person_orders.where(F.col("customer_unique_id").isNotNull())
        .join(bought, "order_id")
        .groupBy("customer_unique_id")
        .agg(F.max("last_purchase").alias("last_purchase"))
        .where(F.col("last_purchase") < newest - F.make_dt_interval(F.lit(days)))
        .select("customer_unique_id")
    )


def _decide(spark: SparkSession, lake: Lake, days: int) -> None:
    """Store the people to erase, their orders, and how many rows of each dataset that takes."""
    landing = {name: read_landing(spark, lake, name) for name in PERSONAL_DATASETS}
    paths = [lake.landing(name) for name in landing]
    customers, orders = landing["customers"], landing["purchase_orders"]
    # Both sides are split by account once, for what comes before their join as well.
    bought = orders.select("order_id", "customer_id").repartition("customer_id")
    accounts = customers.select("customer_id", "customer_unique_id").repartition("customer_id")
    write_parquet(M.person_orders(bought, accounts), lake.state_path(f"{STEP}-links"), sources=paths)
    links = spark.read.parquet(lake.state_path(f"{STEP}-links"))
    write_parquet(inactive_people(links, orders, days), _erased_path(lake, "customer_unique_id"), sources=paths)
    people = _erased(spark, lake, "customer_unique_id")
    theirs = links.join(people, "customer_unique_id", "left_semi")
    write_parquet(theirs.select("order_id").distinct(), _erased_path(lake, "order_id"), sources=paths)
    accounts = customers.join(people, "customer_unique_id", "left_semi").select("customer_id").distinct()
    write_parquet(accounts, _erased_path(lake, "customer_id"), sources=paths)

    counts = [
        _count_erased(landing[name], _erased(spark, lake, key), key).withColumn("dataset", F.lit(name))
        for name, key in PERSONAL_DATASETS.items()
    ]
    report = reduce(DataFrame.unionByName, counts)
    write_parquet(report.coalesce(1), lake.state_path(f"{STEP}-report"), sources=paths)
    _empty(spark, lake.state_path(f"{STEP}-links"))


def _erased_path(lake: Lake, key: str) -> str:
    return lake.state_path(f"{STEP}-{key}")


def _erased(spark: SparkSession, lake: Lake, key: str) -> DataFrame:
    return spark.read.parquet(_erased_path(lake, key))


def _empty(spark: SparkSession, path: str) -> None:
    """Leave a stored table without rows, so that nothing personal stays in it."""
    nothing = spark.createDataFrame([], spark.read.parquet(path).schema)
    write_parquet(nothing, path, sources=())


def loaded_by_file(spark: SparkSession, lake: Lake, name: str) -> bool:
    """Whether a dataset's processing table is loaded file by file."""
    return increment.current_ledger(spark, lake.processing(name))[0] > 0


def _number(key: str) -> Column:
    """A number for each key, which others may share."""
    return F.xxhash64(key)


def _count_erased(rows: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """One row: how many rows there are, how many have an erased ``key``, and how many the number of one.

    Only keys with the number of an erased one are shuffled, each once per task.
    """
    numbers = F.broadcast(erased.select(_number(key).alias("_erased")).distinct())
    numbered = rows.select(key, _number(key).alias("_number")).join(numbers, F.col("_number") == F.col("_erased"), "left")
    alike = F.col("_erased").isNotNull()
    groups = numbered.groupBy(alike.alias("alike"), F.when(alike, F.col(key)).alias(key)).agg(F.count(F.lit(1)).alias("n"))
    marked = groups.join(erased.withColumn("hit", F.lit(True)), key, "left")
    sums = {"n_rows": F.col("n"), "n_erased": F.when(F.col("hit"), F.col("n")), "n_alike": F.when(F.col("alike"), F.col("n"))}
    return marked.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in sums.items()])


def _without(rows: DataFrame, erased: DataFrame, key: str, numbers_tell: bool = False) -> DataFrame:
    """The rows whose ``key`` isn't erased.

    Every task gets a number for each erased key.  Most rows stay because theirs
    is another, so only the others are shuffled to compare the keys themselves.
    That reads the rows again; with ``numbers_tell`` none of the others is known to stay.
    """
    numbers = F.broadcast(erased.select(_number(key).alias("_number")))
    numbered = rows.withColumn("_number", _number(key))
    staying = numbered.join(numbers, "_number", "left_anti")
    if not numbers_tell:
        alike = numbered.join(numbers, "_number", "left_semi").join(erased, key, "left_anti")
        staying = staying.unionByName(alike)
    return staying.select(*rows.columns)


def _clean_landing(
    spark: SparkSession,
    lake: Lake,
    name: str,
    staying: Callable[[DataFrame], DataFrame],
    loaded_stay: bool = False,
    landed: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Replace a landing dataset by its ``staying`` rows.

    They come from the loaded table, which holds them as well, and for files that
    it doesn't have yet from a stored copy.  With ``loaded_stay`` the loaded rows
    are known to stay.  ``landed`` does the same as ``staying`` for rows of the
    landing files, but may not for rows whose file has left the folder.
    """
    landed = landed or staying
    step, landing, table = f"{STEP}-{name}", lake.landing(name), lake.processing(name)
    kept, files = lake.state_path(f"{STEP}-kept-{name}"), lake.state_path(f"{STEP}-departed-{name}")
    state, by_file = read_manifest(spark, lake, step), loaded_by_file(spark, lake, name)
    if state not in (STAGED, LANDED):
        new = _new_files(spark, lake, name) if by_file else []
        arrived = _arrived(spark, name, new) if by_file else read_landing(spark, lake, name)
        write_parquet(landed(arrived), kept, sources=[landing])
        departed = increment.departed_files(spark, landing, table).withColumn("departed", F.lit(True))
        arrivals = spark.createDataFrame([(f[increment.FILE], False) for f in new], departed.schema)
        write_parquet(departed.unionByName(arrivals).coalesce(1), files, sources=[landing])
        write_manifest(spark, lake, step, STAGED)
    others = spark.read.parquet(files)
    if state != LANDED:
        rows = spark.read.parquet(kept)
        if by_file and (loaded := increment.loaded_rows(spark, table, others)) is not None:
            rows = rows.unionByName(loaded if loaded_stay else landed(loaded))
        write_csv(rows, landing, dialect=PACKED, sources=[kept, table])
        write_manifest(spark, lake, step, LANDED)
    if by_file:
        schema, free_text = parse_schema(SCHEMAS[name]), name in FREE_TEXT_DATASETS
        increment.reload_rewritten(spark, landing, table, schema, others.where("departed"), staying, free_text)
    write_manifest(spark, lake, step, DONE)
    _empty(spark, kept)


def _new_files(spark: SparkSession, lake: Lake, name: str) -> list:
    """The landing files that a table loaded file by file doesn't have as they are."""
    return increment.new_files(spark, lake.landing(name), increment.current_ledger(spark, lake.processing(name))[1])


def _arrived(spark: SparkSession, name: str, new: list) -> DataFrame:
    """The rows of new landing files of a dataset."""
    schema = parse_schema(SCHEMAS[name])
    if not new:
        return spark.createDataFrame([], schema)
    return read_csv(spark, [f["path"] for f in new], schema, multi_line=name in FREE_TEXT_DATASETS, mode="FAILFAST")


def _remember(spark: SparkSession, lake: Lake) -> None:
    """Keep hashes of the erased orders, and of the accounts that made them, for rows that arrive later."""
    for key in LATE_KEYS:
        hashes = _erased(spark, lake, key).select(F.sha2(key, 256).alias("hash"))
        hashes.write.mode("append").parquet(lake.state_path(f"{STEP}-late-{key}"))


def erase_late_arrivals(spark: SparkSession, lake: Lake, name: str) -> None:
    """Clean a landing dataset whose new files hold rows of erased accounts or orders.

    That loads its new files as well.  A stopped run is gone on with.
    """
    key = "customer_id" if name == "customers" else PERSONAL_DATASETS.get(name)
    if key is None or read_manifest(spark, lake, STEP) != DONE:
        return
    hashes = spark.read.parquet(lake.state_path(f"{STEP}-late-{key}")).distinct()

    def joined(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(hashes, F.sha2(F.col(key), 256) == F.col("hash"), how)

    if read_manifest(spark, lake, f"{STEP}-{name}") not in (STAGED, LANDED):
        new = _new_files(spark, lake, name)
        if not new or joined(_arrived(spark, name, new), "left_semi").isEmpty():
            return
    # What was loaded before has been cleaned already.
    _clean_landing(spark, lake, name, lambda rows: joined(rows, "left_anti"), loaded_stay=True)


def erase_inactive_people(spark: SparkSession, lake: Lake, days: int = 730) -> DataFrame:
    """Erase inactive people's rows, and all rows of their orders, from every zone.

    Returns one row per dataset: its rows before and those erased.  A second run
    erases nothing.
    """
    state = read_manifest(spark, lake, STEP)
    if state not in (DECIDED, ERASED):
        _decide(spark, lake, days)
        write_manifest(spark, lake, STEP, DECIDED)
    report = spark.read.schema(_REPORT).parquet(lake.state_path(f"{STEP}-report"))
    if state != ERASED:
        # One row per dataset.  Where every row with an erased number is erased, the numbers tell.
        hit = {r["dataset"]: r["n_alike"] == r["n_erased"] for r in report.where("n_erased > 0").collect()}
        for name, numbers_tell in hit.items():
            key = PERSONAL_DATASETS[name]
            without = partial(_without, erased=_erased(spark, lake, key), key=key)
            _clean_landing(spark, lake, name, without, landed=partial(without, numbers_tell=numbers_tell))
        rebuilt = [name for name in hit if not loaded_by_file(spark, lake, name)]
        if rebuilt:
            run_lake(spark, lake, resume=True)
        for name in rebuilt:
            catalog.refresh_table(spark, lake.database, name)
        write_manifest(spark, lake, STEP, ERASED)
    _remember(spark, lake)
    for key in sorted({*PERSONAL_DATASETS.values(), *LATE_KEYS}):
        _empty(spark, _erased_path(lake, key))
    write_manifest(spark, lake, STEP, DONE)
    return report.drop("n_alike")
