"""Payment reports: type mix, installments and reconciliation with items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.money import exact, exact_sum
from lakezones.operators import marketplace as M
from lakezones.session import read_table

_PAYMENTS = "pay AS (SELECT DISTINCT * FROM order_payments)"

PAYMENT_TYPE_MIX_SQL = f"""
WITH {_PAYMENTS}
SELECT payment_type, COUNT(*) AS n_payments, COUNT(DISTINCT order_id) AS n_orders,
       SUM(payment_value) AS total_value,
       SUM(payment_value) / (SELECT SUM(payment_value) FROM pay) AS value_share
FROM pay GROUP BY payment_type
"""


def type_mix(order_payments: DataFrame) -> DataFrame:
    pay = M.payments(order_payments, "payment_type", "payment_value")
    total = pay.agg(F.sum("payment_value")).scalar()
    return (
        pay.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.countDistinct("order_id").alias("n_orders"),
            F.sum("payment_value").alias("total_value"),
        )
        .withColumn("value_share", F.col("total_value") / total)
    )


def payment_type_mix(spark: SparkSession, source_root: str) -> DataFrame:
    return type_mix(read_table(spark, source_root, "order_payments"))


INSTALLMENTS_BY_PAYMENT_TYPE_SQL = f"""
WITH {_PAYMENTS}
SELECT payment_type, payment_installments, COUNT(*) AS n_payments, AVG(payment_value) AS avg_value
FROM pay GROUP BY 1, 2
"""


def installments(order_payments: DataFrame) -> DataFrame:
    pay = M.payments(order_payments, "payment_type", "payment_installments", "payment_value")
    return pay.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("n_payments"), F.avg("payment_value").alias("avg_value")
    )


def installments_by_payment_type(spark: SparkSession, source_root: str) -> DataFrame:
    return installments(read_table(spark, source_root, "order_payments"))


PAYMENT_RECONCILIATION_SQL = """
WITH it AS (SELECT order_id, SUM(COALESCE(price, 0) + freight_value) AS items_total
            FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
pay AS (SELECT order_id, SUM(payment_value) AS paid_total
        FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
j AS (SELECT COALESCE(it.order_id, pay.order_id) AS order_id,
             COALESCE(items_total, 0.0) AS items_total, COALESCE(paid_total, 0.0) AS paid_total
      FROM it FULL OUTER JOIN pay ON it.order_id = pay.order_id)
SELECT order_id, items_total, paid_total, paid_total - items_total AS diff
FROM j WHERE abs(paid_total - items_total) > 0.05
"""


def reconciliation(order_items: DataFrame, order_payments: DataFrame, tolerance: float = 0.05) -> DataFrame:
    items_total = (
        M.items(order_items, "price", "freight_value")
        .groupBy("order_id")
        .agg(F.sum(F.coalesce(exact("price"), F.lit(0)) + exact("freight_value")).alias("items_total"))
    )
    paid_total = M.payments(order_payments, "payment_value").groupBy("order_id").agg(
        exact_sum("payment_value").alias("paid_total")
    )
    both = items_total.join(paid_total, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("items_total", F.lit(0)).alias("items_total"),
        F.coalesce("paid_total", F.lit(0)).alias("paid_total"),
    )
    diff = F.col("paid_total") - F.col("items_total")
    found = both.withColumn("diff", diff).where(F.abs(diff) > F.lit(str(tolerance)).cast("decimal(38,6)"))
    return found.select("order_id", *[F.col(c).cast("double").alias(c) for c in ("items_total", "paid_total", "diff")])


def payment_reconciliation(spark: SparkSession, source_root: str) -> DataFrame:
    return reconciliation(read_table(spark, source_root, "order_items"), read_table(spark, source_root, "order_payments"))
