"""Trading communities: connected components of the buyer-seller graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.operators import marketplace as M
from lakezones.operators.graph import connected_components, weighted_rank
from lakezones.session import read_table

# Node keys join the id and its kind with a separator that sorts before any
# id character, so the smallest key of a component carries its smallest id.
_SEP = "\u0001"


def trade_edges(order_items: DataFrame, purchase_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, seller) pairs with at least one item between them."""
    order_sellers = order_items.select("order_id", "seller_id").distinct()
    people = M.person_orders(purchase_orders, customers)
    return order_sellers.join(people, "order_id").select("customer_unique_id", "seller_id").distinct()


def buyer_seller_components(spark: SparkSession, source_root: str) -> DataFrame:
    edges = trade_edges(*[read_table(spark, source_root, n) for n in ("order_items", "purchase_orders", "customers")])
    keyed = edges.select(
        F.concat(F.col("customer_unique_id"), F.lit(_SEP + "buyer")).alias("src"),
        F.concat(F.col("seller_id"), F.lit(_SEP + "seller")).alias("dst"),
    )
    comps = connected_components(spark, keyed)
    return comps.select(
        F.substring_index("node", _SEP, -1).alias("node_type"),
        F.substring_index("node", _SEP, 1).alias("node_id"),
        F.substring_index("component", _SEP, 1).alias("component"),
    )


def trade_weights(order_items: DataFrame, purchase_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(buyer, seller, weight): how many items each person bought from each seller."""
    lines = M.items(order_items, "seller_id").join(M.person_orders(purchase_orders, customers), "order_id")
    pairs = lines.groupBy("customer_unique_id", "seller_id").agg(F.count(F.lit(1)).alias("weight"))
    return pairs.select(
        F.concat(F.col("customer_unique_id"), F.lit(_SEP + "buyer")).alias("buyer"),
        F.concat(F.col("seller_id"), F.lit(_SEP + "seller")).alias("seller"),
        "weight",
    )


def seller_influence(spark: SparkSession, source_root: str) -> DataFrame:
    """Rank sellers by influence in the network of buyers and sellers, where well-connected ones strengthen each other."""
    weights = trade_weights(*[read_table(spark, source_root, n) for n in ("order_items", "purchase_orders", "customers")])
    ranks = weighted_rank(weights, "buyer", "seller", "weight")
    return ranks.where(F.col("node").endswith(_SEP + "seller")).select(
        F.substring_index("node", _SEP, 1).alias("seller_id"), F.col("rank").alias("influence")
    )
