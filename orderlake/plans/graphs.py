"""Clusters found through shared orders and shared identities.

* Co-purchase components: products are linked when they share an order, directly or
  through other products. Each order links its products to the order's least product.
* Shopper identity clusters: accounts are linked when they share an email (case and
  surrounding spaces ignored) or an address (street trimmed and lower-cased, with the
  postal code). Each key links its accounts to the key's least account.

Both are connected components (``operators.graph``) over star edges, so no group ever
emits all pairs of its members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import email_key, strip_space
from orderlake.operators.graph import component_sizes, connected_components, star_edges
from orderlake.plans.history import current_order_items
from orderlake.plans.sales import not_cancelled
from orderlake.sources.tables import read_table


def copurchase_components(spark: SparkSession, order_items: DataFrame) -> DataFrame:
    items = (not_cancelled(current_order_items(order_items, ["status", "order_id", "product_id"]))
             .where(F.col("product_id").isNotNull()).select("order_id", "product_id"))
    labels = connected_components(spark, star_edges(items, "order_id", "product_id"))
    return component_sizes(labels).select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"),
        F.col("component_size").cast("long"))


def shopper_identity_clusters(spark: SparkSession, shoppers: DataFrame) -> DataFrame:
    people = shoppers.select("id", "email", "street_address", "postal_code").where(
        F.col("id").isNotNull())
    by_email = people.select(F.concat(F.lit("e:"), email_key("email")).alias("key"), "id")
    by_address = people.where(F.col("street_address").isNotNull() & F.col("postal_code").isNotNull()).select(
        F.concat(F.lit("a:"), F.lower(strip_space("street_address")), F.lit("\u0000"),
                 F.col("postal_code")).alias("key"), "id")
    keyed = by_email.unionByName(by_address).where(F.col("key").isNotNull())
    # Every account is a node, with or without keys.
    alone = people.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    edges = star_edges(keyed, "key", "id").unionByName(alone)
    labels = connected_components(spark, edges)
    return component_sizes(labels).select(
        F.col("node").alias("shopper_id"), F.col("component").alias("cluster_id"),
        F.col("component_size").cast("long").alias("cluster_size"))


def copurchase_product_components_at(spark: SparkSession, root: str) -> DataFrame:
    return copurchase_components(spark, read_table(spark, root, "order_items"))


def shopper_identity_clusters_at(spark: SparkSession, root: str) -> DataFrame:
    return shopper_identity_clusters(spark, read_table(spark, root, "shoppers"))
