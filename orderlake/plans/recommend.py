"""Product recommendations from the purchases of similar shoppers.

Shoppers are similar when they buy mostly in the same category and department (their
*taste*: the category and department they bought most products in). Within each
taste group, products are ranked by how many of the group's shoppers bought them.
Every shopper gets the ten best-ranked products of their group that they have not
bought yet; when the group offers fewer, the ranking over all shoppers fills up.

A shopper who bought b products needs at most the group's first 10 + b ranks. Each
ranking is therefore kept as lists of its first 2, 4, 8, ... products, and each shopper
meets the shortest list that is long enough. A shopper stays one row until the ten
products are chosen, so the work grows with the purchase history, never with shoppers
times products, and no pairs of shoppers or products are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import left_join
from orderlake.operators.topk import top_k_per_group
from orderlake.plans.history import current_order_items
from orderlake.plans.sales import catalog_attributes, not_cancelled
from orderlake.sources.tables import read_table

ALL = "*"
# Lists of this many products a group are small enough for every executor to hold.
MAX_BROADCAST_RANKS = 1024


def _doublings(n: Column) -> Column:
    """The least d from 1 on for which the first 2^d ranks include rank ``n``."""
    return F.length(F.bin(n - 1))


def recommend_products(order_items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    items = not_cancelled(current_order_items(order_items, ["status", "user_id", "product_id"]))
    bought = (items.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
              .select("user_id", "product_id").distinct())
    attrs = catalog_attributes(products).select(
        "catalog_id", F.concat_ws(" / ", F.coalesce("category", F.lit("?")),
                                  F.coalesce("department", F.lit("?"))).alias("taste"))
    tasted = left_join(bought, attrs, "product_id", "catalog_id").select(
        "user_id", "product_id", F.coalesce("taste", F.lit("?")).alias("taste"))
    # A shopper's taste: the group they bought most products in (ties: least name).
    per_taste = tasted.groupBy("user_id", "taste").agg(F.count(F.lit(1)).alias("n"))
    favourite = top_k_per_group(per_taste, ["user_id"], [F.col("n").desc(), F.col("taste").asc()], 1,
                                salt_on=["taste"], rank_col="_r")
    histories = bought.groupBy(F.col("user_id").alias("_u")).agg(F.collect_list("product_id").alias("owned"))
    shoppers = (favourite.select("user_id", F.col("taste").alias("shopper_taste"))
                .join(histories, F.col("user_id") == F.col("_u")).drop("_u")
                .withColumn("needed", F.size("owned") + k).withColumn("length", _doublings(F.col("needed"))))
    # The longest list that anyone needs: one value, computed by the cluster.
    most = (bought.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0) + k
    longest = max(1, (most - 1).bit_length())
    # Product ranking within each taste group, and over all shoppers ("*"), by buyers.
    member = shoppers.select(F.col("user_id").alias("_u"), "shopper_taste")
    in_group = bought.join(member, F.col("user_id") == F.col("_u")).select("shopper_taste", "product_id")
    everyone = bought.select(F.lit(ALL).alias("shopper_taste"), "product_id")
    buyers = (in_group.unionByName(everyone)
              .groupBy("shopper_taste", "product_id").agg(F.count(F.lit(1)).alias("buyers")))
    sizes = shoppers.groupBy(F.col("shopper_taste").alias("_t")).agg(F.count(F.lit(1)).alias("group_size"))
    sizes = sizes.unionByName(shoppers.agg(F.count(F.lit(1)).alias("group_size")).select(
        F.lit(ALL).alias("_t"), "group_size"))
    ranking = top_k_per_group(buyers, ["shopper_taste"], [F.col("buyers").desc(), F.col("product_id").asc()],
                              2 ** longest, salt_on=["product_id"])
    lists = (ranking.withColumn("length", F.explode(F.sequence(_doublings(F.col("rank")), F.lit(longest))))
             .groupBy("shopper_taste", "length")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "product_id", "buyers"))).alias("ranked"))
             .join(sizes, F.col("shopper_taste") == F.col("_t"))
             .select("shopper_taste", "length", "group_size", F.col("ranked.product_id").alias("offers"),
                     F.col("ranked.buyers").alias("buyers")))
    overall = lists.where(F.col("shopper_taste") == ALL).select(
        "length", F.col("group_size").alias("all_size"), F.col("offers").alias("all_offers"),
        F.col("buyers").alias("all_buyers"))
    if most <= MAX_BROADCAST_RANKS:
        lists, overall = F.broadcast(lists), F.broadcast(overall)
    # What the group offers comes first, then what everyone buys; a product offered by both counts once.
    fresh, all_fresh = (F.array_except(F.slice(c, F.lit(1), F.col("needed")), F.col("owned"))
                        for c in ("offers", "all_offers"))
    chosen = (shoppers.join(lists, ["shopper_taste", "length"]).join(overall, "length")
              .withColumn("fresh", fresh)
              .withColumn("chosen", F.slice(F.array_union("fresh", all_fresh), 1, k)))

    def share(product: Column, offers: str, buyers: str, size: str) -> Column:
        return F.element_at(buyers, F.array_position(offers, product).cast("int")) / F.col(size)

    def offer(product: Column, place: Column) -> Column:
        of_group = place < F.size("fresh")
        return F.struct(
            product.alias("product_id"), (place + 1).cast("int").alias("rank"),
            F.when(of_group, share(product, "offers", "buyers", "group_size"))
            .otherwise(share(product, "all_offers", "all_buyers", "all_size")).alias("score"),
            F.when(of_group, F.col("shopper_taste")).otherwise(F.lit(ALL)).alias("taste"))

    return chosen.select(F.col("user_id").alias("shopper_id"), F.explode(F.transform("chosen", offer)).alias("x")).select(
        "shopper_id", "x.*")


def product_recommendations_at(spark: SparkSession, root: str) -> DataFrame:
    return recommend_products(read_table(spark, root, "order_items"), read_table(spark, root, "products"))
