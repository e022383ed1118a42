"""Approximate aggregates: distinct buyers, daily active shoppers, price quantiles and
best sellers, each in one pass with a stated error bound.

* Distinct counts have 1% relative standard deviation: the stated 5% bound is five
  standard deviations, and small counts are nearly exact. Per day they use
  ``approx_count_distinct``; per product ``hll_sketch_agg``, whose sketches stay small
  for the many products with few buyers.
* Quantiles use Spark's quantile summaries with rank error at most n / 1000, inside
  the stated 1% of n.
* Best sellers use Spark's frequent-items sketch (``approx_top_k``), of fixed size however
  many products there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import count_rows
from orderlake.operators.joins import left_join
from orderlake.plans.history import current_order_items
from orderlake.plans.sales import catalog_attributes
from orderlake.sources.tables import read_table

DISTINCT_RSD = 0.01
SKETCH_BITS = 13  # 2^13 registers: 0.9% relative standard deviation
QUANTILE_ACCURACY = 1000


def distinct_buyers_per_product(order_items: DataFrame) -> DataFrame:
    return order_items.groupBy("product_id").agg(
        count_rows().alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))).cast("double").alias("buyers_estimate"))


def daily_active_shoppers(order_items: DataFrame) -> DataFrame:
    """Exact distinct items and estimated distinct buyers per creation day.

    The two run as separate aggregates joined on the day: in one aggregate the exact
    distinct count would key the sketch buffers by (day, item) instead of by day.
    """
    by_day = order_items.select(F.to_date("created_at").alias("day"), "id", "user_id")
    items = by_day.select("day", "id").distinct().groupBy("day").agg(count_rows().alias("items"))
    buyers = by_day.groupBy(F.col("day").alias("buyer_day")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("shoppers_estimate"))
    return items.join(buyers, F.col("day") == F.col("buyer_day")).select("day", "items", "shoppers_estimate")


def sale_price_quantiles(order_items: DataFrame, products: DataFrame) -> DataFrame:
    items = current_order_items(order_items, ["sale_price", "product_id"]).where(
        F.col("sale_price").isNotNull())
    named = left_join(items, catalog_attributes(products).select("catalog_id", "category"), "product_id", "catalog_id")
    q = named.groupBy("category").agg(
        count_rows().alias("prices"),
        F.percentile_approx("sale_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return q.select("category", "prices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def top_selling_products(order_items: DataFrame, support: float = 0.0075,
                         counters: int = 10_000) -> DataFrame:
    """Products selling at least about ``support`` of all order-item rows, with estimated
    units. With 10,000 counters every product at 1% or more is reported and none below
    0.5%; estimates are within 0.05% of the row count. Rows without a product count as rows only."""
    most = int(1 / support) + 2  # no more products than this can reach the support, NULL included
    found = order_items.agg(count_rows().alias("rows"), F.expr(f"approx_top_k(product_id, {most}, {counters})").alias("top"))
    return (found.select("rows", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") >= support * F.col("rows")))
            .select(F.col("item").alias("product_id"), F.col("count").cast("double").alias("units_estimate")))


# ---- jobs over a table folder --------------------------------------------------------

def approx_distinct_buyers_per_product_at(spark: SparkSession, root: str) -> DataFrame:
    return distinct_buyers_per_product(read_table(spark, root, "order_items"))


def approx_daily_active_shoppers_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_shoppers(read_table(spark, root, "order_items"))


def approx_sale_price_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    return sale_price_quantiles(read_table(spark, root, "order_items"), read_table(spark, root, "products"))


def approx_top_products_at(spark: SparkSession, root: str) -> DataFrame:
    return top_selling_products(read_table(spark, root, "order_items"))
