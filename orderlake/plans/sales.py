"""Sales analyses over the current order items.

All use the latest export of each item (see ``plans.history``). Money sums are exact
sums of two-decimal prices. Lookups into the catalog, inventory and shoppers first
reduce each dimension to one row per id, so a join never multiplies items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    cents, count_rows, exact_money_sum, month_start, seconds_between)
from orderlake.operators.joins import left_join
from orderlake.operators.quantiles import exact_percentiles
from orderlake.plans.history import current_order_items
from orderlake.sources.tables import read_table

CANCELLED = "Cancelled"
RETURNED = "Returned"


def kept_revenue(status: str = "status", price: str = "sale_price"):
    """Exact revenue of items not returned; NULL when there is none."""
    return exact_money_sum(F.when(~F.col(status).eqNullSafe(RETURNED), F.col(price)))


def not_cancelled(df: DataFrame) -> DataFrame:
    return df.where(~F.col("status").eqNullSafe(CANCELLED))


def catalog_attributes(products: DataFrame) -> DataFrame:
    """One row per product id; disagreeing rows give the least value by code point."""
    return products.groupBy(F.col("id").alias("catalog_id")).agg(
        F.min("category").alias("category"), F.min("department").alias("department"),
        F.max("retail_price").alias("retail_price"))


def stock_centers(inventory_items: DataFrame) -> DataFrame:
    """One row per stock unit with its center (rows sharing an id are copies)."""
    return inventory_items.groupBy(F.col("id").alias("stock_id")).agg(
        F.first("product_distribution_center_id", ignorenulls=True).alias("center_id"))


def revenue_by_center_month(order_items: DataFrame, inventory_items: DataFrame) -> DataFrame:
    items = not_cancelled(current_order_items(
        order_items, ["status", "inventory_item_id", "created_at", "sale_price"]))
    located = left_join(items, stock_centers(inventory_items), "inventory_item_id", "stock_id")
    return (located.groupBy("center_id", month_start("created_at").alias("month"))
            .agg(count_rows().alias("units"), kept_revenue().alias("revenue")))


def category_sales_by_month(order_items: DataFrame, products: DataFrame) -> DataFrame:
    items = not_cancelled(current_order_items(
        order_items, ["status", "product_id", "created_at", "sale_price"]))
    named = left_join(items, catalog_attributes(products), "product_id", "catalog_id")
    return (named.groupBy("category", "department", month_start("created_at").alias("month"))
            .agg(count_rows().alias("units"), kept_revenue().alias("revenue")))


def return_rate_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    items = current_order_items(order_items, ["status", "product_id"]).where(
        F.col("status").isin("Complete", RETURNED))
    named = left_join(items, catalog_attributes(products), "product_id", "catalog_id")
    out = named.groupBy("category", "department").agg(
        count_rows().alias("delivered_items"),
        F.sum(F.when(F.col("status") == RETURNED, 1).otherwise(0)).cast("long").alias("returned_items"))
    return out.withColumn("return_rate", F.col("returned_items") / F.col("delivered_items"))


def gross_margin_by_product(order_items: DataFrame, inventory_items: DataFrame) -> DataFrame:
    items = (current_order_items(order_items, ["status", "sale_price", "inventory_item_id", "product_id"])
             .where(~F.col("status").eqNullSafe(CANCELLED) & ~F.col("status").eqNullSafe(RETURNED)
                    & F.col("sale_price").isNotNull()))
    unit_cost = (inventory_items.where(F.col("cost").isNotNull())
                 .groupBy(F.col("id").alias("stock_id")).agg(F.first("cost").alias("unit_cost")))
    costed = items.join(unit_cost, F.col("inventory_item_id") == F.col("stock_id"))
    sums = costed.groupBy("product_id").agg(
        count_rows().alias("units"),
        F.sum(cents("sale_price")).alias("_rev"),
        F.sum(cents("unit_cost")).alias("_cost"))
    return sums.select(
        "product_id", "units",
        (F.col("_rev") / 100.0).alias("revenue"),
        (F.col("_cost") / 100.0).alias("cost"),
        ((F.col("_rev") - F.col("_cost")) / 100.0).alias("margin"),
        F.when(F.col("_rev") == 0, F.lit(None).cast("double"))
        .otherwise((F.col("_rev") - F.col("_cost")) / F.col("_rev")).alias("margin_rate"))


def shopper_country_sales(order_items: DataFrame, shoppers: DataFrame) -> DataFrame:
    items = not_cancelled(current_order_items(order_items, ["status", "user_id", "order_id", "sale_price"]))
    people = shoppers.groupBy(F.col("id").alias("shopper_id")).agg(
        F.first("country").alias("country"), F.first("traffic_source").alias("traffic_source"))
    placed = left_join(items, people, "user_id", "shopper_id")
    return placed.groupBy("country", "traffic_source").agg(
        F.countDistinct("user_id").alias("buyers"),
        F.countDistinct("order_id").alias("orders"),
        count_rows().alias("items"),
        kept_revenue().alias("spend"))


def shopper_order_totals(order_items: DataFrame) -> DataFrame:
    items = not_cancelled(current_order_items(
        order_items, ["status", "user_id", "order_id", "sale_price", "created_at"]))
    return items.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("orders"),
        count_rows().alias("items"),
        kept_revenue().alias("spend"),
        F.min("created_at").alias("first_purchase"),
        F.max("created_at").alias("last_purchase"))


def order_status_funnel(order_items: DataFrame) -> DataFrame:
    """Monthly current items per status, one column per status plus ``other``."""
    items = current_order_items(order_items, ["status", "created_at"])
    statuses = ["Processing", "Shipped", "Complete", "Cancelled", "Returned"]
    counts = [F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("long").alias(s.lower())
              for s in statuses]
    out = items.groupBy(month_start("created_at").alias("month")).agg(
        *counts, count_rows().alias("_all"))
    return out.select("month", *[s.lower() for s in statuses],
                      (F.col("_all") - sum(F.col(s.lower()) for s in statuses)).alias("other"))


def basket_size_distribution(order_items: DataFrame) -> DataFrame:
    items = current_order_items(order_items, ["order_id"])
    sizes = items.groupBy("order_id").agg(count_rows().cast("int").alias("items_per_order"))
    dist = sizes.groupBy("items_per_order").agg(count_rows().alias("orders"))
    # One row per basket size: the total over this tiny table is a single small window.
    total = F.sum("orders").over(Window.partitionBy())
    return dist.withColumn("share", F.col("orders") / total)


def cohort_retention(order_items: DataFrame) -> DataFrame:
    """Active shoppers per (first-purchase month, months since), with the cohort size."""
    items = not_cancelled(current_order_items(order_items, ["status", "user_id", "created_at"])).where(
        F.col("user_id").isNotNull())
    active = items.select("user_id", month_start("created_at").alias("month")).distinct()
    # At most one row per shopper and month, so a shopper's window stays small however
    # many items they buy.
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    placed = active.withColumn("cohort_month", cohort).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    counts = placed.groupBy("cohort_month", "months_since").agg(
        count_rows().alias("active_shoppers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_shoppers"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_shoppers") / F.col("cohort_size")))


def fulfillment_lead_times(order_items: DataFrame) -> DataFrame:
    items = current_order_items(order_items, ["created_at", "shipped_at"]).where(
        F.col("shipped_at").isNotNull())
    hours = items.select(month_start("created_at").alias("month"),
                         (seconds_between("created_at", "shipped_at") / 3600.0).alias("hours"))
    mean = hours.groupBy(F.col("month").alias("mean_month")).agg(F.avg("hours").alias("mean_hours"))
    pct = exact_percentiles(hours, ["month"], "hours", {"p50_hours": 0.5, "p90_hours": 0.9})
    return (pct.join(mean, pct["month"] == mean["mean_month"])
            .select("month", F.col("n").alias("shipped_items"), "mean_hours", "p50_hours", "p90_hours"))


# ---- jobs over a table folder --------------------------------------------------------

def revenue_by_center_month_at(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_center_month(read_table(spark, root, "order_items"),
                                   read_table(spark, root, "inventory_items"))


def category_sales_by_month_at(spark: SparkSession, root: str) -> DataFrame:
    return category_sales_by_month(read_table(spark, root, "order_items"),
                                   read_table(spark, root, "products"))


def return_rate_by_category_at(spark: SparkSession, root: str) -> DataFrame:
    return return_rate_by_category(read_table(spark, root, "order_items"),
                                   read_table(spark, root, "products"))


def gross_margin_by_product_at(spark: SparkSession, root: str) -> DataFrame:
    return gross_margin_by_product(read_table(spark, root, "order_items"),
                                   read_table(spark, root, "inventory_items"))


def shopper_country_sales_at(spark: SparkSession, root: str) -> DataFrame:
    return shopper_country_sales(read_table(spark, root, "order_items"),
                                 read_table(spark, root, "shoppers"))


def shopper_order_totals_at(spark: SparkSession, root: str) -> DataFrame:
    return shopper_order_totals(read_table(spark, root, "order_items"))


def order_status_funnel_at(spark: SparkSession, root: str) -> DataFrame:
    return order_status_funnel(read_table(spark, root, "order_items"))


def basket_size_distribution_at(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_distribution(read_table(spark, root, "order_items"))


def cohort_retention_at(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_table(spark, root, "order_items"))


def fulfillment_lead_times_at(spark: SparkSession, root: str) -> DataFrame:
    return fulfillment_lead_times(read_table(spark, root, "order_items"))


def product_abc_classes(order_items: DataFrame, a_below: int = 80, b_below: int = 95) -> DataFrame:
    """Products classed by the share of revenue that better-selling products make (in percent).

    Revenue above a product is a running sum over all products, taken in two steps so that no task
    sees them all: within levels of nearly equal revenue (64 to each doubling, so a few thousand at
    most), and over the levels' totals. Products of equal revenue count as one row in the sums.
    """
    kept = (current_order_items(order_items, ["product_id", "status", "sale_price"])
            .where(F.col("product_id").isNotNull() & F.col("sale_price").isNotNull()
                   & ~F.col("status").eqNullSafe(CANCELLED) & ~F.col("status").eqNullSafe(RETURNED)))
    level = F.when(F.col("amount") > 0, F.floor(F.log2("amount") * 64)).otherwise(-1)
    products = kept.groupBy("product_id").agg(F.sum(cents("sale_price")).alias("amount")).withColumn("level", level)
    amounts = products.groupBy("level", "amount").agg(F.sum(F.greatest("amount", F.lit(0))).alias("total"))
    better = Window.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    levels = amounts.groupBy("level").agg(F.sum("total").alias("total")).select(
        "level", F.coalesce(F.sum("total").over(better), F.lit(0)).alias("above_level"),
        F.sum("total").over(Window.partitionBy()).alias("all_products"))
    within = Window.partitionBy("level").orderBy(F.desc("amount")).rowsBetween(Window.unboundedPreceding, -1)
    placed = (amounts.select("level", F.col("amount").alias("same_amount"),
                             F.coalesce(F.sum("total").over(within), F.lit(0)).alias("above_within"))
              .join(F.broadcast(levels), "level").drop("level"))
    above = (F.col("above_level") + F.col("above_within")).cast("decimal(30,0)")
    everything = F.nullif(F.col("all_products"), F.lit(0))
    return left_join(products.drop("level"), placed, "amount", "same_amount").select(
        "product_id", (F.col("amount") / 100.0).alias("revenue"), (above.cast("double") / everything).alias("share_above"),
        F.when(above * 100 < everything * F.lit(a_below).cast("decimal(3,0)"), "A")
        .when(above * 100 < everything * F.lit(b_below).cast("decimal(3,0)"), "B").otherwise("C").alias("abc_class"))


def product_abc_classes_at(spark: SparkSession, root: str) -> DataFrame:
    return product_abc_classes(read_table(spark, root, "order_items"))


# ---- expected-result SQL (DuckDB) ----------------------------------------------------------

_CURRENT = """
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY exported_at DESC) AS rn FROM order_items)
  WHERE rn = 1)
"""

_CATALOG = """
cat AS (SELECT id, MIN(category) AS category, MIN(department) AS department,
               MAX(retail_price) AS retail_price FROM products GROUP BY id)
"""

_KEPT = ("CAST(SUM(CASE WHEN status IS DISTINCT FROM 'Returned' THEN CAST(sale_price AS DECIMAL(18,2)) END) "
         "AS DOUBLE)")

REVENUE_BY_CENTER_MONTH_SQL = f"""
WITH {_CURRENT},
inv AS (SELECT id, ANY_VALUE(product_distribution_center_id) AS center_id
        FROM inventory_items GROUP BY id)
SELECT inv.center_id, CAST(date_trunc('month', cur.created_at) AS DATE) AS month,
       COUNT(*) AS units, {_KEPT} AS revenue
FROM cur LEFT JOIN inv ON cur.inventory_item_id = inv.id
WHERE cur.status IS DISTINCT FROM 'Cancelled'
GROUP BY 1, 2
"""

CATEGORY_SALES_BY_MONTH_SQL = f"""
WITH {_CURRENT}, {_CATALOG}
SELECT cat.category, cat.department, CAST(date_trunc('month', cur.created_at) AS DATE) AS month,
       COUNT(*) AS units, {_KEPT} AS revenue
FROM cur LEFT JOIN cat ON cur.product_id = cat.id
WHERE cur.status IS DISTINCT FROM 'Cancelled'
GROUP BY 1, 2, 3
"""

RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH {_CURRENT}, {_CATALOG}
SELECT cat.category, cat.department, COUNT(*) AS delivered_items,
       SUM(CASE WHEN status = 'Returned' THEN 1 ELSE 0 END) AS returned_items,
       SUM(CASE WHEN status = 'Returned' THEN 1 ELSE 0 END) / COUNT(*) AS return_rate
FROM cur LEFT JOIN cat ON cur.product_id = cat.id
WHERE cur.status IN ('Complete', 'Returned')
GROUP BY 1, 2
"""

GROSS_MARGIN_BY_PRODUCT_SQL = f"""
WITH {_CURRENT},
inv AS (SELECT id, ANY_VALUE(cost) AS cost FROM inventory_items WHERE cost IS NOT NULL GROUP BY id),
s AS (SELECT cur.product_id, COUNT(*) AS units,
             SUM(CAST(cur.sale_price AS DECIMAL(18,2))) AS revenue,
             SUM(CAST(inv.cost AS DECIMAL(18,2))) AS cost
      FROM cur JOIN inv ON cur.inventory_item_id = inv.id
      WHERE cur.status IS DISTINCT FROM 'Cancelled' AND cur.status IS DISTINCT FROM 'Returned' AND cur.sale_price IS NOT NULL
      GROUP BY 1)
SELECT product_id, units, CAST(revenue AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS cost,
       CAST(revenue - cost AS DOUBLE) AS margin,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END
         AS margin_rate
FROM s
"""

SHOPPER_COUNTRY_SALES_SQL = f"""
WITH {_CURRENT},
sh AS (SELECT id, ANY_VALUE(country) AS country, ANY_VALUE(traffic_source) AS traffic_source
       FROM shoppers GROUP BY id)
SELECT sh.country, sh.traffic_source, COUNT(DISTINCT cur.user_id) AS buyers,
       COUNT(DISTINCT cur.order_id) AS orders, COUNT(*) AS items, {_KEPT} AS spend
FROM cur LEFT JOIN sh ON cur.user_id = sh.id
WHERE cur.status IS DISTINCT FROM 'Cancelled'
GROUP BY 1, 2
"""

SHOPPER_ORDER_TOTALS_SQL = f"""
WITH {_CURRENT}
SELECT user_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS items, {_KEPT} AS spend,
       MIN(created_at) AS first_purchase, MAX(created_at) AS last_purchase
FROM cur WHERE status IS DISTINCT FROM 'Cancelled'
GROUP BY 1
"""

ORDER_STATUS_FUNNEL_SQL = f"""
WITH {_CURRENT}
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       COUNT(*) FILTER (WHERE status = 'Processing') AS processing,
       COUNT(*) FILTER (WHERE status = 'Shipped') AS shipped,
       COUNT(*) FILTER (WHERE status = 'Complete') AS complete,
       COUNT(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       COUNT(*) FILTER (WHERE status = 'Returned') AS returned,
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN
                        ('Processing', 'Shipped', 'Complete', 'Cancelled', 'Returned')) AS other
FROM cur GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_CURRENT},
sizes AS (SELECT order_id, CAST(COUNT(*) AS INTEGER) AS items_per_order FROM cur GROUP BY 1)
SELECT items_per_order, COUNT(*) AS orders,
       COUNT(*) / (SELECT COUNT(*) FROM sizes) AS share
FROM sizes GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH {_CURRENT},
act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month
        FROM cur WHERE status IS DISTINCT FROM 'Cancelled' AND user_id IS NOT NULL),
coh AS (SELECT user_id, MIN(month) AS cohort_month FROM act GROUP BY 1),
j AS (SELECT coh.cohort_month,
             CAST(date_diff('month', coh.cohort_month, act.month) AS INTEGER) AS months_since,
             act.user_id FROM act JOIN coh USING (user_id)),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM coh GROUP BY 1)
SELECT j.cohort_month, j.months_since, COUNT(*) AS active_shoppers, sizes.cohort_size,
       COUNT(*) / sizes.cohort_size AS retention
FROM j JOIN sizes USING (cohort_month)
GROUP BY j.cohort_month, j.months_since, sizes.cohort_size
"""

FULFILLMENT_LEAD_TIMES_SQL = f"""
WITH {_CURRENT},
h AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
             epoch(shipped_at - created_at) / 3600.0 AS hours
      FROM cur WHERE shipped_at IS NOT NULL),
r AS (SELECT month, hours, ROW_NUMBER() OVER (PARTITION BY month ORDER BY hours) AS pos,
             COUNT(*) OVER (PARTITION BY month) AS n FROM h)
SELECT month, ANY_VALUE(n) AS shipped_items, AVG(hours) AS mean_hours,
       MAX(CASE WHEN pos = CEIL(0.5 * n) THEN hours END) AS p50_hours,
       MAX(CASE WHEN pos = CEIL(0.9 * n) THEN hours END) AS p90_hours
FROM r GROUP BY month
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH current AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY exported_at DESC) AS rn FROM order_items)
  WHERE rn = 1),
products AS (
  SELECT product_id, SUM(CAST(sale_price AS DECIMAL(18, 2))) AS revenue FROM current
  WHERE product_id IS NOT NULL AND sale_price IS NOT NULL AND (status IS NULL OR status NOT IN ('Cancelled', 'Returned'))
  GROUP BY 1),
sums AS (
  SELECT product_id, revenue,
         COALESCE(SUM(GREATEST(revenue, 0)) OVER (ORDER BY revenue DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above,
         NULLIF(SUM(GREATEST(revenue, 0)) OVER (), 0) AS everything FROM products)
SELECT product_id, CAST(revenue AS DOUBLE), CAST(above AS DOUBLE) / CAST(everything AS DOUBLE),
       CASE WHEN above * 100 < everything * 80 THEN 'A' WHEN above * 100 < everything * 95 THEN 'B' ELSE 'C' END
FROM sums
"""
