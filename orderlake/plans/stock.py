"""Inventory analyses: sell-through, days in stock and month-end stock levels.

Inventory rows sharing an id are copies, so every analysis first keeps one row per id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import count_rows, seconds_between
from orderlake.operators.history import distinct_by_key
from orderlake.operators.quantiles import exact_percentiles
from orderlake.plans.history import current_order_items
from orderlake.sources.tables import read_table


def sell_through_by_product(inventory_items: DataFrame) -> DataFrame:
    units = distinct_by_key(inventory_items.select("id", "product_id", "sold_at"), "id")
    out = units.groupBy("product_id").agg(
        count_rows().alias("units_stocked"), F.count("sold_at").alias("units_sold"))
    return out.withColumn("sell_through", F.col("units_sold") / F.col("units_stocked"))


def days_in_stock_by_center(inventory_items: DataFrame) -> DataFrame:
    units = distinct_by_key(
        inventory_items.select("id", "product_distribution_center_id", "created_at", "sold_at")
        .where(F.col("sold_at").isNotNull()), "id")
    days = units.select(F.col("product_distribution_center_id").alias("center_id"),
                        (seconds_between("created_at", "sold_at") / 86400.0).alias("days"))
    stats = days.groupBy(F.col("center_id").alias("stats_center_id")).agg(
        F.avg("days").alias("mean_days"), F.max("days").alias("max_days"))
    median = exact_percentiles(days, ["center_id"], "days", {"median_days": 0.5})
    return (median.join(stats, median["center_id"].eqNullSafe(stats["stats_center_id"]))
            .select("center_id", F.col("n").alias("sold_units"), "mean_days",
                    "median_days", "max_days"))


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, cur = [], first
    while cur <= last:
        out.append(cur)
        cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def center_stock_levels(inventory_items: DataFrame, first: dt.date = dt.date(2022, 2, 1),
                        last: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Units in stock per center at midnight starting each month from ``first`` to ``last``.

    A unit is in stock at instant t when created_at <= t and sold_at is NULL or later.
    Instead of pairing every unit with every month, each unit contributes +1 at the
    first instant on or after its arrival and -1 at the first instant on or after it
    left (the later of sold and created); a running sum over the instants of each
    center then gives the stock. ``month_end`` is the day before the instant.
    """
    instants = month_starts(first, last)
    units = distinct_by_key(
        inventory_items.select("id", F.col("product_distribution_center_id").alias("center_id"),
                               "created_at", "sold_at"), "id")

    def slot(ts):
        # Index of the first instant >= ts; instant i is months_between(i, first) = i.
        day = F.to_date(ts)
        whole = (ts.cast("timestamp_ntz") == day.cast("timestamp_ntz")) & (F.dayofmonth(day) == 1)
        month_index = (F.year(day) - first.year) * 12 + (F.month(day) - first.month)
        return F.when(whole, month_index).otherwise(month_index + 1)

    left_at = F.when(F.col("sold_at").isNull(), F.lit(None)).otherwise(
        F.greatest(F.col("created_at"), F.col("sold_at")))
    events = units.select("center_id", F.explode(F.array(
        F.struct(slot(F.col("created_at")).alias("slot"), F.lit(1).alias("delta")),
        F.struct(slot(left_at).alias("slot"), F.lit(-1).alias("delta")))).alias("e"))
    n = len(instants)
    changes = (events.where(F.col("e.slot").isNotNull() & (F.col("e.slot") < n))
               .select("center_id", F.greatest(F.col("e.slot"), F.lit(0)).alias("slot"),
                       F.col("e.delta").alias("delta"))
               .groupBy("center_id", "slot").agg(F.sum("delta").alias("delta")))
    centers = units.select("center_id").distinct()
    grid = centers.select("center_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("slot"))
    running = Window.partitionBy("center_id").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    level = (grid.join(changes, [grid["center_id"].eqNullSafe(changes["center_id"]),
                                 grid["slot"] == changes["slot"]], "left")
             .select(grid["center_id"], grid["slot"], F.coalesce(changes["delta"], F.lit(0)).alias("delta"))
             .withColumn("units_in_stock", F.sum("delta").over(running).cast("long")))
    month_end = F.date_sub(F.add_months(F.lit(first), F.col("slot")), 1)
    return level.select(F.col("center_id").cast("int").alias("center_id"),
                        month_end.alias("month_end"), "units_in_stock")


# Age bands of stock units, in whole days since the unit arrived: (label, first day, end).
AGE_BANDS = (("0-30", 0, 31), ("31-90", 31, 91), ("91-180", 91, 181), ("181+", 181, None))


def _first_instant_at_or_after(ts, first: dt.date):
    """Index of the first month-start instant (midnight) at or after ``ts``."""
    day = F.to_date(ts)
    whole = (ts.cast("timestamp_ntz") == day.cast("timestamp_ntz")) & (F.dayofmonth(day) == 1)
    month_index = (F.year(day) - first.year) * 12 + (F.month(day) - first.month)
    return F.when(whole, month_index).otherwise(month_index + 1)


def stock_aging_by_center(inventory_items: DataFrame, first: dt.date = dt.date(2022, 2, 1),
                          last: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Units in stock per center and age band at midnight starting each month.

    A unit in stock at instant t (created_at <= t, sold_at NULL or later) is in band b
    when created_at + first day of b <= t < created_at + end day of b. Each unit adds +1
    at the first instant its band begins and -1 at the first instant it ends (band end
    or sale); running sums over the instants give the counts, with no unit-by-month
    pairing. Rows exist for every center, month end and band, 0 included.
    """
    n = len(month_starts(first, last))
    units = distinct_by_key(
        inventory_items.select("id", F.col("product_distribution_center_id").alias("center_id"),
                               "created_at", "sold_at"), "id")
    created, sold = F.col("created_at"), F.col("sold_at")
    spans = []
    for label, lo, hi in AGE_BANDS:
        start = created + F.expr(f"INTERVAL {lo} DAYS")
        band_end = created + F.expr(f"INTERVAL {hi} DAYS") if hi is not None else F.lit(None)
        end = F.when(sold.isNull(), band_end).when(band_end.isNull(), sold).otherwise(F.least(sold, band_end))
        spans.append(F.struct(F.lit(label).alias("band"), start.alias("start"), end.alias("end")))
    spans_col = F.explode(F.array(*spans)).alias("s")
    bands = (units.select("center_id", spans_col)
             .select("center_id", F.col("s.band").alias("band"), F.col("s.start").alias("start"),
                     F.col("s.end").alias("end"))
             .where(F.col("end").isNull() | (F.col("end") > F.col("start"))))
    events = bands.select("center_id", "band", F.explode(F.array(
        F.struct(_first_instant_at_or_after(F.col("start"), first).alias("slot"), F.lit(1).alias("delta")),
        F.struct(_first_instant_at_or_after(F.col("end"), first).alias("slot"), F.lit(-1).alias("delta"))))
        .alias("e"))
    changes = (events.where(F.col("e.slot").isNotNull() & (F.col("e.slot") < n))
               .select("center_id", "band", F.greatest(F.col("e.slot"), F.lit(0)).alias("slot"),
                       F.col("e.delta").alias("delta"))
               .groupBy("center_id", "band", "slot").agg(F.sum("delta").alias("delta")))
    labels = F.array(*[F.lit(label) for label, _, _ in AGE_BANDS])
    grid = (units.select("center_id").distinct()
            .select("center_id", F.explode(labels).alias("band"))
            .select("center_id", "band", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("slot")))
    running = Window.partitionBy("center_id", "band").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    level = (grid.join(changes, [grid["center_id"].eqNullSafe(changes["center_id"]),
                                 grid["band"] == changes["band"], grid["slot"] == changes["slot"]], "left")
             .select(grid["center_id"], grid["band"], grid["slot"],
                     F.coalesce(changes["delta"], F.lit(0)).alias("delta"))
             .withColumn("units", F.sum("delta").over(running).cast("long")))
    month_end = F.date_sub(F.add_months(F.lit(first), F.col("slot")), 1)
    return level.select(F.col("center_id").cast("int").alias("center_id"), month_end.alias("month_end"),
                        F.col("band").alias("age_band"), "units")


# ---- jobs over a table folder --------------------------------------------------------

def sell_through_by_product_at(spark: SparkSession, root: str) -> DataFrame:
    return sell_through_by_product(read_table(spark, root, "inventory_items"))


def days_in_stock_by_center_at(spark: SparkSession, root: str) -> DataFrame:
    return days_in_stock_by_center(read_table(spark, root, "inventory_items"))


def center_stock_levels_at(spark: SparkSession, root: str) -> DataFrame:
    return center_stock_levels(read_table(spark, root, "inventory_items"))


def stock_aging_by_center_at(spark: SparkSession, root: str) -> DataFrame:
    return stock_aging_by_center(read_table(spark, root, "inventory_items"))


def replenishment_plan(inventory_items: DataFrame, as_of: dt.date = dt.date(2025, 12, 1), sales_days: int = 84,
                       cover_days: int = 28) -> DataFrame:
    """Units of each product that every center should reorder to cover the next ``cover_days``.

    Stock is taken at midnight starting ``as_of``, demand from the ``sales_days`` before it. Products and
    centers that are missing from the unit are values of their own.
    """
    units = distinct_by_key(inventory_items.select(
        "id", "product_id", F.col("product_distribution_center_id").cast("int").alias("center_id"), "created_at", "sold_at"), "id")
    now, since = F.lit(as_of), F.lit(as_of - dt.timedelta(days=sales_days))
    in_stock = (F.col("created_at") <= now) & (F.col("sold_at").isNull() | (F.col("sold_at") > now))
    sold = (F.col("sold_at") > since) & (F.col("sold_at") <= now)
    levels = units.groupBy("product_id", "center_id").agg(
        F.count_if(in_stock).alias("units_in_stock"), F.count_if(sold).alias("units_sold"))
    demand = F.expr(f"(units_sold * {cover_days} + {sales_days - 1}) div {sales_days}")  # rounded up
    return levels.where("units_in_stock > 0 OR units_sold > 0").select(
        "*", F.when(F.col("units_sold") > 0, F.col("units_in_stock") * sales_days / F.col("units_sold")).alias("days_of_cover"),
        F.greatest(demand - F.col("units_in_stock"), F.lit(0)).cast("long").alias("reorder_units"))


def stock_sales_reconcile(inventory_items: DataFrame, order_items: DataFrame) -> DataFrame:
    """Stock units whose sold mark disagrees with the current order items that name them.

    Cancelled items do not count. The first issue that applies is given: sold twice, marked as sold
    without an item, named by an item but unsold, or sold as another product.
    """
    units = distinct_by_key(inventory_items.select("id", "product_id", "sold_at"), "id")
    live = (current_order_items(order_items, ["inventory_item_id", "product_id", "status"])
            .where(F.col("inventory_item_id").isNotNull() & ~F.col("status").eqNullSafe("Cancelled"))
            .groupBy("inventory_item_id").agg(count_rows().alias("n"), F.max("product_id").alias("item_product_id")))
    joined = units.join(live, units["id"] == live["inventory_item_id"], "left").select(
        F.col("id").alias("inventory_item_id"), F.coalesce("n", F.lit(0)).alias("live_items"), "product_id",
        "item_product_id", "sold_at")
    one = F.col("live_items") == 1
    issue = (F.when(F.col("live_items") > 1, "sold_twice")
             .when(F.col("sold_at").isNotNull() & (F.col("live_items") == 0), "sold_without_item")
             .when(F.col("sold_at").isNull() & one, "item_but_unsold")
             .when(one & (F.col("item_product_id") != F.col("product_id")), "other_product"))
    return joined.select("inventory_item_id", issue.alias("issue"), "live_items", "sold_at").where("issue IS NOT NULL")


def replenishment_plan_at(spark: SparkSession, root: str) -> DataFrame:
    return replenishment_plan(read_table(spark, root, "inventory_items"))


def stock_sales_reconcile_at(spark: SparkSession, root: str) -> DataFrame:
    return stock_sales_reconcile(read_table(spark, root, "inventory_items"), read_table(spark, root, "order_items"))


# ---- expected-result SQL (DuckDB) ----------------------------------------------------------

SELL_THROUGH_BY_PRODUCT_SQL = """
WITH u AS (SELECT DISTINCT id, product_id, sold_at FROM inventory_items)
SELECT product_id, COUNT(*) AS units_stocked, COUNT(sold_at) AS units_sold,
       COUNT(sold_at) / COUNT(*) AS sell_through
FROM u GROUP BY 1
"""

DAYS_IN_STOCK_BY_CENTER_SQL = """
WITH u AS (SELECT DISTINCT id, product_distribution_center_id AS center_id, created_at, sold_at
           FROM inventory_items WHERE sold_at IS NOT NULL),
d AS (SELECT center_id, epoch(sold_at - created_at) / 86400.0 AS days FROM u),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY center_id ORDER BY days) AS pos,
             COUNT(*) OVER (PARTITION BY center_id) AS n FROM d)
SELECT center_id, ANY_VALUE(n) AS sold_units, AVG(days) AS mean_days,
       MAX(CASE WHEN pos = CEIL(n / 2.0) THEN days END) AS median_days, MAX(days) AS max_days
FROM r GROUP BY center_id
"""

CENTER_STOCK_LEVELS_SQL = """
WITH u AS (SELECT DISTINCT id, product_distribution_center_id AS center_id, created_at, sold_at
           FROM inventory_items),
t AS (SELECT CAST(m AS TIMESTAMP) AS instant
      FROM generate_series(DATE '2022-02-01', DATE '2026-01-01', INTERVAL 1 MONTH) g(m)),
c AS (SELECT DISTINCT center_id FROM u)
SELECT c.center_id, CAST(t.instant - INTERVAL 1 DAY AS DATE) AS month_end,
       (SELECT COUNT(*) FROM u WHERE u.center_id IS NOT DISTINCT FROM c.center_id
          AND u.created_at <= t.instant AND (u.sold_at IS NULL OR u.sold_at > t.instant))
         AS units_in_stock
FROM c, t
"""

STOCK_AGING_BY_CENTER_SQL = """
WITH u AS (SELECT DISTINCT id, product_distribution_center_id AS center_id, created_at, sold_at
           FROM inventory_items),
t AS (SELECT CAST(m AS TIMESTAMP) AS instant
      FROM generate_series(DATE '2022-02-01', DATE '2026-01-01', INTERVAL 1 MONTH) g(m)),
b AS (SELECT * FROM (VALUES ('0-30', 0, 31), ('31-90', 31, 91), ('91-180', 91, 181), ('181+', 181, NULL))
      v(age_band, lo, hi)),
c AS (SELECT DISTINCT center_id FROM u),
grid AS (SELECT c.center_id, t.instant, b.age_band, b.lo, b.hi FROM c, t, b)
SELECT g.center_id, CAST(g.instant - INTERVAL 1 DAY AS DATE) AS month_end, g.age_band,
       (SELECT COUNT(*) FROM u WHERE u.center_id IS NOT DISTINCT FROM g.center_id
          AND u.created_at <= g.instant AND (u.sold_at IS NULL OR u.sold_at > g.instant)
          AND u.created_at + to_days(g.lo) <= g.instant
          AND (g.hi IS NULL OR g.instant < u.created_at + to_days(g.hi))) AS units
FROM grid g
"""

REPLENISHMENT_PLAN_SQL = """
WITH units AS (
  SELECT id, ANY_VALUE(product_id) AS product_id, ANY_VALUE(product_distribution_center_id) AS center_id,
         ANY_VALUE(created_at) AS created_at, ANY_VALUE(sold_at) AS sold_at FROM inventory_items GROUP BY id),
levels AS (
  SELECT product_id, center_id,
         COUNT(*) FILTER (created_at <= DATE '2025-12-01' AND (sold_at IS NULL OR sold_at > DATE '2025-12-01')) AS stock,
         COUNT(*) FILTER (sold_at > DATE '2025-12-01' - 84 AND sold_at <= DATE '2025-12-01') AS sold
  FROM units GROUP BY ALL)
SELECT product_id, center_id, stock, sold, CASE WHEN sold > 0 THEN stock * 84.0 / sold END,
       GREATEST(CAST(CEIL(CAST(sold AS DECIMAL(18, 0)) / 3) AS BIGINT) - stock, 0)
FROM levels WHERE stock > 0 OR sold > 0
"""

STOCK_SALES_RECONCILE_SQL = """
WITH units AS (
  SELECT DISTINCT id, product_id, sold_at FROM inventory_items),
live AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY exported_at DESC) AS rn FROM order_items)
  WHERE rn = 1 AND status IS DISTINCT FROM 'Cancelled'),
counted AS (
  SELECT u.id, u.sold_at, COUNT(l.id) AS n, BOOL_OR(l.product_id <> u.product_id) AS other
  FROM units u LEFT JOIN live l ON l.inventory_item_id = u.id GROUP BY 1, 2)
SELECT id, issue, n, sold_at FROM (
  SELECT *, CASE WHEN n > 1 THEN 'sold_twice' WHEN n = 0 AND sold_at IS NOT NULL THEN 'sold_without_item'
                 WHEN n = 1 AND sold_at IS NULL THEN 'item_but_unsold' WHEN n = 1 AND other THEN 'other_product' END AS issue
  FROM counted) WHERE issue IS NOT NULL
"""
