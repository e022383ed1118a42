"""Order-item export history: current state, exact repeats, arrivals and samples.

The order-item table is an export log: an item is exported again whenever its status
advances, and some exports are stored twice. Most analyses use the *current items*:
the latest export of every item id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import count_rows, exact_money_sum, month_start, seconds_between
from orderlake.operators.history import drop_exact_repeats, latest_per_key
from orderlake.sources.tables import read_table

def current_order_items(order_items: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest export of every order-item id, all columns unchanged.

    ``columns`` names the columns a caller needs besides ``id``; the scan then reads
    only those, since the pick of the latest row cannot prune columns by itself.
    """
    if columns is not None:
        keep = ["id", "exported_at"] + [c for c in columns if c not in ("id", "exported_at")]
        order_items = order_items.select(*keep)
    return latest_per_key(order_items, "id", "exported_at")


def distinct_order_items(order_items: DataFrame) -> DataFrame:
    """Every distinct export once; re-exports with another state all stay."""
    return drop_exact_repeats(order_items)


def sample_order_items(order_items: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable Bernoulli sample: each stored row is kept with probability ``fraction``.

    Each row's draw is a hash of the seed and the row's place in its file, so the same
    seed over the same files gives the same rows however the files are split into
    tasks, and exact repeats are drawn independently. Sampling runs inside the scan
    tasks with no shuffle. Sources without row positions use Spark's own sampler.
    """
    if "row_index" not in order_items.select("_metadata").schema.fields[0].dataType.fieldNames():
        return order_items.sample(withReplacement=False, fraction=fraction, seed=seed)
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    unit = F.pmod(draw, F.lit(1 << 53)) / F.lit(float(1 << 53))
    return order_items.where(unit < F.lit(fraction))


def late_arrivals(order_items: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Per day of first export: items first exported, those later than the allowance
    after creation, and the greatest delay in hours. Re-exports are not arrivals."""
    first = order_items.groupBy("id").agg(
        F.min("exported_at").alias("first_export"),
        F.min_by("created_at", "exported_at").alias("created_at"))
    delay = seconds_between("created_at", "first_export") / F.lit(3600.0)
    return (first.select(F.to_date("first_export").alias("export_day"), delay.alias("delay_hours"))
            .groupBy("export_day")
            .agg(count_rows().alias("items"),
                 F.sum(F.when(F.col("delay_hours") > late_after_hours, 1).otherwise(0)).cast("long")
                 .alias("late_items"),
                 F.max("delay_hours").alias("max_delay_hours")))


def order_items_current_at(spark: SparkSession, root: str) -> DataFrame:
    return current_order_items(read_table(spark, root, "order_items"))


def order_items_distinct_at(spark: SparkSession, root: str) -> DataFrame:
    return distinct_order_items(read_table(spark, root, "order_items"))


def order_items_sample_at(spark: SparkSession, root: str) -> DataFrame:
    return sample_order_items(read_table(spark, root, "order_items"), 0.01, seed=17)


def late_arrival_report_at(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(read_table(spark, root, "order_items"))


def status_history(order_items: DataFrame) -> DataFrame:
    """One row per stretch of exports in which an item kept its status, with the time it held.

    NULL is a status of its own. Exact repeats follow each other in time and never change the
    status, so they need no removal first; the scan reads three columns and shuffles once.
    """
    exports = Window.partitionBy("id").orderBy("exported_at")
    changed = F.lag("exported_at").over(exports).isNull() | ~F.col("status").eqNullSafe(F.lag("status").over(exports))
    starts = order_items.select("id", "status", "exported_at", changed.alias("changed")).where("changed")
    return (starts.select(F.col("id").alias("order_item_id"), "status", F.col("exported_at").alias("valid_from"),
                          F.lead("exported_at").over(exports).alias("valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull()))


def month_close_restatements(order_items: DataFrame, close_after_days: int = 3) -> DataFrame:
    """Each month's sales as known when the month was closed, beside what is known now.

    A month closes ``close_after_days`` days after its end, at midnight. Every export holds from its own
    time to the item's next export, so whether it counted at the close needs no join: the close lies
    between the two. Of exact repeats only the last holds for any time. Cancelled and returned items
    are no sales.
    """
    following = F.lead("exported_at").over(Window.partitionBy("id").orderBy("exported_at"))
    states = order_items.select("status", "sale_price", "exported_at", month_start("created_at").alias("month"),
                                following.alias("replaced_at"))
    close = F.date_add(F.add_months("month", 1), close_after_days)
    then = (F.col("exported_at") <= close) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > close))
    sales = (states.where(F.col("status").isNull() | ~F.col("status").isin("Cancelled", "Returned"))
             .select("month", "sale_price", then.alias("then"), F.col("replaced_at").isNull().alias("now"))
             .where("then OR now"))
    return sales.groupBy("month").agg(
        F.count_if("then").alias("units_at_close"),
        exact_money_sum(F.when(F.col("then"), F.col("sale_price"))).alias("revenue_at_close"),
        F.count_if("now").alias("units_now"),
        exact_money_sum(F.when(F.col("now"), F.col("sale_price"))).alias("revenue_now"))


def order_item_status_history_at(spark: SparkSession, root: str) -> DataFrame:
    return status_history(read_table(spark, root, "order_items"))


def month_close_restatements_at(spark: SparkSession, root: str) -> DataFrame:
    return month_close_restatements(read_table(spark, root, "order_items"))


# ---- expected-result SQL (DuckDB) ----------------------------------------------------------

CURRENT_ORDER_ITEMS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY exported_at DESC) AS rn FROM order_items)
WHERE rn = 1
"""

ORDER_ITEMS_DISTINCT_SQL = "SELECT DISTINCT * FROM order_items"

LATE_ARRIVAL_REPORT_SQL = """
WITH first AS (
  SELECT id, MIN(exported_at) AS first_export, ARG_MIN(created_at, exported_at) AS created_at
  FROM order_items GROUP BY id)
SELECT CAST(first_export AS DATE) AS export_day, COUNT(*) AS items,
       SUM(CASE WHEN epoch(first_export - created_at) / 3600.0 > 48 THEN 1 ELSE 0 END) AS late_items,
       MAX(epoch(first_export - created_at) / 3600.0) AS max_delay_hours
FROM first GROUP BY 1
"""

STATUS_HISTORY_SQL = """
WITH exports AS (SELECT DISTINCT id, status, exported_at FROM order_items),
marked AS (
  SELECT *, ROW_NUMBER() OVER w AS n, LAG(status) OVER w AS before FROM exports
  WINDOW w AS (PARTITION BY id ORDER BY exported_at)),
starts AS (SELECT * FROM marked WHERE n = 1 OR status IS DISTINCT FROM before)
SELECT id, status, exported_at, LEAD(exported_at) OVER w, LEAD(exported_at) OVER w IS NULL
FROM starts WINDOW w AS (PARTITION BY id ORDER BY exported_at)
"""

MONTH_CLOSE_RESTATEMENTS_SQL = """
WITH months AS (
  SELECT DISTINCT date_trunc('month', created_at) AS month FROM order_items),
closes AS (SELECT month, month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS close FROM months),
then_states AS (
  SELECT c.month, o.id, ARG_MAX(struct_pack(s := o.status, p := o.sale_price, c := o.created_at), o.exported_at) AS r
  FROM closes c JOIN order_items o ON o.exported_at <= c.close GROUP BY 1, 2),
now_states AS (
  SELECT id, ARG_MAX(struct_pack(s := status, p := sale_price, c := created_at), exported_at) AS r
  FROM order_items GROUP BY 1),
counted AS (
  SELECT month, 1 AS t, 0 AS n, r.s AS s, CAST(r.p AS DECIMAL(18, 2)) AS p FROM then_states
  WHERE date_trunc('month', r.c) = month
  UNION ALL
  SELECT date_trunc('month', r.c), 0, 1, r.s, CAST(r.p AS DECIMAL(18, 2)) FROM now_states)
SELECT CAST(month AS DATE), SUM(t), CAST(SUM(p) FILTER (t = 1) AS DOUBLE), SUM(n), CAST(SUM(p) FILTER (n = 1) AS DOUBLE)
FROM counted WHERE s IS NULL OR s NOT IN ('Cancelled', 'Returned') GROUP BY 1
"""
