"""Clean base tables from the raw exports of order headers and shoppers.

Order headers carry free-text statuses (" shipped ", "COMPLETE"); shoppers carry padded,
upper-cased emails, lower-case genders and impossible ages. These jobs keep one row per
key and normalise those columns; every other column is passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import canonical_status, email_key, strip_space
from orderlake.operators.history import distinct_by_key
from orderlake.sinks.targets import Target
from orderlake.sources.tables import read_table

ORDERS_TABLE = "ORDERS"
USERS_TABLE = "USERS"


def clean_shop_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order id with a canonical status (Processing ... Returned, or Unknown)."""
    return distinct_by_key(shop_orders, "order_id").withColumn("status", canonical_status("status"))


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per shopper id; email trimmed and lower-cased, gender 'F'/'M' or NULL,
    age NULL unless between 1 and 120."""
    gender = F.upper(strip_space("gender"))
    return (distinct_by_key(shoppers, "id")
            .withColumn("email", email_key("email"))
            .withColumn("gender", F.when(gender.isin("F", "M"), gender))
            .withColumn("age", F.when(F.col("age").between(1, 120), F.col("age")).cast("int")))


def order_status_counts(shop_orders: DataFrame) -> DataFrame:
    """Order headers per cleaned status."""
    return (clean_shop_orders(shop_orders).groupBy("status")
            .agg(F.countDistinct("order_id").alias("orders")))


def shopper_email_duplicates(shoppers: DataFrame) -> DataFrame:
    """Email addresses (case and padding ignored) shared by two or more shopper ids."""
    keyed = (shoppers.select(email_key("email").alias("email_key"), "id")
             .where(F.col("email_key").isNotNull() & F.col("id").isNotNull()).distinct())
    grouped = keyed.groupBy("email_key").agg(F.array_sort(F.collect_list("id")).alias("shopper_ids"))
    return (grouped.withColumn("shopper_count", F.size("shopper_ids"))
            .where(F.col("shopper_count") >= 2))


def publish_clean_orders(shop_orders: DataFrame, target: Target) -> DataFrame:
    cleaned = clean_shop_orders(shop_orders)
    target.write(cleaned, ORDERS_TABLE, "overwrite")
    return cleaned


def publish_clean_shoppers(shoppers: DataFrame, target: Target) -> DataFrame:
    cleaned = clean_shoppers(shoppers)
    target.write(cleaned, USERS_TABLE, "overwrite")
    return cleaned


# ---- jobs over a table folder --------------------------------------------------------

def shop_orders_clean_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_shop_orders(read_table(spark, root, "shop_orders"))


def shoppers_clean_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_shoppers(read_table(spark, root, "shoppers"))


def order_status_counts_at(spark: SparkSession, root: str) -> DataFrame:
    return order_status_counts(read_table(spark, root, "shop_orders"))


def shopper_email_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    return shopper_email_duplicates(read_table(spark, root, "shoppers"))


# ---- expected-result SQL (DuckDB) ----------------------------------------------------------

_STATUS = """CASE lower(trim(status))
    WHEN 'processing' THEN 'Processing' WHEN 'shipped' THEN 'Shipped'
    WHEN 'complete' THEN 'Complete' WHEN 'cancelled' THEN 'Cancelled'
    WHEN 'returned' THEN 'Returned' ELSE 'Unknown' END"""

SHOP_ORDERS_CLEAN_SQL = f"""
SELECT order_id, user_id, {_STATUS} AS status, created_at, shipped_at, delivered_at,
       returned_at, num_of_item
FROM (SELECT DISTINCT * FROM shop_orders)
"""

ORDER_STATUS_COUNTS_SQL = f"""
SELECT {_STATUS} AS status, COUNT(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1
"""

SHOPPERS_CLEAN_SQL = """
SELECT id, first_name, last_name, lower(trim(email)) AS email,
       CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
       CASE WHEN upper(trim(gender)) IN ('F', 'M') THEN upper(trim(gender)) END AS gender,
       street_address, postal_code, city, country, traffic_source, created_at
FROM (SELECT DISTINCT * FROM shoppers)
"""

SHOPPER_EMAIL_DUPLICATES_SQL = """
SELECT lower(trim(email)) AS email_key, LIST(DISTINCT id ORDER BY id) AS shopper_ids,
       CAST(COUNT(DISTINCT id) AS INTEGER) AS shopper_count
FROM shoppers WHERE email IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT id) >= 2
"""
