"""The two published reports and the joins they are built on.

MOST_SOLD_PRODUCTS counts units sold per catalog product and distribution-center name.
Every order item counts; items whose stock unit, product or center is unknown stay in
groups with NULL product or center. Centers sharing a name merge; products sharing a
name stay apart because the product id is part of the key.

ORDER_SUMMARY summarises each order over the items that resolve to a known stock unit
and a known catalog product; the others are dropped, so an order can shrink or vanish.

Repeated ids in inventory or catalog multiply the joined rows, as plain SQL joins do.

Plan shape (see ``explain``): order items are reduced to a count per stock unit before
the inventory join, and the join result to a count per (product, center) before the
catalog and center lookups, so only small pre-aggregated rows reach the dimension
joins and the one hot product cannot skew them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import count_rows, exact_money_sum
from orderlake.operators.joins import inner_join, left_join
from orderlake.operators.topk import top_k_per_group
from orderlake.sinks.targets import Target
from orderlake.sources.tables import REPORT_INPUT_CAPS, load_table_set

MOST_SOLD_TABLE = "MOST_SOLD_PRODUCTS"
ORDER_SUMMARY_TABLE = "ORDER_SUMMARY"

MOST_SOLD_INPUTS = ("order_items", "inventory_items", "products", "distribution_centers")
ORDER_SUMMARY_INPUTS = ("order_items", "inventory_items", "products")


def most_sold_products(order_items: DataFrame, inventory_items: DataFrame,
                       products: DataFrame, centers: DataFrame) -> DataFrame:
    """Units sold per (product id, product name, center name); NULL is a group value."""
    per_unit = order_items.groupBy("inventory_item_id").agg(count_rows().alias("units"))
    stock = inventory_items.select(
        F.col("id").alias("stock_id"),
        F.col("product_id").alias("stock_product_id"),
        F.col("product_distribution_center_id").alias("stock_center_id"))
    located = per_unit.join(stock, F.col("inventory_item_id") == F.col("stock_id"), "left")
    per_stock_key = located.groupBy("stock_product_id", "stock_center_id").agg(
        F.sum("units").alias("units"))
    catalog = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    sites = centers.select(F.col("id").alias("center_id"), F.col("name").alias("distribution_center"))
    named = (per_stock_key
             .join(catalog, F.col("stock_product_id") == F.col("product_id"), "left")
             .join(sites, F.col("stock_center_id") == F.col("center_id"), "left"))
    return named.groupBy("product_id", "product_name", "distribution_center").agg(
        F.sum("units").cast("long").alias("total_quantity_sold"))


def catalog_multiplicity(products: DataFrame) -> DataFrame:
    """Number of catalog rows per product id: how many rows a join to the catalog makes."""
    return (products.where(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("catalog_id"))
            .agg(count_rows().alias("catalog_rows")))


def matched_order_items(order_items: DataFrame, inventory_items: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Order items whose stock unit and catalog product are both known, one row per join row."""
    stock = inventory_items.select(F.col("id").alias("stock_id"), F.col("product_id"))
    known = inner_join(stock, catalog_multiplicity(products), "product_id", "catalog_id")
    # Each catalog row for the product is one joined row.
    expanded = known.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("catalog_rows"))))
    items = order_items.select(
        F.col("id").alias("order_item_id"), "order_id", "inventory_item_id", "created_at", "sale_price")
    return (items.join(expanded, F.col("inventory_item_id") == F.col("stock_id"))
            .select("order_item_id", "order_id", "inventory_item_id", "product_id",
                    "created_at", "sale_price"))


def order_summary(order_items: DataFrame, inventory_items: DataFrame,
                  products: DataFrame) -> DataFrame:
    """One row per order over its items with a known stock unit and catalog product."""
    stock = inventory_items.select(F.col("id").alias("stock_id"), F.col("product_id"))
    known = inner_join(stock, catalog_multiplicity(products), "product_id", "catalog_id")
    items = order_items.select("order_id", "inventory_item_id", "sale_price", "created_at")
    joined = items.join(known, F.col("inventory_item_id") == F.col("stock_id"))
    return joined.groupBy("order_id").agg(
        F.sum("catalog_rows").cast("long").alias("total_items"),
        exact_money_sum("sale_price", "catalog_rows").alias("total_amount"),
        F.countDistinct("product_id").alias("unique_products"),
        F.min("created_at").alias("first_order_date"),
        F.max("created_at").alias("last_order_date"))


def enrich_order_items(order_items: DataFrame, inventory_items: DataFrame,
                       products: DataFrame, centers: DataFrame) -> DataFrame:
    """Every order item with its catalog product and center; unmatched sides are NULL."""
    items = order_items.select(
        F.col("id").alias("order_item_id"), "order_id", "inventory_item_id", "created_at", "sale_price")
    stock = inventory_items.select(
        F.col("id").alias("stock_id"),
        F.col("product_id").alias("stock_product_id"),
        F.col("product_distribution_center_id").alias("stock_center_id"))
    catalog = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    sites = centers.select(F.col("id").alias("distribution_center_id"),
                           F.col("name").alias("distribution_center"))
    located = left_join(items, stock, "inventory_item_id", "stock_id")
    with_product = left_join(located, catalog, "stock_product_id", "product_id")
    with_center = left_join(with_product, sites, "stock_center_id", "distribution_center_id")
    return with_center.select(
        "order_item_id", "order_id", "inventory_item_id", "created_at", "sale_price",
        "product_id", "product_name", "distribution_center_id", "distribution_center")


# Ranking of the most-sold report: units descending, then product id, center name and
# product name ascending, NULL first; strings compare by code point.
def most_sold_order() -> list:
    return [F.col("total_quantity_sold").desc(), F.col("product_id").asc_nulls_first(),
            F.col("distribution_center").asc_nulls_first(),
            F.col("product_name").asc_nulls_first()]


def top_products(report: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling rows with ranks 1..k. A distributed top-k, then a k-row rank."""
    top = report.orderBy(*most_sold_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*most_sold_order())).cast("int"))
    return ranked.select("rank", "product_id", "product_name", "distribution_center",
                         "total_quantity_sold")


def top_products_per_center(report: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products within each center name (NULL is one center)."""
    order = [F.col("total_quantity_sold").desc(), F.col("product_id").asc_nulls_first(),
             F.col("product_name").asc_nulls_first()]
    ranked = top_k_per_group(report, ["distribution_center"], order, k,
                             salt_on=["product_id", "product_name"])
    return ranked.select("distribution_center", F.col("rank").cast("int"), "product_id",
                         "product_name", "total_quantity_sold")


def first_orders(summary: DataFrame, n: int = 5) -> DataFrame:
    """The n order summaries with the smallest order ids, ascending."""
    return summary.orderBy(F.col("order_id").asc_nulls_first()).limit(n)


def preview(df: DataFrame, title: str, rows: DataFrame | None = None) -> None:
    """Print a table's schema and a few rows, as each job does before publishing."""
    print(f"Schema for {title}:")
    df.printSchema()
    print(f"First rows of {title}:")
    (rows if rows is not None else df.limit(5)).show(truncate=False)


# ---- jobs over a table folder -------------------------------------------------------

def most_sold_products_at(spark: SparkSession, root: str) -> DataFrame:
    t = load_table_set(spark, root, dict.fromkeys(MOST_SOLD_INPUTS))
    return most_sold_products(t["order_items"], t["inventory_items"], t["products"],
                              t["distribution_centers"])


def most_sold_products_capped_at(spark: SparkSession, root: str) -> DataFrame:
    caps = {name: REPORT_INPUT_CAPS[name] for name in MOST_SOLD_INPUTS}
    t = load_table_set(spark, root, caps)
    return most_sold_products(t["order_items"], t["inventory_items"], t["products"],
                              t["distribution_centers"])


def order_summary_at(spark: SparkSession, root: str) -> DataFrame:
    t = load_table_set(spark, root, dict.fromkeys(ORDER_SUMMARY_INPUTS))
    return order_summary(t["order_items"], t["inventory_items"], t["products"])


def order_summary_capped_at(spark: SparkSession, root: str) -> DataFrame:
    caps = {name: REPORT_INPUT_CAPS[name] for name in ORDER_SUMMARY_INPUTS}
    t = load_table_set(spark, root, caps)
    return order_summary(t["order_items"], t["inventory_items"], t["products"])


def enrich_order_items_at(spark: SparkSession, root: str) -> DataFrame:
    t = load_table_set(spark, root, dict.fromkeys(MOST_SOLD_INPUTS))
    return enrich_order_items(t["order_items"], t["inventory_items"], t["products"],
                              t["distribution_centers"])


def matched_order_items_at(spark: SparkSession, root: str) -> DataFrame:
    t = load_table_set(spark, root, dict.fromkeys(ORDER_SUMMARY_INPUTS))
    return matched_order_items(t["order_items"], t["inventory_items"], t["products"])


def top_products_at(spark: SparkSession, root: str) -> DataFrame:
    return top_products(most_sold_products_at(spark, root), 5)


def top_products_per_center_at(spark: SparkSession, root: str) -> DataFrame:
    return top_products_per_center(most_sold_products_at(spark, root), 3)


def table_preview_at(spark: SparkSession, root: str) -> DataFrame:
    summary = order_summary_at(spark, root)
    rows = first_orders(summary, 5)
    preview(summary, ORDER_SUMMARY_TABLE, rows)
    return rows


def publish_most_sold_products(spark: SparkSession, root: str, target: Target,
                               caps: dict[str, int | None] | None = None,
                               show: bool = True) -> DataFrame:
    """Read the four inputs (a missing one stops the job, naming it), build the report,
    show its schema and five best sellers, and replace MOST_SOLD_PRODUCTS."""
    caps = caps if caps is not None else dict.fromkeys(MOST_SOLD_INPUTS)
    t = load_table_set(spark, root, caps)
    report = most_sold_products(t["order_items"], t["inventory_items"], t["products"],
                                t["distribution_centers"])
    return _show_and_publish(report, target, MOST_SOLD_TABLE, lambda r: top_products(r, 5), show)


def publish_order_summary(spark: SparkSession, root: str, target: Target,
                          caps: dict[str, int | None] | None = None,
                          show: bool = True) -> DataFrame:
    """Read the three inputs, build the summary, show its schema and first five orders,
    and replace ORDER_SUMMARY."""
    caps = caps if caps is not None else dict.fromkeys(ORDER_SUMMARY_INPUTS)
    t = load_table_set(spark, root, caps)
    summary = order_summary(t["order_items"], t["inventory_items"], t["products"])
    return _show_and_publish(summary, target, ORDER_SUMMARY_TABLE, lambda r: first_orders(r, 5), show)


def _show_and_publish(report: DataFrame, target: Target, table: str, head, show: bool) -> DataFrame:
    """Preview, then replace the table. With a preview the report is kept on the
    executors (spilling to disk) so it is computed once, not once per action."""
    if not show:
        target.write(report, table, "overwrite")
        return report
    kept = report.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        preview(kept, table, head(kept))
        target.write(kept, table, "overwrite")
    finally:
        kept.unpersist()
    return report


# ---- expected-result SQL (DuckDB, tables registered as views under their names) -----------

MOST_SOLD_PRODUCTS_SQL = """
SELECT p.id AS product_id, p.name AS product_name, dc.name AS distribution_center,
       COUNT(*) AS total_quantity_sold
FROM order_items oi
LEFT JOIN inventory_items inv ON oi.inventory_item_id = inv.id
LEFT JOIN products p ON inv.product_id = p.id
LEFT JOIN distribution_centers dc ON inv.product_distribution_center_id = dc.id
GROUP BY p.id, p.name, dc.name
"""

MOST_SOLD_PRODUCTS_CAPPED_SQL = """
WITH oi AS (SELECT * FROM order_items LIMIT 50000),
     inv AS (SELECT * FROM inventory_items LIMIT 20000)
SELECT p.id AS product_id, p.name AS product_name, dc.name AS distribution_center,
       COUNT(*) AS total_quantity_sold
FROM oi
LEFT JOIN inv ON oi.inventory_item_id = inv.id
LEFT JOIN products p ON inv.product_id = p.id
LEFT JOIN distribution_centers dc ON inv.product_distribution_center_id = dc.id
GROUP BY p.id, p.name, dc.name
"""

ORDER_SUMMARY_SQL = """
SELECT oi.order_id, COUNT(*) AS total_items,
       CAST(SUM(CAST(oi.sale_price AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       COUNT(DISTINCT inv.product_id) AS unique_products,
       MIN(oi.created_at) AS first_order_date, MAX(oi.created_at) AS last_order_date
FROM order_items oi
JOIN inventory_items inv ON oi.inventory_item_id = inv.id
JOIN products p ON inv.product_id = p.id
GROUP BY oi.order_id
"""

ORDER_SUMMARY_CAPPED_SQL = """
WITH oi AS (SELECT * FROM order_items LIMIT 50000),
     inv AS (SELECT * FROM inventory_items LIMIT 20000)
SELECT oi.order_id, COUNT(*) AS total_items,
       CAST(SUM(CAST(oi.sale_price AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       COUNT(DISTINCT inv.product_id) AS unique_products,
       MIN(oi.created_at) AS first_order_date, MAX(oi.created_at) AS last_order_date
FROM oi
JOIN inv ON oi.inventory_item_id = inv.id
JOIN products p ON inv.product_id = p.id
GROUP BY oi.order_id
"""

ENRICH_ORDER_ITEMS_SQL = """
SELECT oi.id AS order_item_id, oi.order_id, oi.inventory_item_id, oi.created_at, oi.sale_price,
       p.id AS product_id, p.name AS product_name,
       dc.id AS distribution_center_id, dc.name AS distribution_center
FROM order_items oi
LEFT JOIN inventory_items inv ON oi.inventory_item_id = inv.id
LEFT JOIN products p ON inv.product_id = p.id
LEFT JOIN distribution_centers dc ON inv.product_distribution_center_id = dc.id
"""

MATCHED_ORDER_ITEMS_SQL = """
SELECT oi.id AS order_item_id, oi.order_id, oi.inventory_item_id, inv.product_id,
       oi.created_at, oi.sale_price
FROM order_items oi
JOIN inventory_items inv ON oi.inventory_item_id = inv.id
JOIN products p ON inv.product_id = p.id
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_quantity_sold DESC, product_id ASC NULLS FIRST,
           distribution_center ASC NULLS FIRST, product_name ASC NULLS FIRST) AS INTEGER) AS rank,
       product_id, product_name, distribution_center, total_quantity_sold
FROM ({MOST_SOLD_PRODUCTS_SQL}) r
ORDER BY rank LIMIT 5
"""

TOP_PRODUCTS_PER_CENTER_SQL = f"""
SELECT distribution_center, rank, product_id, product_name, total_quantity_sold FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY distribution_center
             ORDER BY total_quantity_sold DESC, product_id ASC NULLS FIRST,
                      product_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM ({MOST_SOLD_PRODUCTS_SQL}) r) t
WHERE rank <= 3
"""

TABLE_PREVIEW_SQL = f"""
SELECT * FROM ({ORDER_SUMMARY_SQL}) s ORDER BY order_id LIMIT 5
"""
