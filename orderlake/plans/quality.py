"""Data-quality checks: repeated keys, broken references, untraceable items, odd prices
and shared names.

These run over whole tables, as the report inputs arrive, to explain report numbers:
repeated ids multiply joined rows, dangling references become NULL groups in the
most-sold report and vanish from the order summary, and centers sharing a name merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import count_rows
from orderlake.operators.joins import left_join
from orderlake.plans.history import current_order_items
from orderlake.sources.tables import read_table, read_tables

# The key column of each retail table.
TABLE_KEYS = (
    ("distribution_centers", "id"),
    ("products", "id"),
    ("inventory_items", "id"),
    ("order_items", "id"),
    ("shop_orders", "order_id"),
    ("shoppers", "id"),
)

# Every id link between the retail tables: (child table, column, parent table, column).
TABLE_LINKS = (
    ("order_items", "inventory_item_id", "inventory_items", "id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "user_id", "shoppers", "id"),
    ("order_items", "product_id", "products", "id"),
    ("inventory_items", "product_id", "products", "id"),
    ("inventory_items", "product_distribution_center_id", "distribution_centers", "id"),
    ("products", "distribution_center_id", "distribution_centers", "id"),
    ("shop_orders", "user_id", "shoppers", "id"),
)


def _total(values: Column) -> Column:
    """The sum as a whole number, 0 where there is nothing to add."""
    return F.coalesce(F.sum(values), F.lit(0)).cast("long")


def key_profile(df: DataFrame, key: str, label: str) -> DataFrame:
    """rows, distinct keys, repeated keys, exact repeats and conflicting keys of one key.

    Rows are first reduced to distinct rows with their multiplicity (a partial
    aggregate), then to one row per key; no key's rows are ever gathered in a list.
    """
    distinct_rows = df.groupBy(*df.columns).agg(count_rows().alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("_rows"), count_rows().alias("_versions"))
    return per_key.agg(
        _total(F.col("_rows")).alias("rows"),
        F.count(F.col(key)).alias("distinct_keys"),
        _total(F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), 1)).alias("repeated_keys"),
        _total(F.col("_rows") - F.col("_versions")).alias("exact_repeats"),
        _total(F.when(F.col(key).isNotNull() & (F.col("_versions") > 1), 1)).alias("conflicting_keys"),
    ).select(F.lit(label).alias("key_column"), "*")


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [key_profile(tables[t], k, f"{t}.{k}") for t, k in TABLE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def link_profile(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                 label: str) -> DataFrame:
    """child rows, NULL references, dangling references and dangling values of one link."""
    refs = child.groupBy(F.col(child_col).alias("_ref")).agg(count_rows().alias("_n"))
    parents = parent.select(F.col(parent_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    checked = left_join(refs, parents, "_ref", "_key")
    dangling = F.col("_ref").isNotNull() & F.col("_key").isNull()
    return checked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_refs"),
        F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_refs"),
        _total(F.when(dangling, 1)).alias("orphan_values"),
    ).select(F.lit(label).alias("link"), "*")


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [link_profile(tables[c], cc, tables[p], pc, f"{c}.{cc} -> {p}.{pc}")
             for c, cc, p, pc in TABLE_LINKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_order_items(order_items: DataFrame, inventory_items: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Current items that cannot be traced to a known stock unit and catalog product."""
    items = current_order_items(order_items, ["order_id", "inventory_item_id"]).select(
        F.col("id").alias("order_item_id"), "order_id", "inventory_item_id")
    stock = inventory_items.groupBy(F.col("id").alias("stock_id")).agg(
        F.first("product_id", ignorenulls=True).alias("product_id"))
    catalog = products.select(F.col("id").alias("catalog_id")).where(
        F.col("catalog_id").isNotNull()).distinct()
    traced = left_join(left_join(items, stock, "inventory_item_id", "stock_id"), catalog, "product_id", "catalog_id")
    problem = (F.when(F.col("inventory_item_id").isNull(), "no_stock_ref")
               .when(F.col("stock_id").isNull(), "unknown_stock")
               .when(F.col("product_id").isNull(), "no_product_ref")
               .when(F.col("catalog_id").isNull(), "unknown_product"))
    return (traced.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("order_item_id", "order_id", "inventory_item_id", "product_id", "problem"))


def sale_price_anomalies(order_items: DataFrame, products: DataFrame) -> DataFrame:
    items = current_order_items(order_items, ["order_id", "product_id", "sale_price"])
    list_price = products.groupBy(F.col("id").alias("catalog_id")).agg(
        F.max("retail_price").alias("retail_price"))
    priced = left_join(items, list_price, "product_id", "catalog_id")
    anomaly = (F.when(F.col("sale_price").isNull(), "missing")
               .when(F.col("sale_price") < 0, "negative")
               .when(F.col("sale_price") == 0, "zero")
               .when(F.col("retail_price").isNotNull() & (F.col("sale_price") > F.col("retail_price")),
                     "above_retail"))
    return (priced.withColumn("anomaly", anomaly).where(F.col("anomaly").isNotNull())
            .select(F.col("id").alias("order_item_id"), "order_id", "product_id", "sale_price",
                    "retail_price", "anomaly"))


def order_header_item_reconcile(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose header item count disagrees with their items, or that lack a header
    or items. Item count: distinct item ids of the order, all statuses and exports."""
    headers = shop_orders.groupBy(F.col("order_id").alias("header_order_id")).agg(
        F.first("num_of_item").alias("header_items"))
    items = order_items.groupBy(F.col("order_id").alias("item_order_id")).agg(
        F.countDistinct("id").alias("item_count"))
    both = headers.join(items, F.col("header_order_id") == F.col("item_order_id"), "full_outer")
    issue = (F.when(F.col("header_order_id").isNull(), "no_header")
             .when(F.col("item_order_id").isNull(), "no_items")
             .when(~F.col("header_items").eqNullSafe(F.col("item_count")), "count_mismatch"))
    return (both.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select(F.coalesce("header_order_id", "item_order_id").alias("order_id"),
                    F.col("header_items").cast("int").alias("header_items"),
                    F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"),
                    "issue"))


def shared_names(df: DataFrame, entity: str) -> DataFrame:
    """Names carried by two or more distinct ids, with the ids in ascending order."""
    pairs = df.select("id", "name").where(F.col("name").isNotNull() & F.col("id").isNotNull()).distinct()
    grouped = pairs.groupBy("name").agg(
        F.array_sort(F.collect_list(F.col("id").cast("long"))).alias("ids"))
    return (grouped.withColumn("id_count", F.size("ids")).where(F.col("id_count") >= 2)
            .select(F.lit(entity).alias("entity"), "name", "ids", "id_count"))


def name_collisions(products: DataFrame, centers: DataFrame) -> DataFrame:
    return shared_names(products, "product").unionByName(shared_names(centers, "center"))


# ---- jobs over a table folder --------------------------------------------------------

def duplicate_key_report_at(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_report(read_tables(spark, root, [t for t, _ in TABLE_KEYS]))


def referential_integrity_report_at(spark: SparkSession, root: str) -> DataFrame:
    names = sorted({t for link in TABLE_LINKS for t in (link[0], link[2])})
    return referential_integrity_report(read_tables(spark, root, names))


def orphan_order_items_at(spark: SparkSession, root: str) -> DataFrame:
    return orphan_order_items(read_table(spark, root, "order_items"),
                              read_table(spark, root, "inventory_items"),
                              read_table(spark, root, "products"))


def sale_price_anomalies_at(spark: SparkSession, root: str) -> DataFrame:
    return sale_price_anomalies(read_table(spark, root, "order_items"),
                                read_table(spark, root, "products"))


def order_header_item_reconcile_at(spark: SparkSession, root: str) -> DataFrame:
    return order_header_item_reconcile(read_table(spark, root, "shop_orders"),
                                       read_table(spark, root, "order_items"))


def name_collisions_at(spark: SparkSession, root: str) -> DataFrame:
    return name_collisions(read_table(spark, root, "products"),
                           read_table(spark, root, "distribution_centers"))


# ---- expected-result SQL (DuckDB) ----------------------------------------------------------

def _key_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}.{key}' AS key_column,
       (SELECT COUNT(*) FROM {table}) AS rows,
       (SELECT COUNT(DISTINCT {key}) FROM {table}) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_keys,
       (SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))
         AS exact_repeats,
       (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                              WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
         AS conflicting_keys
"""


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(_key_sql(t, k) for t, k in TABLE_KEYS)


def _link_sql(child: str, cc: str, parent: str, pc: str) -> str:
    return f"""
SELECT '{child}.{cc} -> {parent}.{pc}' AS link, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.{cc} IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN
                        (SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)) AS orphan_refs,
       COUNT(DISTINCT c.{cc}) FILTER (WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN
                        (SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)) AS orphan_values
FROM {child} c
"""


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(_link_sql(*link) for link in TABLE_LINKS)

_CURRENT = """
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY exported_at DESC) AS rn FROM order_items)
  WHERE rn = 1)
"""

ORPHAN_ORDER_ITEMS_SQL = f"""
WITH {_CURRENT},
inv AS (SELECT id, ANY_VALUE(product_id) AS product_id FROM inventory_items GROUP BY id),
j AS (SELECT cur.id AS order_item_id, cur.order_id, cur.inventory_item_id, inv.product_id,
             CASE WHEN cur.inventory_item_id IS NULL THEN 'no_stock_ref'
                  WHEN inv.id IS NULL THEN 'unknown_stock'
                  WHEN inv.product_id IS NULL THEN 'no_product_ref'
                  WHEN inv.product_id NOT IN (SELECT id FROM products) THEN 'unknown_product'
             END AS problem
      FROM cur LEFT JOIN inv ON cur.inventory_item_id = inv.id)
SELECT * FROM j WHERE problem IS NOT NULL
"""

SALE_PRICE_ANOMALIES_SQL = f"""
WITH {_CURRENT},
lp AS (SELECT id, MAX(retail_price) AS retail_price FROM products GROUP BY id),
j AS (SELECT cur.id AS order_item_id, cur.order_id, cur.product_id, cur.sale_price, lp.retail_price,
             CASE WHEN cur.sale_price IS NULL THEN 'missing'
                  WHEN cur.sale_price < 0 THEN 'negative'
                  WHEN cur.sale_price = 0 THEN 'zero'
                  WHEN lp.retail_price IS NOT NULL AND cur.sale_price > lp.retail_price THEN 'above_retail'
             END AS anomaly
      FROM cur LEFT JOIN lp ON cur.product_id = lp.id)
SELECT * FROM j WHERE anomaly IS NOT NULL
"""

NAME_COLLISIONS_SQL = """
SELECT 'product' AS entity, name, LIST(DISTINCT id ORDER BY id) AS ids,
       CAST(COUNT(DISTINCT id) AS INTEGER) AS id_count
FROM products WHERE name IS NOT NULL GROUP BY name HAVING COUNT(DISTINCT id) >= 2
UNION ALL
SELECT 'center' AS entity, name, LIST(DISTINCT CAST(id AS BIGINT) ORDER BY CAST(id AS BIGINT)) AS ids,
       CAST(COUNT(DISTINCT id) AS INTEGER) AS id_count
FROM distribution_centers WHERE name IS NOT NULL GROUP BY name HAVING COUNT(DISTINCT id) >= 2
"""

ORDER_HEADER_ITEM_RECONCILE_SQL = """
WITH h AS (SELECT order_id, ANY_VALUE(num_of_item) AS header_items FROM shop_orders GROUP BY 1),
i AS (SELECT order_id, COUNT(DISTINCT id) AS item_count FROM order_items GROUP BY 1),
j AS (SELECT COALESCE(h.order_id, i.order_id) AS order_id, h.header_items,
             COALESCE(i.item_count, 0) AS item_count,
             CASE WHEN h.order_id IS NULL THEN 'no_header'
                  WHEN i.order_id IS NULL THEN 'no_items'
                  WHEN h.header_items IS DISTINCT FROM i.item_count THEN 'count_mismatch' END AS issue
      FROM h FULL OUTER JOIN i ON h.order_id = i.order_id)
SELECT * FROM j WHERE issue IS NOT NULL
"""
