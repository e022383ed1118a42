"""Reading the retail tables from a folder of Parquet tables.

A table folder holds one ``<name>.parquet`` file or folder per entity. Readers add no
columns and apply no filters of their own, so Catalyst prunes columns and pushes
filters into the Parquet scan for each query.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from orderlake.operators.caps import first_rows

# The entities of the retail data set.
RETAIL_TABLES = (
    "distribution_centers",
    "products",
    "inventory_items",
    "order_items",
    "shop_orders",
    "shoppers",
    "folder_entries",
    "order_item_lines",
)

# The inputs of the two reports and the caps they run with in production: order items
# cut to 50,000 rows and inventory to 20,000, before any join.
REPORT_INPUT_CAPS = {
    "order_items": 50_000,
    "inventory_items": 20_000,
    "products": None,
    "distribution_centers": None,
}


class MissingInputError(FileNotFoundError):
    """A required input table does not exist."""

    def __init__(self, name: str, path: str):
        super().__init__(f"required input '{name}' not found at {path}")
        self.name = name
        self.path = path


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; a missing table raises ``MissingInputError`` naming it."""
    path = table_path(root, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(name, path) from exc
        raise


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables in the given order, failing on the first missing one."""
    return {name: read_table(spark, root, name) for name in names}


def load_table_set(spark: SparkSession, root: str,
                   caps: Mapping[str, int | None]) -> dict[str, DataFrame]:
    """Read a named set of tables, each cut to its first ``cap`` rows in stored order.

    A cap of ``None`` keeps every row and 0 keeps none. Any missing table cancels the
    whole set with ``MissingInputError`` naming the first one missing.
    """
    tables = read_tables(spark, root, caps.keys())
    return {name: first_rows(df, caps[name]) for name, df in tables.items()}


def table_set_counts(spark: SparkSession, root: str,
                     caps: Mapping[str, int | None] | None = None) -> DataFrame:
    """Row count of every table of a capped input set, one row per table."""
    caps = REPORT_INPUT_CAPS if caps is None else caps
    tables = load_table_set(spark, root, caps)
    counts = None
    from pyspark.sql import functions as F

    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def load_table_set_at(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the report inputs under the production report caps."""
    return table_set_counts(spark, root, REPORT_INPUT_CAPS)


# ---- expected-result SQL (DuckDB; LIMIT without ORDER BY keeps stored order) ---------------

LOAD_TABLE_SET_SQL = """
SELECT 'order_items' AS table_name, COUNT(*) AS row_count FROM (SELECT * FROM order_items LIMIT 50000)
UNION ALL SELECT 'inventory_items', COUNT(*) FROM (SELECT * FROM inventory_items LIMIT 20000)
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'distribution_centers', COUNT(*) FROM distribution_centers
"""
