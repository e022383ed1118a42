"""Incremental maintenance: merge deliveries instead of rebuilding whole tables.

Tables kept up to date this way are stored as Parquet in hash buckets of their key
(``bucket = pmod(xxhash64(key), buckets)``, one folder per bucket). A delivery only
rewrites the buckets holding keys it touches, with Spark's dynamic partition
overwrite, so the cost of a merge follows the size of the delivery, not of the table.

* ``upsert_current_items``: a delivery of order-item exports merged into the
  current-state table by item id; the later export wins, so merging the same or an
  older delivery again changes nothing.
* ``update_order_summary``: the delivery is added to the stored order items under its
  own name, and only the orders it touches are recomputed. Running the same delivery
  again adds nothing. A corrected one replaces the first version, and the orders that
  only the first version held are recomputed too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.history import latest_per_key
from orderlake.plans.deliveries import Deliveries
from orderlake.plans.reports import order_summary
from orderlake.session import checkpoint_root

BUCKET = "bucket"
ITEMS = "ORDER_ITEMS"
TOUCHED = "TOUCHED_ORDERS"
DEFAULT_BUCKETS = 64


class BucketedTable:
    """A Parquet table in hash buckets of one key column; rows without a key don't belong in it."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def bucket_of(self, column: str | None = None):
        return F.pmod(F.xxhash64(F.col(column or self.key)), F.lit(self.buckets)).cast("int")

    def write_all(self, df: DataFrame) -> None:
        (df.withColumn(BUCKET, self.bucket_of()).write.mode("overwrite")
         .partitionBy(BUCKET).parquet(self.path))

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path)
        if buckets is not None:
            df = df.where(F.col(BUCKET).isin(buckets))
        return df.where(F.col(self.key).isNotNull()).drop(BUCKET)

    def replace_buckets(self, df: DataFrame, buckets: list[int]) -> None:
        """Replace the given buckets by ``df``, which holds all their rows; the others stay untouched.

        ``df`` may be computed from this table; it is checkpointed first so the write
        never reads the files it replaces. A row without a key stands in each bucket, since
        Spark would leave one alone for which there are no rows.
        """
        checkpoint_root(self.spark)
        marks = self.spark.createDataFrame([(b,) for b in buckets], f"{BUCKET} int")
        staged = df.withColumn(BUCKET, self.bucket_of()).unionByName(marks, allowMissingColumns=True).checkpoint()
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))

    def touched_buckets(self, keys: DataFrame, column: str | None = None) -> list[int]:
        """Buckets holding the given keys (at most ``buckets`` values)."""
        rows = keys.select(self.bucket_of(column).alias("b")).distinct().collect()
        return sorted(r.b for r in rows)


def upsert_current_items(target: BucketedTable, delivery: DataFrame) -> None:
    """Merge a delivery of exports into the current-state table keyed by item id."""
    latest = latest_per_key(delivery, "id", "exported_at")
    buckets = target.touched_buckets(latest)
    if not buckets:
        return
    merged = latest_per_key(target.read(buckets).unionByName(latest), "id", "exported_at")
    target.replace_buckets(merged, buckets)


def store_items(items: Deliveries, delivery: DataFrame, name: str) -> None:
    """Store order items under a delivery's name, with the orders that any version of it has touched."""
    touched = delivery.select("order_id")
    if items.has(name):
        touched = touched.unionByName(items.read(TOUCHED, [name]))
    items.store(name, {ITEMS: delivery, TOUCHED: touched.distinct()})


def update_order_summary(summary: BucketedTable, items: Deliveries, delivery: DataFrame,
                         name: str, inventory_items: DataFrame, products: DataFrame) -> None:
    """Store the delivery under its ``name`` and recompute only the orders it touches.

    If a run stops after the delivery is stored, running it again still finds every order to recompute.
    """
    store_items(items, delivery, name)
    touched_orders = items.read(TOUCHED, [name])
    buckets = summary.touched_buckets(touched_orders, "order_id")
    if not buckets:
        return
    touched_items = items.read(ITEMS).join(touched_orders, "order_id", "left_semi")
    recomputed = order_summary(touched_items, inventory_items, products)
    kept = summary.read(buckets).join(touched_orders, "order_id", "left_anti")
    summary.replace_buckets(kept.unionByName(recomputed), buckets)
