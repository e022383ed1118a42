"""Structured Streaming versions of the reports and loaders.

Order-item exports arrive as files in a folder; each job reads them with Spark's file
stream source and keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off and no input file is counted twice.

Two sink patterns are used:

* **Partial aggregates, merged on read** (most-sold, order summary, first exports): each
  micro-batch aggregates its own rows and writes the result to ``<sink>/batch_id=N``,
  replacing that folder. A batch replayed after a failure has the same id and the same
  input files, so it overwrites its earlier attempt: the sink is exactly-once without
  any state proportional to the data. Readers merge the partials with one aggregate;
  ``compact_partials`` folds many small batches into one when needed.
* **Spark's own stateful operators**, for lateness-bounded semantics: ``dropDuplicates``
  with a watermark remembers the item ids already counted, and windowed aggregation
  closes each hour once the watermark passes it and drops rows that arrive later.
  Their state lives in the checkpoint and is evicted as the watermark advances.

Jobs whose answer must not depend on arrival order (every item counted once, however
late) use the first pattern, since a watermark drops rows that arrive out of order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlake.functions.columns import cents, wall_seconds
from orderlake.operators.joins import inner_join, left_join
from orderlake.plans.reports import catalog_multiplicity, most_sold_products

PARTIAL_COLUMN = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def keyed_dimension(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """A static table hash-partitioned by its join key and kept on the executors.

    Every micro-batch joins to it; because its partitioning is known, only the
    batch's rows are shuffled to meet it, instead of the whole table once per batch.
    Lost blocks are recomputed from the source.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).persist(StorageLevel.MEMORY_AND_DISK)


def start_batch_aggregate(stream: DataFrame, aggregate, sink: str, checkpoint: str,
                          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``aggregate`` (a function of one micro-batch DataFrame) on every micro-batch
    and store each result as ``<sink>/batch_id=N``, replacing any earlier attempt."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(f"{sink}/{PARTIAL_COLUMN}={batch_id}")

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_partials(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop(PARTIAL_COLUMN)


def compact_partials(spark: SparkSession, sink: str, compacted: str, merge) -> None:
    """Fold all partials of ``sink`` into one table with ``merge`` (the read-side merge)."""
    merge(read_partials(spark, sink)).write.mode("overwrite").parquet(compacted)


# ---- most-sold report ----------------------------------------------------------------

def start_most_sold_stream(stream: DataFrame, inventory_items: DataFrame, products: DataFrame,
                           centers: DataFrame, sink: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch most-sold counts. Counting is additive over disjoint sets of
    order-item rows, so summing the batch reports gives the report over the whole
    stream, late rows included."""
    stock = keyed_dimension(inventory_items.select("id", "product_id", "product_distribution_center_id"), "id")
    return start_batch_aggregate(
        stream, lambda batch: most_sold_products(batch, stock, products, centers),
        sink, checkpoint, trigger)


def merge_most_sold(partials: DataFrame) -> DataFrame:
    return partials.groupBy("product_id", "product_name", "distribution_center").agg(
        F.sum("total_quantity_sold").cast("long").alias("total_quantity_sold"))


def read_most_sold(spark: SparkSession, sink: str) -> DataFrame:
    return merge_most_sold(read_partials(spark, sink))


# ---- order summary -------------------------------------------------------------------

def known_stock(inventory_items: DataFrame, products: DataFrame) -> DataFrame:
    """Stock units whose product is in the catalog, with the catalog rows per product."""
    stock = inventory_items.select(F.col("id").alias("stock_id"), "product_id")
    return inner_join(stock, catalog_multiplicity(products), "product_id", "catalog_id")


def order_summary_partial(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Per (order, product) partial sums of one batch's matched rows.

    The distinct-product count is not additive across batches, so partials keep the
    product in the key; the merge counts products once per order.
    """
    items = batch.select("order_id", "inventory_item_id", "sale_price", "created_at")
    joined = items.join(known, F.col("inventory_item_id") == F.col("stock_id"))
    return joined.groupBy("order_id", "product_id").agg(
        F.sum("catalog_rows").cast("long").alias("items"),
        F.sum(cents("sale_price") * F.col("catalog_rows")).alias("amount_cents"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"))


def start_order_summary_stream(stream: DataFrame, inventory_items: DataFrame, products: DataFrame,
                               sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    known = keyed_dimension(known_stock(inventory_items, products), "stock_id")
    return start_batch_aggregate(stream, lambda batch: order_summary_partial(batch, known),
                                 sink, checkpoint, trigger)


def merge_order_summary(partials: DataFrame) -> DataFrame:
    per_product = partials.groupBy("order_id", "product_id").agg(
        F.sum("items").alias("items"), F.sum("amount_cents").alias("amount_cents"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"))
    return per_product.groupBy("order_id").agg(
        F.sum("items").cast("long").alias("total_items"),
        (F.sum("amount_cents") / 100.0).alias("total_amount"),
        F.count("product_id").alias("unique_products"),
        F.min("first_at").alias("first_order_date"),
        F.max("last_at").alias("last_order_date"))


def read_order_summary(spark: SparkSession, sink: str) -> DataFrame:
    return merge_order_summary(read_partials(spark, sink))


# ---- daily units per center, each item counted once ----------------------------------

def first_arrivals(stream: DataFrame, lateness: str = "31 days") -> DataFrame:
    """Each order item once, on its first arrival, for streams in export order.

    Seen item ids are kept in the stream's state until the watermark (latest creation
    time seen minus ``lateness``) passes their creation time; later re-exports are
    dropped. Exports arriving out of order by more than ``lateness`` are dropped too,
    which is what the lateness-bounded jobs want.
    """
    return (with_event_time(stream).withWatermark("event_time", lateness)
            .dropDuplicates(["id", "event_time"]))


def with_event_time(stream: DataFrame, column: str = "created_at") -> DataFrame:
    """Watermarks need a zoned timestamp: the instant whose UTC wall time equals the
    wall time of ``column``, so hours and lateness never depend on the session zone."""
    return stream.withColumn("event_time", F.timestamp_seconds(wall_seconds(column)))


def wall_time_of(instant) -> Column:
    """The UTC wall time of an instant, as a timestamp without zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)


def first_exports(rows: DataFrame) -> DataFrame:
    """Per item id: its earliest export with that export's stock unit and creation time.

    Applied to each micro-batch and again to the union of the batches' results, it
    gives every item's first export whatever order the exports arrive in.
    """
    return rows.groupBy("id").agg(
        F.min("exported_at").alias("exported_at"),
        F.min_by("inventory_item_id", "exported_at").alias("inventory_item_id"),
        F.min_by("created_at", "exported_at").alias("created_at"))


def stock_centers_by_id(inventory_items: DataFrame) -> DataFrame:
    """One row per stock unit with its center."""
    return inventory_items.groupBy(F.col("id").alias("stock_id")).agg(
        F.first("product_distribution_center_id", ignorenulls=True).alias("center_id"))


def start_daily_units_stream(stream: DataFrame, sink: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Remember every item's first export, across micro-batches and restarts.

    Each batch stores its items' earliest exports (one row per item of the batch);
    ``read_daily_units`` merges them, so an item counts once, in its creation day and
    at the center of its first export's stock unit, however late or out of order its
    exports arrive.
    """
    rows = stream.select("id", "inventory_item_id", "created_at", "exported_at")
    return start_batch_aggregate(rows, first_exports, sink, checkpoint, trigger)


def read_daily_units(spark: SparkSession, sink: str, inventory_items: DataFrame) -> DataFrame:
    items = first_exports(read_partials(spark, sink))
    located = left_join(items, stock_centers_by_id(inventory_items), "inventory_item_id", "stock_id")
    return (located.groupBy("center_id", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("units")))


# ---- hourly units with a lateness allowance ------------------------------------------

def hourly_units(stream: DataFrame, inventory_items: DataFrame, allowance: str = "48 hours") -> DataFrame:
    """Items per center and creation hour, each item once.

    An hour closes when the watermark (latest creation time seen minus ``allowance``)
    passes its end; it is then emitted once, and rows arriving for it later are dropped.
    With the de-duplication in front, Spark treats a row as late by the watermark of the
    previous micro-batch, so a row is dropped once it is older than the allowance by
    the time two further batches have moved the watermark.
    """
    centers = keyed_dimension(stock_centers_by_id(inventory_items), "stock_id")
    arrivals = first_arrivals(stream.select("id", "inventory_item_id", "created_at"), allowance)
    located = left_join(arrivals, centers, "inventory_item_id", "stock_id")
    return (located.groupBy(F.window("event_time", "1 hour").alias("hour"), "center_id")
            .agg(F.count(F.lit(1)).alias("units"))
            .select("center_id", wall_time_of(F.col("hour.start")).alias("hour_start"),
                    wall_time_of(F.col("hour.end")).alias("hour_end"), "units"))


def start_hourly_units_stream(stream: DataFrame, inventory_items: DataFrame, sink: str,
                              checkpoint: str, allowance: str = "48 hours",
                              trigger: dict | None = None) -> StreamingQuery:
    """Closed hours go to a Parquet sink, whose commit log makes the output exactly-once."""
    writer = (hourly_units(stream, inventory_items, allowance).writeStream
              .outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# ---- plain copy ----------------------------------------------------------------------

def start_copy_stream(stream: DataFrame, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append every input row to a Parquet table exactly once, across stops and restarts.

    The checkpoint records which files each micro-batch read; the sink's own commit log
    records which batches were written, so a batch interrupted mid-write is redone and
    readers never see its partial files.
    """
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
