"""Load jobs: delivered CSV files into published base tables, and the full refresh.

* ``load_csv_to_table``  – one headered CSV file, types inferred, optional row cap,
  replacing the published table; a missing file is reported as skipped.
* ``load_manifest``      – a list of (file, table, cap) loaded in order; a missing or
  failing entry is recorded and the rest still load.
* ``append_typed_centers`` – the centers file into a declared, typed table that is
  created when absent and appended to on every run.
* ``publish_report_from_files`` – one report built on the delivered files; if one that it
  needs is missing, the report is skipped and keeps its rows.
* ``refresh_warehouse``  – take the ``cleaned_`` files lying directly in the delivery
  folder, publish the four base tables and then both reports, recording each finished
  step so a stopped run can be resumed without loading anything twice.
* ``record_status``, ``last_status`` – what became of each table, for later runs to read.

Status tables have one row per manifest entry or step: they describe the run, not the
data, and are the only rows built on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from orderlake.operators.caps import first_rows
from orderlake.plans.reports import (MOST_SOLD_TABLE, ORDER_SUMMARY_TABLE, first_orders,
                                     most_sold_products, order_summary, preview, top_products)
from orderlake.sinks.export import export_csv, read_export
from orderlake.sinks.targets import FolderTarget, Target
from orderlake.sources.files import list_files, path_exists, read_csv, select_files
from orderlake.sources.tables import read_table
from orderlake.session import work_folder

STATUS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("status", StringType(), False),
    StructField("rows_loaded", LongType(), True),
])

# The base tables of the warehouse and the delivered files they load from.
BASE_TABLE_FILES = (
    ("cleaned_distribution_centers.csv", "DISTRIBUTION_CENTERS"),
    ("cleaned_products.csv", "PRODUCTS"),
    ("cleaned_inventory_items.csv", "INVENTORY_ITEMS"),
    ("cleaned_order_items.csv", "ORDER_ITEMS"),
)
REFRESH_TABLES = tuple(t for _, t in BASE_TABLE_FILES) + (MOST_SOLD_TABLE, ORDER_SUMMARY_TABLE)

# What each report is built from, in the order of its arguments, and the rows to show of it.
REPORTS = {
    MOST_SOLD_TABLE: (("cleaned_order_items.csv", "cleaned_inventory_items.csv", "cleaned_products.csv",
                       "cleaned_distribution_centers.csv"), most_sold_products, top_products),
    ORDER_SUMMARY_TABLE: (("cleaned_order_items.csv", "cleaned_inventory_items.csv", "cleaned_products.csv"),
                          order_summary, first_orders),
}
STATUS_TABLE = "LOAD_STATUS"

# The declared centers table: name holds at most 100 characters.
CENTERS_TABLE = "DISTRIBUTION_CENTERS"
CENTERS_SCHEMA = StructType([
    StructField("id", IntegerType(), True),
    StructField("name", StringType(), True),
    StructField("latitude", DoubleType(), True),
    StructField("longitude", DoubleType(), True),
])
CENTERS_MAX_LENGTHS = {"name": 100}


@dataclass(frozen=True)
class ManifestEntry:
    file_name: str
    table: str
    limit_rows: int | None = None


@dataclass(frozen=True)
class LoadResult:
    table: str
    status: str  # loaded, skipped or failed
    rows_loaded: int | None = None
    error: str | None = None


def load_csv_to_table(spark: SparkSession, path: str, target: Target, table: str,
                      limit_rows: int | None = None, show: bool = True,
                      opened: dict[str, DataFrame] | None = None) -> LoadResult:
    """Load one headered CSV file with inferred types into ``table``, replacing it.

    A cap keeps the first ``limit_rows`` rows in file order. The table's row count after
    the write is read back from the target. ``opened`` keeps the file's inferred types for
    other steps of the same run.
    """
    if not path_exists(spark, path):
        print(f"input file not found, load of {table} skipped: {path}")
        return LoadResult(table, "skipped")
    try:
        df = first_rows(_opened(spark, path, opened), limit_rows)
        if show:
            preview(df, table)
        target.write(df, table, "overwrite")
        rows = target.read(spark, table).count()
        return LoadResult(table, "loaded", rows)
    except Exception as exc:  # the manifest records the failure and carries on
        print(f"load of {table} failed: {exc}")
        return LoadResult(table, "failed", None, str(exc))


def _opened(spark: SparkSession, path: str, opened: dict[str, DataFrame] | None) -> DataFrame:
    """The CSV file at ``path``; its types are inferred once for all users of ``opened``."""
    opened = {} if opened is None else opened
    if path not in opened:
        opened[path] = read_csv(spark, path)
    return opened[path]


def publish_report_from_files(spark: SparkSession, delivered: dict[str, str], target: Target, table: str,
                              show: bool = False, opened: dict[str, DataFrame] | None = None) -> LoadResult:
    """Build one report on the delivered files (name to path) and replace its table.

    If a file is missing, it is named and the report skipped; a failure is reported. In
    both cases the table keeps its rows.
    """
    names, build, head = REPORTS[table]
    missing = [name for name in names if name not in delivered]
    if missing:
        print(f"input file not found, report {table} skipped: {missing[0]}")
        return LoadResult(table, "skipped", None, f"missing {missing[0]}")
    try:
        report = build(*(_opened(spark, delivered[name], opened) for name in names))
        if show:
            preview(report, table, head(report, 5))
        target.write(report, table, "overwrite")
        return LoadResult(table, "loaded", target.read(spark, table).count())
    except Exception as exc:
        print(f"report {table} failed: {exc}")
        return LoadResult(table, "failed", None, str(exc))


def record_status(spark: SparkSession, target: Target, status: DataFrame) -> None:
    """Add a run's status rows to LOAD_STATUS, so that they outlive the run."""
    target.write(status.withColumn("finished_at", F.current_timestamp()), STATUS_TABLE, "append")


def last_status(spark: SparkSession, target: Target) -> DataFrame:
    """The latest status of each table."""
    return target.read(spark, STATUS_TABLE).groupBy("table_name").agg(
        F.max_by(F.struct("status", "rows_loaded"), "finished_at").alias("last")).select("table_name", "last.*")


def load_manifest(spark: SparkSession, folder: str, manifest: list[ManifestEntry],
                  target: Target, show: bool = False) -> DataFrame:
    """Load every manifest entry in order; one status row per entry."""
    results = [load_csv_to_table(spark, f"{folder.rstrip('/')}/{e.file_name}", target, e.table,
                                 e.limit_rows, show) for e in manifest]
    return status_frame(spark, results)


def status_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame([(r.table, r.status, r.rows_loaded) for r in results], STATUS_SCHEMA)


def table_counts(spark: SparkSession, target: Target, tables) -> DataFrame:
    """Row count of each published table, counted by the cluster."""
    out = None
    for name in tables:
        one = target.read(spark, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def append_typed_centers(spark: SparkSession, path: str, target: Target,
                         table: str = CENTERS_TABLE) -> int:
    """Append the centers file to the typed centers table, creating it when absent.

    Columns are matched by header name; others are dropped; ``id`` is truncated toward
    zero to an integer ("3.0" loads as 3). A name over 100 characters fails the load.
    Returns the number of rows appended.
    """
    rows = read_csv(spark, path, schema=CENTERS_SCHEMA)
    target.create_if_absent(spark, table, CENTERS_SCHEMA, CENTERS_MAX_LENGTHS)
    target.write(rows, table, "append", CENTERS_MAX_LENGTHS)
    return rows.count()


class RefreshStopped(RuntimeError):
    """The refresh was asked to stop after a given step."""


class RefreshProgress:
    """Finished steps of a refresh, kept as one small record per step in a shared folder.

    Records carry the fingerprint of the delivery they were made for (file names, sizes
    and modification times), so a rerun over the same delivery skips the steps already
    recorded while a new delivery starts from the beginning. Every step replaces its
    table, so a step interrupted midway is simply run again.
    """

    SCHEMA = StructType([StructField("step", StringType(), False),
                         StructField("status", StringType(), False),
                         StructField("delivery", StringType(), True)])

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.delivery: str | None = None

    def finished(self) -> set[str]:
        if not path_exists(self.spark, self.folder):
            return set()
        done = (self.spark.read.schema(self.SCHEMA).json(self.folder)
                .where((F.col("status") == "done") & F.col("delivery").eqNullSafe(self.delivery)))
        return {r.step for r in done.select("step").distinct().collect()}

    def record(self, step: str, status: str) -> None:
        row = self.spark.createDataFrame([(step, status, self.delivery)], self.SCHEMA)
        row.coalesce(1).write.mode("overwrite").json(f"{self.folder}/step={step}")


def delivery_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and modification times of the delivered files, hashed."""
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in sorted(paths):
        path = jvm.org.apache.hadoop.fs.Path(p)
        status = path.getFileSystem(conf).getFileStatus(path)
        parts.append(f"{path.getName()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()


def refresh_warehouse(spark: SparkSession, folder: str, target: Target, prefix: str = "cleaned_",
                      progress: RefreshProgress | None = None,
                      stop_after: str | None = None, show: bool = False) -> DataFrame:
    """Full refresh from the delivery folder; one status row per step.

    Base tables load with no caps; the reports read the delivered files themselves, whose
    types are inferred once. A step without its input is skipped, a failed one is
    reported, and later steps still run. With ``progress`` finished steps
    are recorded and skipped on a rerun; ``stop_after`` ends the run after that step.
    """
    delivered = {f.name: f.path for f in list_files(spark, folder, prefix)}
    if progress:
        progress.delivery = delivery_fingerprint(
            spark, [delivered[name] for name, _ in BASE_TABLE_FILES if name in delivered])
    done = progress.finished() if progress else set()
    opened: dict[str, DataFrame] = {}
    results: list[LoadResult] = []

    def finish(result: LoadResult) -> None:
        results.append(result)
        if progress and result.status == "loaded":
            progress.record(result.table, "done")
        if stop_after == result.table:
            raise RefreshStopped(f"refresh stopped after {result.table}")

    for file_name, table in BASE_TABLE_FILES:
        if table in done:
            results.append(LoadResult(table, "done earlier"))
            continue
        path = delivered.get(file_name, f"{folder.rstrip('/')}/{file_name}")
        finish(load_csv_to_table(spark, path, target, table, None, show, opened))

    for table in REPORTS:
        if table in done:
            results.append(LoadResult(table, "done earlier"))
        else:
            finish(publish_report_from_files(spark, delivered, target, table, show, opened))
    return status_frame(spark, results)


def publish_table(df: DataFrame, target: Target, table: str) -> LoadResult:
    """Replace ``table`` with ``df``; a failed write is reported, not raised."""
    try:
        target.write(df, table, "overwrite")
        return LoadResult(table, "loaded")
    except Exception as exc:
        return LoadResult(table, "failed", None, str(exc))


# ---- jobs over a table folder --------------------------------------------------------

# The delivery folder and prefix the fetch step takes files from.
DELIVERY_FOLDER_ID = 900000000001
DELIVERY_PREFIX = "cleaned_"


def folder_ingest_at(spark: SparkSession, root: str) -> DataFrame:
    picked = select_files(read_table(spark, root, "folder_entries"), DELIVERY_FOLDER_ID, DELIVERY_PREFIX)
    return picked


def row_cap_at(spark: SparkSession, root: str) -> DataFrame:
    return first_rows(read_table(spark, root, "inventory_items"), 20_000)


MOST_SOLD_SCHEMA = StructType([
    StructField("product_id", LongType(), True),
    StructField("product_name", StringType(), True),
    StructField("distribution_center", StringType(), True),
    StructField("total_quantity_sold", LongType(), True),
])


def folder_export_at(spark: SparkSession, root: str) -> DataFrame:
    """Export the most-sold report to a fresh folder twice (the second replaces the
    first) and read it back with the report's types."""
    from orderlake.plans.reports import most_sold_products_at

    folder = work_folder(spark, "most-sold-export")
    report = most_sold_products_at(spark, root)
    export_csv(report, folder)
    export_csv(report, folder)
    return read_export(spark, folder, MOST_SOLD_SCHEMA)


def table_overwrite_publish_at(spark: SparkSession, root: str) -> DataFrame:
    """Publish the catalog twice to PRODUCTS in a named schema and read it back."""
    target = FolderTarget(f"{work_folder(spark, 'warehouse')}/RETAIL")
    products = read_table(spark, root, "products")
    for _ in range(2):
        result = publish_table(products, target, "PRODUCTS")
        if result.status != "loaded":
            raise RuntimeError(f"publish failed: {result.error}")
    return target.read(spark, "PRODUCTS")


# ---- expected-result SQL (DuckDB) ----------------------------------------------------------

ROW_CAP_SQL = "SELECT * FROM inventory_items LIMIT 20000"

FOLDER_INGEST_SQL = """
SELECT entry_id, name, size_bytes FROM folder_entries
WHERE parent_id = 900000000001 AND kind = 'file' AND starts_with(name, 'cleaned_')
"""

TABLE_OVERWRITE_PUBLISH_SQL = "SELECT * FROM products"
