"""Delivered files: folder listings and CSV reads.

Shops deliver CSV exports into folders. The fetch step takes the files lying directly
in one folder whose names start with a prefix such as ``cleaned_``; subfolders are
ignored whatever their names. Files are then read where they lie, in parallel, by
Spark's CSV reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect of the exports: headered, comma-separated, double quotes around fields
# that need them and doubled quotes inside; an empty unquoted field is NULL.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With a declared schema, a quoted empty field ("") is read as this mark and turned back
# into empty text, so it stays apart from an unquoted empty field, which is NULL.
EMPTY_MARK = "\u0000"

@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size_bytes: int


def select_files(entries: DataFrame, folder_id: int, prefix: str | None) -> DataFrame:
    """Files directly inside ``folder_id`` whose names start with ``prefix``.

    ``entries`` is a folder listing (entry_id, parent_id, name, kind, size_bytes). The
    match is case-sensitive on the name exactly as stored; empty files count; an empty
    or absent prefix keeps every file of the folder.
    """
    picked = entries.where((F.col("parent_id") == F.lit(folder_id)) & (F.col("kind") == "file"))
    if prefix:
        picked = picked.where(F.col("name").startswith(prefix))
    return picked.select("entry_id", "name", "size_bytes")


def list_files(spark: SparkSession, folder: str, prefix: str | None = None) -> list[FileEntry]:
    """Files directly inside ``folder`` (no subfolders), by name prefix, in name order.

    Only the folder's own listing is read, through the cluster's Hadoop file system, so
    empty files and names starting with '_' or '.' are listed too.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        if not status.isFile():
            continue
        name = status.getPath().getName()
        if prefix and not name.startswith(prefix):
            continue
        out.append(FileEntry(status.getPath().toString(), name, int(status.getLen())))
    return sorted(out, key=lambda e: e.name)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             infer: bool = True, multi_line: bool = False, **options: str) -> DataFrame:
    """Read headered CSV files.

    With ``infer`` Spark samples the values to choose each column's type (int, bigint,
    double, boolean, timestamp, else string), as the loaders do; with ``schema`` the
    columns are bound by the header names (not by position) and cast; otherwise every
    column is text. ``multi_line`` allows quoted line breaks at the cost of reading
    each file in one task.
    """
    reader = spark.read.options(**CSV_OPTIONS).options(**options)
    if multi_line:
        reader = reader.option("multiLine", "true")
    if schema is not None:
        raw = reader.option("inferSchema", "false").option("emptyValue", EMPTY_MARK).csv(path)
        return conform(raw, schema)
    return reader.option("inferSchema", "true" if infer else "false").csv(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them; absent columns are NULL.

    Whole numbers load exactly; a fraction in an integer column is cut off, so "3.0" and
    "3.7" load as 3. A value that does not convert, or does not fit the type, is NULL.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() == "string":
            cols.append(F.when(c == EMPTY_MARK, F.lit("")).otherwise(c).alias(f.name))
            continue
        c = F.when(c != EMPTY_MARK, c)
        if f.dataType.typeName() in ("integer", "long", "short", "byte"):
            truncated = c.try_cast("decimal(38,10)").try_cast(f.dataType)
            cols.append(F.coalesce(c.try_cast(f.dataType), truncated).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)
