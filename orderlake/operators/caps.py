"""Stored order: caps on the first n rows, and row positions within files.

``DataFrame.limit`` promises no particular rows once a scan is split across tasks.
Here "first" means files in path order, and rows in file order within a file. A cap
looks at files in that order only until they hold n rows; the scan then opens those
files and no others, since Spark prunes files by their path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FILE = "_cap_file"
_SPLIT = "_cap_split"
_SEQ = "_cap_seq"
_POSITION = "_cap_position"


def _path() -> Column:
    return F.col("_metadata.file_path")


def has_row_index(df: DataFrame) -> bool:
    """Whether the scan's file metadata carries a row index (Parquet does, text does not)."""
    return "row_index" in df.select("_metadata").schema.fields[0].dataType.fieldNames()


def _files(df: DataFrame) -> list[str]:
    """The scan's files in path order, spelled as in its file metadata (local ones with one slash)."""
    return sorted(re.sub(r"^file:/+", "file:/", name) for name in df.inputFiles())


def _last_file(df: DataFrame, n: int) -> tuple[str, int] | None:
    """The file that holds row ``n`` and how many of its rows belong to the first ``n``.

    Rows are counted in runs of 1, 2, 4, ... files; for Parquet that reads footers only.
    None if there are fewer rows.
    """
    files = _files(df)
    if len(files) == 1:
        return files[0], n
    start, run = 0, 1
    while start < len(files):
        names = files[start:start + run]
        counted = df.where(_path().between(names[0], names[-1])).groupBy(_path().alias("name")).count()
        rows = {r["name"]: r["count"] for r in counted.collect()}  # one number per file looked at
        for name in names:
            if rows.get(name, 0) >= n:
                return name, n
            n -= rows.get(name, 0)
        start, run = start + run, run * 2
    return None


def first_rows(df: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` rows of a file-backed DataFrame in stored order.

    ``None`` keeps every row and 0 keeps none. ``df`` must come straight from a file
    scan, because positions are read from file metadata.
    """
    if n is None:
        return df
    last = _last_file(df, n) if n > 0 else None
    if last is None:
        return df if n > 0 else df.limit(0)
    name, rows = last
    if has_row_index(df):
        return df.where(_path() <= name).where((_path() < name) | (F.col("_metadata.row_index") < rows))
    cut = with_file_positions(df.where(_path() == name), _FILE, _POSITION).where(F.col(_POSITION) < rows)
    return df.where(_path() < name).unionByName(cut.drop(_FILE, _POSITION))


def with_file_positions(df: DataFrame, file_col: str = "file_path",
                        position_col: str = "position") -> DataFrame:
    """Add each row's file and its 0-based position within that file (row order).

    For text files the position of a line is its line number minus one. Text has no row
    index, so the rows of every split are counted first. One split is read by one task
    from start to end, where ``monotonically_increasing_id`` grows with the row order.
    The counts are broadcast: one small row per split, under 100 MB for 100 TB of text.
    """
    columns = df.columns
    if has_row_index(df):
        return df.select(*columns, _path().alias(file_col), F.col("_metadata.row_index").alias(position_col))
    placed = (df.withColumn(_FILE, _path()).withColumn(_SPLIT, F.col("_metadata.file_block_start"))
              .withColumn(_SEQ, F.monotonically_increasing_id()))
    earlier = Window.partitionBy(_FILE).orderBy(_SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    splits = (placed.groupBy(_FILE, _SPLIT).agg(F.count(F.lit(1)).alias("_rows"), F.min(_SEQ).alias("_first"))
              .select(_FILE, _SPLIT, (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return placed.join(F.broadcast(splits), [_FILE, _SPLIT]).select(
        *columns, F.col(_FILE).alias(file_col), (F.col(_SEQ) + F.col("_shift")).alias(position_col))
