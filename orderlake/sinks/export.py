"""Exporting tables as headered CSV files to a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.sources.files import CSV_OPTIONS, read_csv


def export_csv(df: DataFrame, folder: str) -> None:
    """Replace the folder's content with ``df`` as headered CSV part files.

    Fields holding commas or quotes are quoted with inner quotes doubled; NULL is an
    empty unquoted field and empty text is "" so the two read back apart; surrounding
    spaces are kept. Each write task writes its own part file, so the export scales
    with the cluster rather than funnelling through one writer.
    """
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""')
     .csv(folder))


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export back with its declared types, binding columns by header name."""
    return read_csv(spark, folder, schema=schema)
