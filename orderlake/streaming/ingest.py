"""Ingest delivered order-item CSV files as they land in a watched folder.

The file stream source discovers new files (only their paths are read) and its
checkpoint remembers every file already taken, so no file is processed twice and a
restarted ingest does not re-read old files. Each micro-batch then reads its own files
as text, numbers their lines from file metadata, checks every line and writes:

* accepted lines, typed into the order-item schema, to ``<accepted>/batch_id=N``;
* rejected lines with file, line number, reason and raw text to ``<quarantine>``;
* accepted and rejected counts per file to ``<counts>``.

Every output folder is keyed by the batch id and replaced on a replay, so the sinks
are exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.caps import with_file_positions
from orderlake.plans.delivered import LineRules, accepted_lines, check_lines, per_file_counts, rejected_lines
from orderlake.streaming.jobs import PARTIAL_COLUMN

# The fixed schema of Spark's binary-file source; only ``path`` is ever selected, so
# file contents are not read by the stream itself.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of text files with file name and 1-based line number."""
    text = spark.read.text(paths)
    numbered = with_file_positions(text, "_path", "_pos")
    # Paths come encoded as in URLs, except that a plus sign stands for itself.
    name = F.url_decode(F.replace(F.regexp_extract("_path", r"([^/]*)$", 1), F.lit("+"), F.lit("%2B")))
    return numbered.select(name.alias("file_name"),
                           (F.col("_pos") + 1).cast("int").alias("line_no"),
                           F.col("value").alias("line"))


def start_delivered_files_ingest(spark: SparkSession, watch_folder: str, accepted: str,
                                 quarantine: str, counts: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 trigger: dict | None = None) -> StreamingQuery:
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrivals = reader.load(watch_folder).select("path")

    rules = LineRules()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per newly landed file; a micro-batch holds at most a few files.
        paths = [r.path for r in batch.distinct().collect()]
        if not paths:
            return
        # The lines are looked at twice, for headers and for the rest.
        lines = read_lines(spark, paths).cache()
        checked = check_lines(lines, rules).cache()
        try:
            part = f"{PARTIAL_COLUMN}={batch_id}"
            accepted_lines(checked, rules).write.mode("overwrite").parquet(f"{accepted}/{part}")
            rejected_lines(checked).write.mode("overwrite").parquet(f"{quarantine}/{part}")
            per_file_counts(checked).write.mode("overwrite").parquet(f"{counts}/{part}")
        finally:
            checked.unpersist()
            lines.unpersist()

    writer = arrivals.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_sink(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop(PARTIAL_COLUMN)
