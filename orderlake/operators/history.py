"""Export history: exact repeats and the current state of each keyed row.

Order-item exports repeat: an item is exported again when its status advances, and
some exports arrive twice. The current state of an item is its latest export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows equal in key and version must be equal in every column, as exports are. The
    aggregate is the greatest struct led by the version, which Spark computes partially
    on the map side, so a key holding a third of the rows still reduces to one row per
    task before the shuffle; a window sort would put such a key into one task whole.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != version]
    picked = df.groupBy(*keys).agg(F.max(F.struct(version, *others)).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [version] + others]).select(*df.columns)


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Every distinct row once; NULL equals NULL. Partial aggregation on the map side."""
    return df.dropDuplicates()


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows sharing a key are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
