"""Joins of a large table to a lookup table by a key that may be hot or missing.

Adaptive execution broadcasts a side that turns out small at runtime and splits skewed
partitions, but it leaves two cases alone:

* every NULL key hashes to the same shuffle partition, although none can match;
* a lookup table that was just grouped by the key is joined where it lies. Without a
  shuffle of its own the join cannot be split, and a hot key stays in one task.

Both helpers join on a second column too: 0 for real keys and a spread of other numbers
for NULL keys. That spreads the NULL keys, and gives both sides a shuffle that can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY_SALTS = 1024


def _join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str, salts: int) -> DataFrame:
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts)) + 1
    salted = left.withColumn("_null_salt", F.when(F.col(left_key).isNull(), spread).otherwise(F.lit(0)))
    # Exploded, since the optimizer would take a plain constant out of the join's keys.
    anchored = right.withColumn("_null_salt_r", F.explode(F.array(F.lit(0).cast("long"))))
    joined = salted.join(anchored, (F.col(left_key) == F.col(right_key)) &
                         (F.col("_null_salt") == F.col("_null_salt_r")), how)
    return joined.drop("_null_salt", "_null_salt_r")


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              salts: int = NULL_KEY_SALTS) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key``, NULL and hot keys spread over tasks.

    The output has the columns of ``left`` followed by those of ``right``; both sides
    must have distinct column names.
    """
    return _join(left, right, left_key, right_key, "left", salts)


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               salts: int = NULL_KEY_SALTS) -> DataFrame:
    """``left JOIN right ON left_key = right_key``, otherwise as ``left_join``."""
    return _join(left, right, left_key, right_key, "inner", salts)
