"""Top-k rows per group without sorting a whole group in one task.

Rows are first ranked within (group, salt) sub-groups, where the salt is a hash of the
row's tie-break key spread over ``salt_buckets`` values, and only each sub-group's
best ``k`` rows survive. The best ``k`` of a group are always among those survivors,
so a second ranking over at most ``k * salt_buckets`` rows per group is exact. A group
holding a third of all rows is thus ranked by ``salt_buckets`` tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    salt_on: Sequence[str], rank_col: str = "rank",
                    salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of every group by ``order`` (a total order), ranked 1..k."""
    group = list(group)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_on]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_local", F.row_number().over(local))
                 .where(F.col("_local") <= k).drop("_local", "_salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
