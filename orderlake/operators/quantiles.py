"""Exact per-group percentiles without holding a whole group in one task.

The value at position k = ceil(q * n) of a group's ascending values is found by
narrowing a value range that must contain it:

1. While a range holds more than ``limit`` values, a quantile sketch of it
   (``percentile_approx`` on a grid of ranks, rank error at most 1/accuracy of the
   values sketched) gives new bounds lo and hi just below and just above the target
   rank. Groups that start small never need a sketch.
2. One counting pass gives, per group, the values below and at each bound. A bound
   becomes strict (values equal to it are left out) when the target rank lies beyond
   the block of values equal to it, so a flood of equal values never stalls the
   narrowing. Ranges holding one value are settled: that value is the answer.
3. Each round shrinks a range about a hundredfold. Then only the values inside each
   range are ranked with a window, and the answer is the one at rank
   k - (values below the range).

Every pass is a partial aggregate, so a group holding a third of all rows never lands
in one task whole; the final window sees at most ``limit`` rows per group and
quantile. If a rank ever falls outside its range the job fails rather than return a
wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root

LIMIT = 1_000_000
GRID = 200
ACCURACY = 10_000
MAX_ROUNDS = 16


def _c(prefix: str, name: str):
    return F.col(f"_{prefix}_{name}")


def _in_range(name: str):
    v, lo, hi = F.col("_v"), _c("lo", name), _c("hi", name)
    low_ok = lo.isNull() | F.when(_c("slo", name), v > lo).otherwise(v >= lo)
    high_ok = hi.isNull() | F.when(_c("shi", name), v < hi).otherwise(v <= hi)
    return low_ok & high_ok


def _settled(name: str):
    """A range that holds a single value: every candidate is the answer."""
    lo, hi = _c("lo", name), _c("hi", name)
    return lo.isNotNull() & hi.isNotNull() & (lo == hi) & ~_c("slo", name) & ~_c("shi", name)


def _open_count(name: str):
    return F.when(_settled(name), F.lit(0)).otherwise(_c("cnt", name))


def _on(left: DataFrame, right: DataFrame, keys: list[str], prefix: str):
    return [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys]


def _renamed(df: DataFrame, keys: list[str], prefix: str, *cols) -> DataFrame:
    return df.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys], *cols)


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, qs: dict[str, float],
                      limit: int = LIMIT, grid: int = GRID, accuracy: int = ACCURACY) -> DataFrame:
    """Per group: ``n`` and, for each ``name: q``, the value at position ceil(q * n).

    NULL values are ignored; groups with no values are left out; a NULL group key is a
    group like any other.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    groups = list(groups)
    keys = [f"_g{i}" for i in range(len(groups))]
    names = list(qs)
    points = [i / grid for i in range(grid + 1)]
    margin = 2.0 / accuracy
    data = df.select(*[F.col(g).alias(k) for g, k in zip(groups, keys)],
                     F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    # First pass: the whole group is the range; only counts are needed to start.
    first = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    state_cols = []
    for name, q in qs.items():
        state_cols += [
            F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("n"))).cast("long").alias(f"_k_{name}"),
            F.lit(None).cast("double").alias(f"_lo_{name}"), F.lit(False).alias(f"_slo_{name}"),
            F.lit(None).cast("double").alias(f"_hi_{name}"), F.lit(False).alias(f"_shi_{name}"),
            F.lit(0).cast("long").alias(f"_below_{name}"), F.col("n").alias(f"_cnt_{name}")]
    state = first.select(*keys, "n", *state_cols).checkpoint()
    scalar_cols = ["n"] + [f"_{p}_{name}" for name in names for p in ("k", "lo", "slo", "hi", "shi", "below", "cnt")]

    for _ in range(MAX_ROUNDS):
        opens = [_open_count(n) for n in names]
        widest = state.agg(F.max(opens[0] if len(opens) == 1 else F.greatest(*opens))).first()[0]
        if widest is None or widest <= limit:
            break
        # 1. Sketch what is inside each range.
        renamed = _renamed(state, keys, "b", *scalar_cols)
        joined = data.join(renamed, _on(data, renamed, keys, "b"))
        sketches = joined.groupBy(*[F.col(k).alias(f"s{k}") for k in keys]).agg(*[
            F.percentile_approx(F.when(_in_range(name), F.col("_v")), points, accuracy).alias(f"_pts_{name}")
            for name in names])
        sketched = state.join(sketches, _on(state, sketches, keys, "s"))
        # 2. New bounds for each wide range, read off its sketch around the target rank.
        bound_cols = []
        for name in names:
            cnt, below, k, pts = _c("cnt", name), _c("below", name), _c("k", name), _c("pts", name)
            frac = (k - below) / cnt
            lo_idx = F.greatest(F.lit(0), F.floor((frac - margin) * grid)).cast("int")
            hi_idx = F.least(F.lit(grid), F.ceil((frac + margin) * grid)).cast("int")
            wide = (cnt > limit) & ~_settled(name)
            bound_cols += [
                _c("k", name).alias(f"_k_{name}"),
                F.when(wide, F.element_at(pts, lo_idx + 1)).otherwise(_c("lo", name)).alias(f"_lo_{name}"),
                F.when(wide, F.element_at(pts, hi_idx + 1)).otherwise(_c("hi", name)).alias(f"_hi_{name}")]
        bounds = sketched.select(*[F.col(k).alias(f"b{k}") for k in keys], "n", *bound_cols)
        # 3. Count values below and at each bound; make bounds strict past tie blocks.
        joined = data.join(bounds, _on(data, bounds, keys, "b"))
        counts = []
        for name in names:
            v, lo, hi = F.col("_v"), _c("lo", name), _c("hi", name)
            counts += [F.first(f"_k_{name}").alias(f"_k_{name}"),
                       F.first(f"_lo_{name}").alias(f"_lo_{name}"), F.first(f"_hi_{name}").alias(f"_hi_{name}"),
                       F.sum((lo.isNotNull() & (v < lo)).cast("long")).alias(f"_ltlo_{name}"),
                       F.sum((lo.isNotNull() & (v <= lo)).cast("long")).alias(f"_lelo_{name}"),
                       F.sum((hi.isNull() | (v < hi)).cast("long")).alias(f"_lthi_{name}"),
                       F.sum((hi.isNull() | (v <= hi)).cast("long")).alias(f"_lehi_{name}")]
        counted = joined.groupBy(*keys).agg(F.first("n").alias("n"), *counts)
        decided = []
        for name in names:
            k = _c("k", name)
            strict_lo = _c("lo", name).isNotNull() & (k > _c("lelo", name))
            strict_hi = _c("hi", name).isNotNull() & (k <= _c("lthi", name))
            below = F.when(strict_lo, _c("lelo", name)).otherwise(_c("ltlo", name))
            upto = F.when(strict_hi, _c("lthi", name)).otherwise(_c("lehi", name))
            decided += [k.alias(f"_k_{name}"), _c("lo", name).alias(f"_lo_{name}"),
                        strict_lo.alias(f"_slo_{name}"), _c("hi", name).alias(f"_hi_{name}"),
                        strict_hi.alias(f"_shi_{name}"), below.alias(f"_below_{name}"),
                        (upto - below).alias(f"_cnt_{name}")]
        state = counted.select(*keys, "n", *decided).checkpoint()
    else:
        raise RuntimeError("percentile ranges did not narrow")

    # Final pass: rank only the values inside each open range.
    parts = []
    for name in names:
        sel = _renamed(state.where(~_settled(name)), keys, "b", _c("lo", name).alias(f"_lo_{name}"),
                       _c("slo", name).alias(f"_slo_{name}"), _c("hi", name).alias(f"_hi_{name}"),
                       _c("shi", name).alias(f"_shi_{name}"),
                       (_c("k", name) - _c("below", name)).alias("_target"))
        parts.append(data.join(sel, _on(data, sel, keys, "b")).where(_in_range(name))
                     .select(*keys, "_v", "_target", F.lit(name).alias("_q")))
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    ranked = cands.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, "_q").orderBy("_v")))
    picked = (ranked.where(F.col("_rank") == F.col("_target"))
              .groupBy(*[F.col(k).alias(f"p{k}") for k in keys])
              .pivot("_q", names).agg(F.first("_v")))
    settled = [F.when(_settled(name), _c("lo", name)).alias(f"_set_{name}") for name in names]
    result = state.select(*keys, "n", *settled).join(picked, _on(state, picked, keys, "p"), "left")
    value_of = {name: F.coalesce(F.col(f"_set_{name}"), F.col(name)) for name in names}
    return result.select(
        *[F.col(k).alias(g) for k, g in zip(keys, groups)], "n",
        *[F.when(value_of[name].isNull(),
                 F.raise_error(F.lit(f"percentile {name} fell outside its range")))
          .otherwise(value_of[name]).alias(name) for name in names])

