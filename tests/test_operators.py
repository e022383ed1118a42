"""Operators against brute-force versions: caps, export history, exact percentiles,
stock levels and the NULL-safe left join."""

import datetime as dt
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlake.operators.caps import first_rows
from orderlake.operators.history import latest_per_key
from orderlake.operators.joins import inner_join, left_join
from orderlake.operators.quantiles import exact_percentiles
from orderlake.plans.stock import center_stock_levels, month_starts


def test_first_rows_follow_file_and_row_order(spark):
    folder = tempfile.mkdtemp(prefix="caps-")
    # Three files written in path order, several splits each.
    rows = []
    for f in range(3):
        part = [(f * 1000 + i, f"v{f}-{i}") for i in range(700)]
        rows += part
        spark.createDataFrame(part, "k long, v string").coalesce(1).write.parquet(
            os.path.join(folder, f"part={f:02d}x"))
    df = spark.read.option("recursiveFileLookup", "true").parquet(folder)
    for n in (0, 1, 699, 700, 701, 1500, 2100, 5000):
        got = [tuple(r) for r in first_rows(df, n).collect()]
        assert sorted(got) == sorted(rows[:n]), n
    assert first_rows(df, None).count() == 2100


def test_first_rows_on_csv_uses_scan_order(spark):
    folder = tempfile.mkdtemp(prefix="caps-csv-")
    path = os.path.join(folder, "a.csv")
    with open(path, "w") as fh:
        fh.write("k,v\n")
        for i in range(5000):
            fh.write(f"{i},{'x' * (i % 7)}\n")
    df = (spark.read.option("header", "true").option("inferSchema", "true")
          .option("maxPartitionBytes", "4096").csv(path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted(r.k for r in first_rows(df, 1234).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(range(1234))


def test_latest_per_key_keeps_greatest_version(spark):
    data = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, None), (2, 5, None), (3, 1, "z")]
    df = spark.createDataFrame(data, "id long, v long, s string")
    got = sorted(tuple(r) for r in latest_per_key(df, "id", "v").collect())
    assert got == [(1, 3, "c"), (2, 5, None), (3, 1, "z")]


@pytest.mark.parametrize("limit,grid,accuracy", [(1_000_000, 200, 10_000), (100, 10, 200), (40, 20, 1000)])
def test_exact_percentiles_match_sorting(spark, limit, grid, accuracy):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        n = {"a": 2000, "b": 37, None: 500}[g]
        rows += [(g, float(rnd.choice([rnd.randint(0, 50), rnd.random() * 100]))) for _ in range(n)]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", qs, limit=limit, grid=grid,
                                             accuracy=accuracy).collect()}
    assert set(got) == {"a", "b", None}
    for g in ["a", "b", None]:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for name, q in qs.items():
            assert getattr(got[g], name) == vals[max(1, math.ceil(q * len(vals))) - 1]
        assert got[g].n == len(vals)


def test_exact_percentiles_with_a_flood_of_equal_values(spark):
    rows = [("g", 5.0)] * 900 + [("g", float(i)) for i in range(100)] + [("h", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99},
                                             limit=50, grid=10, accuracy=200).collect()}
    vals = sorted(v for g, v in rows if g == "g")
    assert got["g"].p50 == vals[499] and got["g"].p99 == vals[989]
    assert got["h"].p50 == 1.0


def test_left_join_routes_null_keys_around(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, 11)], "a long, k long")
    right = spark.createDataFrame([(10, "x"), (10, "y")], "rk long, name string")
    got = sorted(tuple(r) for r in left_join(left, right, "k", "rk").collect())
    assert got == [(1, 10, 10, "x"), (1, 10, 10, "y"), (2, None, None, None), (3, 11, None, None)]


def test_center_stock_levels_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2021, 6, 1)
    units = []
    for i in range(400):
        created = base + dt.timedelta(days=rnd.randint(0, 1700), seconds=rnd.randint(0, 86399))
        if i % 50 == 0:
            created = dt.datetime(2023, 3, 1)  # exactly at an instant
        sold = None if rnd.random() < 0.3 else created + dt.timedelta(days=rnd.randint(0, 400))
        if i % 60 == 0 and sold:
            sold = dt.datetime(2024, 5, 1)
        center = rnd.choice([1, 2, None])
        units.append((i, center, created, sold))
    units.append(units[5])  # an exact copy counts once
    df = spark.createDataFrame(units, "id long, product_distribution_center_id int, "
                                      "created_at timestamp_ntz, sold_at timestamp_ntz")
    got = {(r.center_id, r.month_end): r.units_in_stock for r in center_stock_levels(df).collect()}
    distinct = {u[0]: u for u in units}.values()
    for t in month_starts(dt.date(2022, 2, 1), dt.date(2026, 1, 1)):
        instant = dt.datetime(t.year, t.month, 1)
        for c in (1, 2, None):
            want = sum(1 for _, cc, cr, so in distinct
                       if cc == c and cr <= instant and (so is None or so > instant))
            assert got[(c, t - dt.timedelta(days=1))] == want
    assert len(got) == 3 * 48


def test_top_k_per_group_with_a_hot_group(spark):
    from pyspark.sql import functions as F

    from orderlake.operators.topk import top_k_per_group

    rnd = random.Random(9)
    rows = [("hot", i, rnd.randint(0, 50)) for i in range(3000)]
    rows += [(g, i, rnd.randint(0, 50)) for g in ("a", "b", None) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r.g, r.rank): (r.id, r.v) for r in top_k_per_group(df, ["g"], order, 3, ["id"], salt_buckets=8).collect()}
    for g in ("hot", "a", "b", None):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        for rank, r in enumerate(best, 1):
            assert got[(g, rank)] == (r[1], r[2])
    assert len(got) == 12


def test_sample_is_repeatable_and_sized(spark):
    from helpers import data_dir
    from orderlake.plans.history import sample_order_items
    from orderlake.sources.tables import read_table

    items = read_table(spark, data_dir("sf0.01"), "order_items")
    n = items.count()
    first = sorted(tuple(r) for r in sample_order_items(items, 0.01, seed=3).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = sorted(tuple(r) for r in sample_order_items(
            read_table(spark, data_dir("sf0.01"), "order_items"), 0.01, seed=3).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    other = sorted(tuple(r) for r in sample_order_items(items, 0.01, seed=4).collect())
    assert first == again and first != other
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_stock_aging_band_edges(spark):
    from orderlake.plans.stock import AGE_BANDS, stock_aging_by_center

    instant = dt.datetime(2023, 3, 1)
    day = dt.timedelta(days=1)
    # Made-up stock units sitting exactly on band edges at the 2023-03-01 instant.
    units = [(1, 1, instant - 31 * day, None), (2, 1, instant - 31 * day + dt.timedelta(seconds=1), None),
             (3, 1, instant - 181 * day, None), (4, 1, instant - 5 * day, instant),
             (5, 1, instant, None), (6, 2, instant - 90 * day, instant + day)]
    df = spark.createDataFrame(units, "id long, product_distribution_center_id int, "
                                      "created_at timestamp_ntz, sold_at timestamp_ntz")
    got = {(r.center_id, r.age_band): r.units for r in stock_aging_by_center(df).collect()
           if r.month_end == dt.date(2023, 2, 28)}
    for center in (1, 2):
        for label, lo, hi in AGE_BANDS:
            want = sum(1 for _, c, cr, so in units
                       if c == center and cr <= instant and (so is None or so > instant)
                       and cr + lo * day <= instant and (hi is None or instant < cr + hi * day))
            assert got[(center, label)] == want, (center, label)


def test_first_rows_open_only_the_files_they_keep(spark, tmp_path):
    path = str(tmp_path / "ten files")
    spark.range(0, 1000, 1, 10).write.parquet(path)
    df = spark.read.parquet(path)
    for n, files in ((60, 1), (100, 1), (101, 2), (350, 4), (1000, 10), (5000, 10)):
        kept = first_rows(df, n)
        assert [r.id for r in kept.orderBy("id").collect()] == list(range(min(n, 1000)))
        run = kept._jdf.queryExecution().executedPlan()
        kept._jdf.queryExecution().toRdd().count()
        scans = run.collectLeaves()
        assert sum(scans.apply(i).metrics().apply("numFiles").value() for i in range(scans.size())) == files


def test_joins_to_a_grouped_table_split_hot_and_null_keys(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        n = F.col("id")
        left = spark.range(0, 200_000, 1, 8).select(
            F.when(n % 2 == 0, 7).when(n % 3 == 0, None).otherwise(n % 1000).alias("k"), n.alias("v"))
        right = spark.range(0, 5000, 1, 4).groupBy((n % 1000).alias("rk")).agg(F.max("id").alias("x"))
        for join in (left_join, inner_join):
            joined = join(left, right, "k", "rk").groupBy(F.spark_partition_id().alias("task"), "k").count()
            rows = joined.collect()
            assert sum(r["count"] for r in rows if r.k == 7) == sum(i % 2 == 0 or (i % 3 > 0 and i % 1000 == 7) for i in range(200_000))
            assert max(r["count"] for r in rows if r.k == 7) < 50_000
            missing = [r["count"] for r in rows if r.k is None]
            assert len(missing) > 1 if join is left_join else not missing
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
