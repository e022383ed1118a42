"""Streaming jobs on small made-up export files delivered one after another."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from helpers import same_rows
from orderlake.plans import reports
from orderlake.streaming import jobs

SCHEMA = ("id long, order_id long, user_id long, product_id long, inventory_item_id long, status string, "
          "created_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz, "
          "returned_at timestamp_ntz, sale_price double, exported_at timestamp_ntz")


def t(day, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def item(i, order, stock, created, exported, price=1.0, status="Complete"):
    return (i, order, 7, 10, stock, status, created, None, None, None, price, exported)


# Made-up exports: item 3 is exported again later, item 4 is repeated exactly, and
# item 9 arrives ten days after it was created.
BATCHES = [
    [item(1, 1, 100, t(0, 1), t(0, 2)), item(2, 1, 101, t(0, 1), t(0, 3)), item(3, 2, 102, t(1, 5), t(1, 6))],
    [item(4, 3, 100, t(5, 1), t(5, 2), 2.5), item(4, 3, 100, t(5, 1), t(5, 2), 2.5),
     item(3, 2, 102, t(1, 5), t(6, 1), status="Returned")],
    [item(5, 4, 999, t(20, 3), t(20, 4)), item(9, 5, 101, t(11, 2), t(21, 0), None)],
]


def deliver(spark, folder, batches):
    for n, rows in enumerate(batches):
        staging = f"{folder}_staging/{n}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
        os.makedirs(folder, exist_ok=True)
        os.rename(os.path.join(staging, part), os.path.join(folder, f"export-{n:03d}.parquet"))
        time.sleep(0.05)


def dims(spark):
    inventory = spark.createDataFrame([(100, 10, 1), (101, 11, 2), (102, 11, 2)],
                                      "id long, product_id long, product_distribution_center_id int")
    products = spark.createDataFrame([(10, "Cap"), (11, "Sock")], "id long, name string")
    centers = spark.createDataFrame([(1, "North"), (2, "South")], "id int, name string")
    return inventory, products, centers


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def setup(spark, batches=BATCHES):
    base = tempfile.mkdtemp(prefix="stream-")
    folder = os.path.join(base, "landing")
    deliver(spark, folder, batches)
    stream = jobs.file_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
    return base, stream


def all_rows(spark, batches=BATCHES):
    return spark.createDataFrame([r for b in batches for r in b], SCHEMA)


def test_report_streams_equal_batch_reports(spark):
    base, stream = setup(spark)
    inventory, products, centers = dims(spark)
    run(jobs.start_most_sold_stream(stream, inventory, products, centers, f"{base}/ms", f"{base}/ms_ck",
                                    {"availableNow": True}))
    run(jobs.start_order_summary_stream(stream, inventory, products, f"{base}/os", f"{base}/os_ck",
                                        {"availableNow": True}))
    everything = all_rows(spark)
    ok, msg = same_rows(jobs.read_most_sold(spark, f"{base}/ms").collect(),
                        reports.most_sold_products(everything, inventory, products, centers).collect())
    assert ok, msg
    ok, msg = same_rows(jobs.read_order_summary(spark, f"{base}/os").collect(),
                        reports.order_summary(everything, inventory, products).collect())
    assert ok, msg


def test_daily_units_count_each_item_once(spark):
    base, stream = setup(spark)
    inventory, _, _ = dims(spark)
    run(jobs.start_daily_units_stream(stream, f"{base}/d", f"{base}/d_ck", trigger={"availableNow": True}))
    got = {(r.center_id, r.day): r.units for r in jobs.read_daily_units(spark, f"{base}/d", inventory).collect()}
    assert got == {(None, dt.date(2024, 1, 21)): 1, (1, dt.date(2024, 1, 1)): 1, (1, dt.date(2024, 1, 6)): 1,
                   (2, dt.date(2024, 1, 1)): 1, (2, dt.date(2024, 1, 2)): 1, (2, dt.date(2024, 1, 12)): 1}


# Made-up exports for the lateness allowance: item 9, created on day 11, arrives after
# items created on days 20 and 21; a last item on day 60 closes all earlier hours.
# Chained stateful operators measure lateness by the watermark of the batch before, so
# the late item comes two batches after the one that moves the watermark past it.
LATE_BATCHES = BATCHES[:2] + [[item(5, 4, 999, t(20, 3), t(20, 4))],
                              [item(7, 7, 100, t(21, 3), t(21, 4))],
                              [item(9, 5, 101, t(11, 2), t(21, 5), None)],
                              [item(6, 6, 100, t(60, 0), t(60, 1))]]


def test_daily_units_do_not_depend_on_arrival_order(spark):
    shuffled = [BATCHES[2], BATCHES[1], BATCHES[0]]
    base, stream = setup(spark, shuffled)
    inventory, _, _ = dims(spark)
    run(jobs.start_daily_units_stream(stream, f"{base}/d", f"{base}/d_ck", trigger={"availableNow": True}))
    got = {(r.center_id, r.day): r.units for r in jobs.read_daily_units(spark, f"{base}/d", inventory).collect()}
    assert sum(got.values()) == 6 and got[(2, dt.date(2024, 1, 12))] == 1


def test_hourly_units_drop_rows_after_their_hour_closed(spark):
    inventory, _, _ = dims(spark)
    for allowance, late_kept in (("2 days", False), ("30 days", True)):
        base, stream = setup(spark, LATE_BATCHES)
        run(jobs.start_hourly_units_stream(stream, inventory, f"{base}/h", f"{base}/h_ck", allowance,
                                           {"availableNow": True}))
        got = {(r.center_id, r.hour_start): r.units for r in spark.read.parquet(f"{base}/h").collect()}
        # Only hours closed by the watermark are written, each once.
        assert all(v == 1 for v in got.values())
        assert ((2, t(11, 2)) in got) == late_kept
        assert (1, t(0, 1)) in got and (2, t(1, 5)) in got


def test_copy_survives_a_stop_and_restart(spark):
    batches = [[item(i * 10 + j, i, 100, t(i), t(i, 1)) for j in range(5)] + [item(i * 10, i, 100, t(i), t(i, 1))]
               for i in range(6)]
    base, stream = setup(spark, batches)
    query = jobs.start_copy_stream(stream, f"{base}/copy", f"{base}/copy_ck", {"processingTime": "0 seconds"})
    deadline = time.time() + 120
    while time.time() < deadline and len([p for p in query.recentProgress if p["numInputRows"]]) < 2:
        time.sleep(0.1)
    query.stop()
    run(jobs.start_copy_stream(stream, f"{base}/copy", f"{base}/copy_ck", {"availableNow": True}))
    got = spark.read.parquet(f"{base}/copy").collect()
    ok, msg = same_rows(got, all_rows(spark, batches).collect())
    assert ok, msg
    assert spark.read.parquet(f"{base}/copy").where(F.col("id") == 0).count() == 2


def test_hourly_units_do_not_depend_on_the_session_zone(spark):
    inventory, _, _ = dims(spark)
    results = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            base, stream = setup(spark, LATE_BATCHES)
            run(jobs.start_hourly_units_stream(stream, inventory, f"{base}/h", f"{base}/h_ck", "2 days",
                                               {"availableNow": True}))
            results.append(sorted((tuple(r) for r in spark.read.parquet(f"{base}/h").collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]
    assert (1, t(0, 1), t(0, 2), 1) in results[1]
