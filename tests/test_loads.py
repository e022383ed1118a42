"""Load and publish jobs on made-up delivery folders: CSV round trips with awkward
text, prefix selection with decoys, manifests with missing and failing entries, the
typed centers table, and a refresh that stops and resumes."""

import os
import tempfile

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from helpers import same_rows
from orderlake.plans import loads
from orderlake.sinks.export import export_csv, read_export
from orderlake.sinks.targets import FolderTarget
from orderlake.sources.files import list_files, read_csv, select_files


def scratch():
    return tempfile.mkdtemp(prefix="orderlake-test-")


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# Made-up product names for the test: quotes, commas, non-ASCII letters, padding,
# empty text and NULL.
AWKWARD = [(1, 'Cap "Classic", red', "North", 3), (2, "Écharpe œuvre", " South ", 2),
           (3, "", None, 1), (None, None, "O'Hare", 7), (5, "x" * 400, "A, B", 1)]
REPORT_SCHEMA = StructType([StructField("product_id", LongType()), StructField("product_name", StringType()),
                            StructField("distribution_center", StringType()),
                            StructField("total_quantity_sold", LongType())])


def test_export_reads_back_the_same_rows(spark):
    df = spark.createDataFrame(AWKWARD, REPORT_SCHEMA)
    folder = os.path.join(scratch(), "export")
    export_csv(df, folder)
    export_csv(df.limit(2).unionByName(df), folder)  # a second export replaces the first
    export_csv(df, folder)
    got = read_export(spark, folder, REPORT_SCHEMA).collect()
    ok, msg = same_rows(got, AWKWARD)
    assert ok, msg


def test_read_csv_infers_and_conforms_by_header_name(spark):
    folder = scratch()
    write(os.path.join(folder, "c.csv"),
          'note,longitude,id,name,latitude\nx,1.5,3.0,"Harbor, ""Point""",2.5\ny,,4.9, padded ,\n')
    typed = read_csv(spark, os.path.join(folder, "c.csv"), schema=loads.CENTERS_SCHEMA)
    assert [tuple(r) for r in typed.orderBy("id").collect()] == [
        (3, 'Harbor, "Point"', 2.5, 1.5), (4, " padded ", None, None)]
    inferred = read_csv(spark, os.path.join(folder, "c.csv"))
    assert dict(inferred.dtypes)["longitude"] == "double"


def test_list_and_select_files_direct_children_by_prefix(spark):
    folder = scratch()
    for name in ["cleaned_a.csv", "cleaned_n.txt", "Cleaned_b.csv", "raw.csv", " cleaned_c.csv",
                 "_cleaned_d.csv", "cleaned_e.csv"]:
        write(os.path.join(folder, name), "" if name == "cleaned_e.csv" else "a\n1\n")
    write(os.path.join(folder, "cleaned_sub", "cleaned_s.csv"), "a\n1\n")
    assert [f.name for f in list_files(spark, folder, "cleaned_")] == ["cleaned_a.csv", "cleaned_e.csv",
                                                                      "cleaned_n.txt"]
    assert len(list_files(spark, folder, None)) == 7
    entries = spark.createDataFrame(
        [(1, 10, "cleaned_x.csv", "file", 5), (2, 10, "Cleaned_y.csv", "file", 5), (3, 10, "cleaned_dir", "folder", None),
         (4, 11, "cleaned_z.csv", "file", 0), (5, 10, " cleaned_w", "file", 0), (6, 10, "cleaned_", "file", 0)],
        "entry_id long, parent_id long, name string, kind string, size_bytes long")
    assert sorted(r.entry_id for r in select_files(entries, 10, "cleaned_").collect()) == [1, 6]
    assert sorted(r.entry_id for r in select_files(entries, 10, "").collect()) == [1, 2, 5, 6]


def test_manifest_records_loaded_skipped_and_failed(spark):
    folder = scratch()
    write(os.path.join(folder, "cleaned_a.csv"), "id,name\n" + "".join(f"{i},n{i}\n" for i in range(50)))
    os.makedirs(os.path.join(folder, "cleaned_bad.csv"))  # a folder where a file should be: reading fails
    target = FolderTarget(os.path.join(scratch(), "wh"))
    status = loads.load_manifest(spark, folder, [
        loads.ManifestEntry("cleaned_a.csv", "A", 20),
        loads.ManifestEntry("cleaned_missing.csv", "M"),
        loads.ManifestEntry("cleaned_bad.csv", "B"),
        loads.ManifestEntry("cleaned_a.csv", "A0", 0),
    ], target)
    got = [tuple(r) for r in status.collect()]
    assert got == [("A", "loaded", 20), ("M", "skipped", None), ("B", "failed", None), ("A0", "loaded", 0)]
    assert sorted(r.id for r in target.read(spark, "A").collect()) == list(range(20))


def test_typed_centers_fail_on_long_names(spark):
    folder = scratch()
    write(os.path.join(folder, "ok.csv"), "name,id,latitude,longitude\nO'Hare,1.0,1,2\n")
    write(os.path.join(folder, "long.csv"), "name,id,latitude,longitude\n" + "n" * 101 + ",2.0,1,2\n")
    target = FolderTarget(os.path.join(scratch(), "wh"))
    loads.append_typed_centers(spark, os.path.join(folder, "ok.csv"), target)
    loads.append_typed_centers(spark, os.path.join(folder, "ok.csv"), target)
    assert [tuple(r) for r in target.read(spark, "DISTRIBUTION_CENTERS").collect()] == [(1, "O'Hare", 1.0, 2.0)] * 2
    with pytest.raises(Exception):
        loads.append_typed_centers(spark, os.path.join(folder, "long.csv"), target)


def delivery(folder):
    write(os.path.join(folder, "cleaned_distribution_centers.csv"), "id,name,latitude,longitude\n1,North,1,1\n2,South,2,2\n")
    write(os.path.join(folder, "cleaned_products.csv"), "id,name\n10,Cap\n11,Sock\n")
    write(os.path.join(folder, "cleaned_inventory_items.csv"),
          "id,product_id,product_distribution_center_id\n100,10,1\n101,11,2\n102,99,2\n")
    write(os.path.join(folder, "cleaned_order_items.csv"),
          "id,order_id,inventory_item_id,created_at,sale_price\n1,1,100,2024-01-01 10:00:00,10.5\n"
          "2,1,101,2024-01-02 10:00:00,4.25\n3,2,102,2024-01-03 10:00:00,1\n4,3,999,2024-01-04 10:00:00,2\n")
    write(os.path.join(folder, "Cleaned_products.csv"), "id,name\n77,Decoy\n")
    write(os.path.join(folder, "sub", "cleaned_products.csv"), "id,name\n78,Decoy\n")


def test_refresh_stop_and_resume_matches_one_clean_run(spark):
    folder = scratch()
    delivery(folder)
    clean = FolderTarget(os.path.join(scratch(), "wh"))
    loads.refresh_warehouse(spark, folder, clean)
    want = {r.table_name: r.row_count for r in loads.table_counts(spark, clean, loads.REFRESH_TABLES).collect()}
    assert want == {"DISTRIBUTION_CENTERS": 2, "PRODUCTS": 2, "INVENTORY_ITEMS": 3, "ORDER_ITEMS": 4,
                    "MOST_SOLD_PRODUCTS": 4, "ORDER_SUMMARY": 1}
    resumed = FolderTarget(os.path.join(scratch(), "wh"))
    progress = loads.RefreshProgress(spark, os.path.join(scratch(), "progress"))
    with pytest.raises(loads.RefreshStopped):
        loads.refresh_warehouse(spark, folder, resumed, progress=progress, stop_after="PRODUCTS")
    status = {r.table_name: r.status for r in
              loads.refresh_warehouse(spark, folder, resumed, progress=progress).collect()}
    assert status["PRODUCTS"] == "done earlier" and status["ORDER_SUMMARY"] == "loaded"
    got = {r.table_name: r.row_count for r in loads.table_counts(spark, resumed, loads.REFRESH_TABLES).collect()}
    assert got == want
    summary = resumed.read(spark, "ORDER_SUMMARY").first()
    assert (summary.order_id, summary.total_items, summary.total_amount) == (1, 2, 14.75)
    # A new delivery into the same folder is refreshed from the start.
    write(os.path.join(folder, "cleaned_products.csv"), "id,name\n10,Cap\n11,Sock\n12,Hat\n")
    status = {r.table_name: r.status for r in
              loads.refresh_warehouse(spark, folder, resumed, progress=progress).collect()}
    assert set(status.values()) == {"loaded"}
    assert resumed.read(spark, "PRODUCTS").count() == 3


def test_publish_reports_and_clean_tables(spark):
    from helpers import data_dir
    from orderlake.plans import cleaning, reports
    from orderlake.sources.tables import MissingInputError, read_table

    root = data_dir("sf0.01")
    target = FolderTarget(os.path.join(scratch(), "wh"))
    report = reports.publish_most_sold_products(spark, root, target)
    summary = reports.publish_order_summary(spark, root, target, caps={"order_items": 1000,
                                                                       "inventory_items": None,
                                                                       "products": None})
    cleaning.publish_clean_orders(read_table(spark, root, "shop_orders"), target)
    cleaning.publish_clean_shoppers(read_table(spark, root, "shoppers"), target)
    for name, df in (("MOST_SOLD_PRODUCTS", report), ("ORDER_SUMMARY", summary)):
        ok, msg = same_rows(target.read(spark, name).collect(), df.collect())
        assert ok, msg
    assert target.read(spark, "ORDER_SUMMARY").agg({"total_items": "sum"}).first()[0] <= 1000
    assert target.read(spark, "ORDERS").count() == read_table(spark, root, "shop_orders").select("order_id").distinct().count()
    assert target.read(spark, "USERS").count() == read_table(spark, root, "shoppers").select("id").distinct().count()
    with pytest.raises(MissingInputError, match="order_items"):
        reports.publish_most_sold_products(spark, os.path.join(scratch(), "empty"), target)


def test_compacted_partials_read_the_same(spark):
    from orderlake.streaming import jobs

    base = scratch()
    for batch_id, rows in enumerate([[(1, "a", "X", 2)], [(1, "a", "X", 3), (2, "b", None, 1)]]):
        spark.createDataFrame(rows, REPORT_SCHEMA).write.parquet(f"{base}/sink/batch_id={batch_id}")
    jobs.compact_partials(spark, f"{base}/sink", f"{base}/compact", jobs.merge_most_sold)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/compact").collect())
    assert got == [(1, "a", "X", 5), (2, "b", None, 1)]


def test_jdbc_target_writer_options():
    from orderlake.sinks.targets import JdbcTarget

    # Made-up connection settings for the test; no database is contacted.
    target = JdbcTarget(url="jdbc:db2://db.example:50000/SHOP", schema="RETAIL",
                        properties={"user": "loader", "password": "not-a-real-secret",
                                    "driver": "com.ibm.db2.jcc.DB2Driver", "sslConnection": "true"},
                        batch_size=200, num_partitions=16)
    options = target.write_options("DISTRIBUTION_CENTERS", loads.CENTERS_MAX_LENGTHS)
    assert options["dbtable"] == "RETAIL.DISTRIBUTION_CENTERS"
    assert options["batchsize"] == "200" and options["numPartitions"] == "16"
    assert options["createTableColumnTypes"] == "name VARCHAR(100)"
    assert options["sslConnection"] == "true" and options["url"].startswith("jdbc:db2://")
    assert "createTableColumnTypes" not in JdbcTarget(url="jdbc:x").write_options("T")
