"""Hand-made edge cases for the two reports and the joins under them.

Two centers share a name, one product is never sold, inventory names an unknown
product and an unknown center, one order item names an unknown stock unit and one has
none, and some prices and dates are NULL.
"""

import datetime as dt

import pytest

from helpers import same_rows
from orderlake.plans import reports


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture()
def edge(spark):
    centers = spark.createDataFrame([(1, "North"), (2, "South"), (3, "North")], "id int, name string")
    products = spark.createDataFrame([(10, "Cap"), (11, "Sock"), (12, "Unsold")], "id bigint, name string")
    inventory = spark.createDataFrame(
        [(100, 10, 1), (101, 10, 3), (102, 11, 2), (103, 99, 2), (104, 11, 9)],
        "id bigint, product_id bigint, product_distribution_center_id int")
    items = spark.createDataFrame([
        (1, 1, 100, ts("2024-01-01 10:00:00"), 10.50),
        (2, 1, 101, ts("2024-01-03 09:00:00"), 10.50),
        (3, 1, 102, ts("2024-01-02 08:00:00"), 4.25),
        (4, 2, 102, None, None),
        (5, 3, 103, ts("2024-01-05 00:00:00"), 7.00),
        (6, 4, 999, ts("2024-01-06 00:00:00"), 8.00),
        (7, 4, 104, ts("2024-01-07 00:00:00"), 3.00),
        (8, 5, None, ts("2024-01-08 00:00:00"), 1.00),
    ], "id bigint, order_id bigint, inventory_item_id bigint, created_at timestamp_ntz, sale_price double")
    return items, inventory, products, centers


def test_most_sold_keeps_unmatched_items_in_null_groups(edge):
    items, inventory, products, centers = edge
    got = reports.most_sold_products(items, inventory, products, centers).collect()
    want = [(10, "Cap", "North", 2), (11, "Sock", "South", 2), (None, None, None, 2),
            (None, None, "South", 1), (11, "Sock", None, 1)]
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_order_summary_drops_unmatched_items(edge):
    items, inventory, products, _ = edge
    got = reports.order_summary(items, inventory, products).collect()
    want = [(1, 3, 25.25, 2, ts("2024-01-01 10:00:00"), ts("2024-01-03 09:00:00")),
            (2, 1, None, 1, None, None),
            (4, 1, 3.0, 1, ts("2024-01-07 00:00:00"), ts("2024-01-07 00:00:00"))]
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_repeated_catalog_id_multiplies_rows(spark, edge):
    items, inventory, products, centers = edge
    doubled = products.unionByName(spark.createDataFrame([(10, "Cap")], "id bigint, name string"))
    most = {(r.product_id, r.distribution_center): r.total_quantity_sold
            for r in reports.most_sold_products(items, inventory, doubled, centers).collect()}
    assert most[(10, "North")] == 4
    summary = {r.order_id: r for r in reports.order_summary(items, inventory, doubled).collect()}
    assert summary[1].total_items == 5
    assert summary[1].total_amount == pytest.approx(46.25)
    assert summary[1].unique_products == 2
    matched = reports.matched_order_items(items, inventory, doubled)
    assert matched.where("order_id = 1").count() == 5


def test_enrich_keeps_every_item_and_counts_like_the_report(edge):
    items, inventory, products, centers = edge
    enriched = reports.enrich_order_items(items, inventory, products, centers)
    report = reports.most_sold_products(items, inventory, products, centers)
    assert enriched.count() == report.agg({"total_quantity_sold": "sum"}).first()[0]
    row = enriched.where("order_item_id = 5").first()
    assert row.product_id is None and row.distribution_center == "South"


def test_top_products_tie_break_is_fixed(spark):
    report = spark.createDataFrame([
        (2, "b", "X", 5), (1, "a", "Y", 5), (1, "a", "X", 5), (None, None, None, 5), (3, "c", "Z", 9),
        (4, "d", "Z", 1)],
        "product_id bigint, product_name string, distribution_center string, total_quantity_sold bigint")
    got = [tuple(r) for r in reports.top_products(report, 5).collect()]
    assert got == [(1, 3, "c", "Z", 9), (2, None, None, None, 5), (3, 1, "a", "X", 5),
                   (4, 1, "a", "Y", 5), (5, 2, "b", "X", 5)]


def test_first_orders_sorted_ascending(spark):
    summary = spark.createDataFrame([(i,) for i in [9, 3, 7, 1, 5, 2, 8]], "order_id bigint")
    assert [r.order_id for r in reports.first_orders(summary, 5).collect()] == [1, 2, 3, 5, 7]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_laws_on_tables(spark, scale):
    from pyspark.sql import functions as F

    from helpers import data_dir

    root = data_dir(scale)
    most = reports.most_sold_products_at(spark, root)
    enriched = reports.enrich_order_items_at(spark, root)
    assert most.agg(F.sum("total_quantity_sold")).first()[0] == enriched.count()
    summary = reports.order_summary_at(spark, root)
    matched = reports.matched_order_items_at(spark, root)
    per_order = matched.groupBy("order_id").count()
    joined = summary.join(per_order, "order_id", "full_outer")
    assert joined.where(F.col("total_items").isNull() | F.col("count").isNull()
                        | (F.col("total_items") != F.col("count"))).count() == 0
    preview = [r.order_id for r in reports.table_preview_at(spark, root).collect()]
    assert preview == sorted(r.order_id for r in summary.orderBy("order_id").limit(5).collect())
