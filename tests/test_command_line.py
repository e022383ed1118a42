from helpers import data_dir

from orderlake.__main__ import main
from orderlake.plans import loads
from orderlake.plans.reports import order_summary_at
from orderlake.sinks.targets import FolderTarget


def test_publish_replaces_the_report_table(spark, tmp_path):
    root, to = data_dir("sf0.001"), str(tmp_path / "warehouse")
    for _ in range(2):
        assert main(["publish", "order-summary", "--tables", root, "--to", to]) == 0
    assert FolderTarget(to).read(spark, "ORDER_SUMMARY").count() == order_summary_at(spark, root).count()


def test_load_takes_named_files(spark, tmp_path):
    (tmp_path / "cleaned_centers.csv").write_text("id,name\n1,North\n2,South\n3,West\n")
    args = ["load", str(tmp_path), "--file", "cleaned_centers.csv=CENTERS", "--limit", "2", "--to", str(tmp_path / "out")]
    assert main(args) == 0
    assert [tuple(r) for r in FolderTarget(str(tmp_path / "out")).read(spark, "CENTERS").orderBy("id").collect()] == [
        (1, "North"), (2, "South")]


def test_refresh_reports_failed_tables(spark, tmp_path):
    (tmp_path / "cleaned_products.csv").write_text("id,name\n1,Hat\n")
    assert main(["refresh", str(tmp_path), "--to", str(tmp_path / "out")]) == 1  # the reports lack their inputs
    assert FolderTarget(str(tmp_path / "out")).read(spark, "PRODUCTS").count() == 1


def test_a_report_without_its_input_keeps_its_rows(spark, tmp_path, capsys):
    # Rows made up for the test.
    for name, text in {"order_items": "id,order_id,inventory_item_id,sale_price,created_at\n1,5,7,2.5,2024-05-01 10:00:00\n",
                       "inventory_items": "id,product_id,product_distribution_center_id\n7,9,1\n", "products": "id,name\n9,Hat\n",
                       "distribution_centers": "id,name\n1,North\n"}.items():
        (tmp_path / f"cleaned_{name}.csv").write_text(text)
    to = str(tmp_path / "warehouse")
    commands = [["publish", report, "--delivered", str(tmp_path), "--to", to] for report in ("most-sold-products", "order-summary")]
    assert [main(c) for c in commands] == [0, 0]
    (tmp_path / "cleaned_distribution_centers.csv").unlink()
    assert [main(c) for c in commands] == [1, 0]
    assert "cleaned_distribution_centers.csv" in capsys.readouterr().out
    target = FolderTarget(to)
    assert [tuple(r) for r in target.read(spark, "MOST_SOLD_PRODUCTS").collect()] == [(9, "Hat", "North", 1)]
    assert {r["table_name"]: r["status"] for r in loads.last_status(spark, target).collect()} == {
        "MOST_SOLD_PRODUCTS": "skipped", "ORDER_SUMMARY": "loaded"}
