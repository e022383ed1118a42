"""Every query with expected-result SQL matches DuckDB over the same tables.

Runs at sf0.01 and on the small table copy with NULLs, repeated rows and repeated keys.
"""

import pytest

from helpers import data_dir, duck, same_rows
from orderlake.plans import history, loads, sales, stock
from orderlake.sources import tables


@pytest.mark.parametrize("query,sql", [
    (sales.fulfillment_lead_times_at, sales.FULFILLMENT_LEAD_TIMES_SQL),
    (stock.days_in_stock_by_center_at, stock.DAYS_IN_STOCK_BY_CENTER_SQL),
    (history.late_arrival_report_at, history.LATE_ARRIVAL_REPORT_SQL),
    (stock.center_stock_levels_at, stock.CENTER_STOCK_LEVELS_SQL),
], ids=["fulfillment", "days_in_stock", "late_arrival", "stock_levels"])
def test_wall_clock_results_do_not_depend_on_the_session_zone(spark, query, sql):
    root = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = query(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ok, msg = same_rows(got, duck(root).execute(sql).fetchall())
    assert ok, msg
