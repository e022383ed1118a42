"""Models: held-out quality of the return-risk score, and the shape and laws of the
segments and the forecast."""

import pytest
from pyspark.sql import functions as F

from helpers import data_dir


def test_recommendations_match_a_plain_python_ranking(spark):
    from helpers import duck
    from orderlake.plans import recommend

    root = data_dir("sf0.01")
    con = duck(root)
    bought = con.execute("""
        WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id
                     ORDER BY exported_at DESC) AS rn FROM order_items) WHERE rn = 1)
        SELECT DISTINCT user_id, product_id FROM cur
        WHERE status IS DISTINCT FROM 'Cancelled' AND user_id IS NOT NULL AND product_id IS NOT NULL
    """).fetchall()
    attrs = {i: f"{c or '?'} / {d or '?'}" for i, c, d in con.execute(
        "SELECT id, MIN(category), MIN(department) FROM products GROUP BY id").fetchall()}
    owned, per_taste = {}, {}
    for u, p in bought:
        owned.setdefault(u, set()).add(p)
        key = (u, attrs.get(p, "?"))
        per_taste[key] = per_taste.get(key, 0) + 1
    taste = {}
    for (u, t), n in per_taste.items():
        if u not in taste or (-n, t) < (-taste[u][1], taste[u][0]):
            taste[u] = (t, n)
    counts = {}
    for u, p in bought:
        for group in (taste[u][0], "*"):
            counts.setdefault(group, {}).setdefault(p, 0)
            counts[group][p] += 1
    ranked = {g: [p for p, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))] for g, c in counts.items()}
    want = {}
    for u in owned:
        picks = []
        for group in (taste[u][0], "*"):
            for p in ranked[group]:
                if p not in owned[u] and p not in picks and len(picks) < 10:
                    picks.append(p)
        want[u] = picks
    got = {}
    for r in recommend.product_recommendations_at(spark, root).collect():
        got.setdefault(r.shopper_id, {})[r.rank] = r.product_id
    assert set(got) == set(want)
    for u, picks in want.items():
        assert [got[u][i + 1] for i in range(len(picks))] == picks


def _sales(spark, bought):
    """Made-up order items, one for each (shopper, product)."""
    rows = [(i, u, p, "Complete") for i, (u, p) in enumerate(bought)]
    return spark.createDataFrame(rows, "id long, user_id long, product_id long, status string").withColumn(
        "exported_at", F.expr("timestamp_ntz'2024-01-01 00:00:00'"))


def test_recommendations_never_rank_a_whole_catalog_in_one_task(spark):
    from orderlake.plans import recommend

    products = spark.createDataFrame([(p, "Hats", "Men", 1.0, 1.0, "Cap", "B") for p in range(5)],
                                     "id long, category string, department string, retail_price double, cost double, name string, brand string")
    plan = recommend.recommend_products(_sales(spark, [(1, 1), (2, 2), (2, 3)]), products)._jdf.queryExecution().optimizedPlan().toString()
    ranked = [line for line in plan.splitlines() if "Window [row_number()" in line and "shopper_taste" in line]
    limited = [line for line in plan.splitlines() if "WindowGroupLimit" in line and "shopper_taste" in line]
    assert ranked and len(limited) >= len(ranked)


def test_a_bulk_buyer_is_recommended_what_is_left(spark):
    from orderlake.plans import recommend

    products = spark.createDataFrame([(p, "Hats", "Men", 1.0, 1.0, "Cap", "B") for p in range(1115)],
                                     "id long, category string, department string, retail_price double, cost double, name string, brand string")
    sales = _sales(spark, [(1, p) for p in range(1100)] + [(2, p) for p in range(1100, 1115)])
    got = {(r.shopper_id, r.rank): r.product_id for r in recommend.recommend_products(sales, products).collect()}
    assert got == {(1, i + 1): 1100 + i for i in range(10)} | {(2, i + 1): i for i in range(10)}
