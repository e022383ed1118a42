"""Approximate aggregates within their stated bounds, and connected components against
a plain union-find, on the test tables and on made-up graphs."""

import math
import random

import pytest

from helpers import data_dir, duck
from orderlake.operators.graph import component_sizes, connected_components, star_edges
from orderlake.plans import approx, graphs


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    got = {r.product_id: r for r in approx.approx_distinct_buyers_per_product_at(spark, root).collect()}
    for p, n, b in con.execute(
            "SELECT product_id, COUNT(*), COUNT(DISTINCT user_id) FROM order_items GROUP BY 1").fetchall():
        assert got[p].rows == n
        assert abs(got[p].buyers_estimate - b) <= (0.05 * b if b >= 100 else 5)
    got = {r.day: r for r in approx.approx_daily_active_shoppers_at(spark, root).collect()}
    for d, n, b in con.execute("SELECT CAST(created_at AS DATE), COUNT(DISTINCT id), COUNT(DISTINCT user_id) "
                               "FROM order_items GROUP BY 1").fetchall():
        assert got[d].items == n
        assert abs(got[d].shoppers_estimate - b) <= (0.05 * b if b >= 100 else 5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    rows = con.execute("""
        WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id
                     ORDER BY exported_at DESC) AS rn FROM order_items) WHERE rn = 1),
        cat AS (SELECT id, MIN(category) AS category FROM products GROUP BY id)
        SELECT cat.category, cur.sale_price FROM cur LEFT JOIN cat ON cur.product_id = cat.id
        WHERE cur.sale_price IS NOT NULL""").fetchall()
    by_cat = {}
    for c, v in rows:
        by_cat.setdefault(c, []).append(v)
    got = {r.category: r for r in approx.approx_sale_price_quantiles_at(spark, root).collect()}
    assert set(got) == set(by_cat)
    for c, vals in by_cat.items():
        vals.sort()
        n = len(vals)
        assert got[c].prices == n
        assert got[c].p50 <= got[c].p90 <= got[c].p99
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            k = max(1, math.ceil(q * n))
            lo, hi = max(1, k - math.ceil(0.01 * n)), min(n, k + math.ceil(0.01 * n))
            assert vals[lo - 1] <= v <= vals[hi - 1]


def test_top_selling_products_bounds(spark):
    rnd = random.Random(5)
    keys = [1] * 3000 + [2] * 800 + [3] * 120 + [rnd.randint(10, 5000) for _ in range(20000)] + [None] * 50
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "product_id long").repartition(7)
    n = len(keys)
    got = {r.product_id: r.units_estimate for r in approx.top_selling_products(df).collect()}
    counts = {}
    for k in keys:
        if k is not None:
            counts[k] = counts.get(k, 0) + 1
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if k in got:
            assert abs(got[k] - c) <= 0.0005 * n


def test_top_products_on_tables(spark):
    root = data_dir("sf0.01")
    con = duck(root)
    n = con.execute("SELECT COUNT(*) FROM order_items").fetchone()[0]
    units = dict(con.execute("SELECT product_id, COUNT(*) FROM order_items WHERE product_id IS NOT NULL "
                             "GROUP BY 1").fetchall())
    got = {r.product_id: r.units_estimate for r in approx.approx_top_products_at(spark, root).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * n} <= set(got)
    assert not {p for p, u in units.items() if u < 0.005 * n} & set(got)
    assert all(abs(got[p] - units[p]) <= 0.001 * n for p in got)


def test_components_of_made_up_graph(spark):
    rnd = random.Random(11)
    # A long chain, a hub with many spokes, scattered pairs and isolated nodes.
    pairs = [(i, i + 1) for i in range(0, 300)] + [(1000, j) for j in range(1001, 1400)]
    pairs += [(rnd.randint(2000, 3000), rnd.randint(2000, 3000)) for _ in range(400)]
    pairs += [(x, x) for x in range(5000, 5010)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.node: (r.component, r.component_size)
           for r in component_sizes(connected_components(spark, edges)).collect()}
    assert got == union_find(pairs)


def test_star_edges_do_not_pair_members(spark):
    members = spark.createDataFrame([(1, 5), (1, 3), (1, 9), (2, 4), (2, None)], "g long, v long")
    got = sorted(tuple(r) for r in star_edges(members, "g", "v").collect())
    assert got == [(3, 3), (4, 4), (5, 3), (9, 3)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_copurchase_and_identity_clusters(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    rows = con.execute("""
        WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id
                     ORDER BY exported_at DESC) AS rn FROM order_items) WHERE rn = 1)
        SELECT order_id, product_id FROM cur
        WHERE status IS DISTINCT FROM 'Cancelled' AND product_id IS NOT NULL""").fetchall()
    first = {}
    pairs = []
    for o, p in rows:
        pairs.append((p, first.setdefault(o, p)))
    got = {r.product_id: (r.component_id, r.component_size)
           for r in graphs.copurchase_product_components_at(spark, root).collect()}
    assert got == union_find(pairs)

    keys, pairs = {}, []
    for i, e, a, pc in con.execute("SELECT id, lower(trim(email)), lower(trim(street_address)), postal_code "
                                   "FROM shoppers").fetchall():
        pairs.append((i, i))
        for k in ([("e", e)] if e is not None else []) + ([("a", a, pc)] if a is not None and pc is not None else []):
            pairs.append((i, keys.setdefault(k, i)))
    got = {r.shopper_id: (r.cluster_id, r.cluster_size)
           for r in graphs.shopper_identity_clusters_at(spark, root).collect()}
    assert got == union_find(pairs)
