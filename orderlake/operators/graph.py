"""Connected components of large graphs with DataFrame operations.

The graph is an edge list of 64-bit node ids. Components are found with the
alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): every round is one aggregate and one join keyed by
node, hub nodes are handled by partial aggregation and adaptive skew splitting, and
the number of rounds grows with the logarithm of the graph size. The result labels
every node with the least node id of its component.

Callers link the members of a group (an order's products, the accounts sharing an
email) to the group's least member, a star, rather than to each other, so a group of
n members adds n edges instead of n squared.

Each round's edges are checkpointed to the shared checkpoint folder, which cuts the
lineage and lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root

MAX_ROUNDS = 60


def star_edges(members: DataFrame, group: str, member: str) -> DataFrame:
    """Edges linking every member of a group to the group's least member (self-loops for
    the least member itself, so single members stay in the graph)."""
    m = members.select(F.col(group).alias("g"), F.col(member).alias("v")).where(
        F.col("g").isNotNull() & F.col("v").isNotNull()).distinct()
    least = m.groupBy("g").agg(F.min("v").alias("root"))
    return m.join(least, "g").select(F.col("v").alias("src"), F.col("root").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (both.where(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .union(least.select("src", F.col("m").alias("dst")))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    return (oriented.join(least, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .union(least.select("src", F.col("m").alias("dst")))
            .distinct())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``src``, ``dst``)."""
    checkpoint_root(spark)
    current = edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).distinct().checkpoint()
    for _ in range(MAX_ROUNDS):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every edge points from a node to its component's least node.
    labels = current.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
    return labels.select("node", F.least("node", "component").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, F.col("component") == F.col("_c")).drop("_c")
