"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014). Every round is a few
aggregations and joins keyed by node, so no component is ever gathered into
one task, and the rounds needed grow with the logarithm of the component
size rather than its diameter. Each round's edges are checkpointed to the
session's checkpoint folder to cut the lineage.

Edges are kept canonical, (a, b) with a > b. At the fixed point every
component is a star whose centre is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A node with more neighbours than this is joined through a broadcast. There
# are at most 2 * edges / HOT_DEGREE such nodes.
HOT_DEGREE = 1_000_000


def _canonical(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _with_least(e: DataFrame, key: str, low: DataFrame, hot_degree: int) -> DataFrame:
    """Join every edge with ``low`` (key, m, degree) of its node ``key``."""
    hot = F.broadcast(low.where(F.col("degree") > hot_degree))
    return e.join(hot, key).unionByName(e.join(hot, key, "left_anti").join(low, key))


def _large_star(e: DataFrame, hot_degree: int) -> DataFrame:
    """Link every node to the smallest node of its larger neighbour's
    neighbourhood: (a, b) becomes (a, min(N(b) + b))."""
    both = e.select(F.col("b").alias("n"), F.col("a").alias("v")).unionByName(
        e.select(F.col("a").alias("n"), F.col("b").alias("v")))
    low = both.groupBy("n").agg(F.min("v").alias("m"), F.count("v").alias("degree"))
    low = low.select(F.col("n").alias("b"), F.least("n", "m").alias("m"), "degree")
    return _with_least(e, "b", low, hot_degree).select("a", F.col("m").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


def _small_star(e: DataFrame, hot_degree: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = e.groupBy("a").agg(F.min("b").alias("m"), F.count("b").alias("degree"))
    joined = _with_least(e, "a", low, hot_degree)
    spokes = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b"))
    centre = low.select("a", F.col("m").alias("b"))
    return spokes.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge points at a node that has no smaller neighbour
    and every node has at most one smaller neighbour."""
    centres = e.select(F.col("b").alias("n")).distinct()
    leaves = e.groupBy("a").agg(F.count(F.lit(1)).alias("k"))
    crossing = leaves.join(centres, leaves["a"] == centres["n"], "inner").limit(1).count()
    multi = leaves.where(F.col("k") > 1).limit(1).count()
    return crossing == 0 and multi == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", hot_degree: int = HOT_DEGREE) -> DataFrame:
    """(node, root) for every node of ``edges``; root is the smallest node of
    its component. Nodes are non-null longs; self-loops are ignored."""
    e = _canonical(edges, src, dst).checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e, hot_degree), hot_degree).checkpoint()
    leaves = e.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = e.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return leaves.unionByName(roots)


def label_nodes(nodes: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Append ``root`` to every row of ``nodes``; a node without edges is its own root."""
    return nodes.join(components.withColumnRenamed("node", node_col), node_col, "left").withColumn(
        "root", F.coalesce(F.col("root"), F.col(node_col)))
