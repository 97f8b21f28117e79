"""Graph operators over edge DataFrames ``src, dst[, weight]``.

Adjacency lists are built with one grouped aggregation.  Degree counts,
reciprocal-link counts and graph summaries are sums and counts, so Spark
pre-aggregates them in every map task and a hub node with millions of links
costs one partial count per task, not one task holding all its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.frontier import RoundLog
from skein.session import BROADCAST_MAX_ROWS, partitioned_copy


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Flip every edge (``src`` and ``dst`` swap); other columns are kept."""
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *others).select(
        *edges.columns)


def in_neighbors(edges: DataFrame) -> DataFrame:
    """``node, sources``: sources of every edge into the node, repeats kept, ascending."""
    return edges.groupBy(F.col("dst").alias("node")).agg(
        F.sort_array(F.collect_list("src")).alias("sources"))


def out_neighbors(edges: DataFrame) -> DataFrame:
    """``node, targets``: targets of every edge out of the node, repeats kept, ascending."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.sort_array(F.collect_list("dst")).alias("targets"))


def weighted_adjacency(edges: DataFrame) -> DataFrame:
    """``src, neighbors``: one ``(dst, weight)`` entry per outgoing edge, by dst then weight."""
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("neighbors"))


def degrees(edges: DataFrame) -> DataFrame:
    """``node, in_degree, out_degree`` for every node touching an edge.

    Each edge contributes one row per endpoint and a single partial
    aggregation counts both directions.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    return ends.groupBy(F.col("e.node").alias("node")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"),
        F.sum("e.o").cast("bigint").alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``node, in_degree`` for every node with an incoming edge."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """``node_a, node_b, links_ab, links_ba`` for pairs linked both ways (a < b).

    Edges are keyed by their unordered pair and counted per direction in one
    aggregation, with no self-join.
    """
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    keyed = edges.where(F.col("src") != F.col("dst")).select(
        lo.alias("node_a"), hi.alias("node_b"), (F.col("src") == lo).alias("forward"))
    counted = keyed.groupBy("node_a", "node_b").agg(
        F.count(F.when(F.col("forward"), 1)).alias("links_ab"),
        F.count(F.when(~F.col("forward"), 1)).alias("links_ba"))
    return counted.where((F.col("links_ab") > 0) & (F.col("links_ba") > 0))


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: ``nodes, links, distinct_links, self_loops, max_in_degree``.

    Every edge is seen from both ends; one aggregation per node counts its
    incoming links, outgoing links, self-loops and distinct targets, and a
    second, global aggregation sums and maximises those.  Both steps are
    partial aggregations, and there is no join.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(True).alias("out"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("node"), F.lit(False).alias("out"), F.col("src").alias("other")))
    ).alias("e")).select("e.*")
    per_node = ends.groupBy("node").agg(
        F.count(F.when(~F.col("out"), 1)).alias("in_degree"),
        F.count(F.when(F.col("out"), 1)).alias("out_links"),
        F.count(F.when(F.col("out") & (F.col("node") == F.col("other")), 1)).alias("loops"),
        F.countDistinct(F.when(F.col("out"), F.col("other"))).alias("targets"))
    return per_node.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum("out_links"), F.lit(0)).cast("bigint").alias("links"),
        F.coalesce(F.sum("targets"), F.lit(0)).cast("bigint").alias("distinct_links"),
        F.coalesce(F.sum("loops"), F.lit(0)).cast("bigint").alias("self_loops"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("bigint").alias("max_in_degree"))


def reachable(edges: DataFrame, seeds: DataFrame, log_dir: str, max_rounds: int | None = None) -> DataFrame:
    """Breadth-first search: ``node, hops`` for every node reachable from ``seeds``.

    ``seeds`` has a ``node`` column (hops 0).  Each round joins the newest
    frontier with the edges and keeps targets not seen before; the visited
    set is the union of the per-round frontiers written under ``log_dir``.
    Only one row count per round is collected.
    """
    spark = edges.sparkSession
    log = RoundLog(spark, log_dir, "node bigint, hops int")
    links = partitioned_copy(edges.select("src", "dst").distinct(), "src", "links")
    frontier = log.write(0, seeds.select(F.col("node").cast("bigint")).distinct()
                         .withColumn("hops", F.lit(0)))
    size = frontier.count()
    r = 0
    try:
        while size > 0:
            r += 1
            if max_rounds is not None and r > max_rounds:
                break
            side = F.broadcast(frontier) if size <= BROADCAST_MAX_ROWS else frontier
            nxt = links.join(side, links.src == side.node).select(F.col("dst").alias("node")).distinct()
            visited = log.read_all(upto=r - 1).select("node")
            fresh = nxt.join(visited, "node", "left_anti").withColumn("hops", F.lit(r))
            frontier, counts = log.write(r, fresh, n=F.count(F.lit(1)))
            size = counts["n"]
    finally:
        links.unpersist()
    return log.read_all(upto=r).select("node", F.col("hops").cast("int"))
