"""Connected components of an undirected graph that may have very large parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.frontier import RoundLog
from skein.session import fresh_folder


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", log_dir: str | None = None) -> DataFrame:
    """Name each linked node's component by its smallest node.

    ``edges`` links nodes ``a`` and ``b`` either way round; repeated edges,
    self-loops and edges with a null end are harmless.  Returns ``node,
    component`` for every node that an edge names.

    Each round hangs the neighbours of every node under the smallest of them,
    first the larger neighbours and then the smaller ones, so that long chains
    shorten by a constant factor.  Rounds end when every node hangs directly
    under its component's smallest node.  They are written to ``log_dir``, by
    default a new folder below the shared root, so a lost executor costs one
    round at most, and a stopped run over the same edges resumes there.
    """
    named = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    nodes = named.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    spark = edges.sparkSession
    log = RoundLog(spark, log_dir or fresh_folder(spark, "components"), "node bigint, parent bigint")
    turn = log.last_finished()
    if turn is None:
        turn = 0
        log.write(0, named.where("a != b").select(
            F.greatest("a", "b").cast("bigint").alias("node"), F.least("a", "b").cast("bigint").alias("parent")).distinct())
    links, before = log.read(turn), None
    while True:
        both = links.union(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        least = both.groupBy("node").agg(F.min("parent").alias("least"))
        larger = (both.join(least, "node").where("parent > node")
                  .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent")))
        lowest = links.groupBy("node").agg(F.min("parent").alias("least"))
        larger = larger.union(lowest.select("node", F.col("least").alias("parent"))).distinct()
        smallest = larger.groupBy("node").agg(F.min("parent").alias("least"))
        smaller = (larger.join(smallest, "node")
                   .select(F.explode(F.array(F.struct("node", F.col("least").alias("parent")),
                                             F.struct(F.col("parent").alias("node"), F.col("least").alias("parent")))).alias("e"))
                   .select("e.*").where("node != parent").distinct())
        turn += 1
        links = log.write(turn, smaller)
        after = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return nodes.join(links, "node", "left").select(
        "node", F.coalesce("parent", "node").alias("component"))
