"""PageRank of a directed graph with parallel links and nodes without outgoing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.frontier import RoundLog
from skein.session import fresh_folder, partitioned_copy

# Steps that one written round takes.
STEPS = 4


def pagerank(links: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tolerance: float = 1e-9, log_dir: str | None = None) -> DataFrame:
    """``node, pagerank`` for every node that ``links`` name; the values sum to 1.

    A node passes the share ``damping`` of its value on to its links, each row
    counting once, or to all nodes alike if it has none.  The rest is spread
    over all nodes.  Links with a null end are ignored, and no links give no rows.

    What nodes without links pass on reaches all nodes alike, so it only scales
    the result.  Each step therefore follows the value that moved in the last
    one along the links, and adds it up.  Steps end when all that can still
    arrive anywhere is less than ``tolerance`` of what has arrived.
    """
    spark = links.sparkSession
    named = links.select(F.col(src).cast("bigint").alias("src"), F.col(dst).cast("bigint").alias("dst")).where("src is not null and dst is not null")
    counts = named.groupBy("src", "dst").agg(F.count("*").alias("n"))
    out = counts.groupBy("src").agg(F.sum("n").alias("out"))
    shares = partitioned_copy(counts.join(out, "src").select("src", "dst", (F.col("n") * damping / F.col("out")).alias("share")),
                              "src", "links")
    log = RoundLog(spark, log_dir or fresh_folder(spark, "pagerank"), "node bigint, total double, moved double")
    nodes = named.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    values = log.write(0, nodes.select("node", F.lit(1.0).alias("total"), F.lit(1.0).alias("moved")))
    turn = 0
    while True:
        steps = []
        for _ in range(STEPS):
            # Each step is cached, as the next one reads it twice.
            passed = (values.where("moved != 0").join(shares, F.col("node") == F.col("src"))
                      .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("moved") * F.col("share")).alias("arrived")))
            arrived = F.coalesce("arrived", F.lit(0.0))
            values = values.join(passed, "node", "left").select(
                "node", (F.col("total") + arrived).alias("total"), arrived.alias("moved")).persist()
            steps.append(values)
        turn += 1
        values, seen = log.write(turn, values, moved=F.sum("moved"), total=F.sum("total"))
        for step in steps:
            step.unpersist()
        if (seen["moved"] or 0.0) * damping / (1 - damping) <= tolerance * (seen["total"] or 0.0):
            break
    shares.unpersist()
    return values.select("node", (F.col("total") / F.lit(seen["total"])).alias("pagerank"))
