"""Streaming jobs over the edge, link and set feeds.

Lines are parsed with the same code as the batch jobs; on a stream the
``line_id`` de-duplication inside the parsers becomes a stateful streaming
de-duplication.  Per-batch outputs are written under ``batch_id=N`` folders
and overwritten when a batch is replayed, so every job is exactly-once
against its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import graph as gr
from skein.operators import paths as sp
from skein.operators import similarity as sim
from skein.operators.store import UpsertLog
from skein.session import materialize
from skein.sources.feeds import QUARANTINE_COLUMNS, classify_edge_lines, classify_link_lines, \
    classify_set_lines, set_members
from skein.streaming.common import (StreamSource, output_folder, run_until_caught_up,
                                    table_source)

EDGE_COLUMNS = ["line_id", "file_name", "line_no", "src", "dst", "weight"]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema + ", batch_id int").parquet(path)


def stream_edge_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       source: StreamSource | None = None) -> DataFrame:
    """Parse arriving edge lines into the typed edge table, quarantining bad ones.

    Returns the typed table ``line_id, file_name, line_no, src, dst, weight``;
    bad lines are in ``<out>/quarantine``.
    """
    out = output_folder(spark, out_dir, "edge-ingest")
    classified = classify_edge_lines(table_source(tables_dir, "edge_lines", source).read(spark))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch.where("good").select(*EDGE_COLUMNS), f"{out}/edges", batch_id)
        _write_batch(batch.where(~F.col("blank") & ~F.col("good")).select(*QUARANTINE_COLUMNS),
                     f"{out}/quarantine", batch_id)
        batch.unpersist()

    run_until_caught_up(classified.writeStream.foreachBatch(sink), f"{out}/_checkpoints/edges")
    return _read_batches(spark, f"{out}/edges",
                         "line_id bigint, file_name string, line_no bigint, src bigint, dst bigint, "
                         "weight double").select(*EDGE_COLUMNS)


def stream_in_neighbors_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               source: StreamSource | None = None) -> DataFrame:
    """Keep ``node, sources`` lists current as link lines arrive; quarantine bad lines.

    One streaming aggregation (update mode) emits the full list of every node
    that gained links in a micro-batch; lists are upserted keyed by node.  A
    second query appends malformed lines to the quarantine table.
    """
    out = output_folder(spark, out_dir, "in-neighbors")
    src = table_source(tables_dir, "link_lines", source)
    classified = classify_link_lines(src.read(spark))
    lists = gr.in_neighbors(classified.where("good").select("src", "dst"))
    log = UpsertLog(spark, f"{out}/in_neighbors", ["node"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, batch.select("node", F.sort_array("sources").alias("sources")))

    run_until_caught_up(lists.writeStream.outputMode("update").foreachBatch(upsert),
                        f"{out}/_checkpoints/in_neighbors")

    bad = classify_link_lines(src.read(spark))
    bad = bad.where(~F.col("blank") & ~F.col("good")).select(*QUARANTINE_COLUMNS)
    run_until_caught_up(bad.writeStream.format("parquet").option("path", f"{out}/quarantine"),
                        f"{out}/_checkpoints/quarantine")
    return log.current("node bigint, sources array<bigint>").select("node", "sources")


ROUTE_TABLE_SCHEMA = "source bigint, node bigint, dist double, hops int, path array<bigint>"


def incremental_shortest_paths(spark: SparkSession, tables_dir: str, source: int = 1,
                               out_dir: str | None = None,
                               stream: StreamSource | None = None) -> DataFrame:
    """Keep cheapest routes from ``source`` current as weighted edges arrive.

    Each micro-batch appends its good edges to the edge table, restarts the
    relaxation only from nodes that begin a new edge (plus the source on the
    first batch), compares candidates with the routes settled so far, and
    upserts the routes that improved.  A negative cycle fails the stream.
    Returns ``node, dist, hops, route``.
    """
    out = output_folder(spark, out_dir, "incremental-routes")
    classified = classify_edge_lines(table_source(tables_dir, "edge_lines", stream).read(spark))
    routes_log = UpsertLog(spark, f"{out}/routes", ["source", "node"])
    edge_schema = "src bigint, dst bigint, weight double"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch.where("good").select("src", "dst", "weight"), f"{out}/edges", batch_id)
        _write_batch(batch.where(~F.col("blank") & ~F.col("good")).select(*QUARANTINE_COLUMNS),
                     f"{out}/quarantine", batch_id)
        batch.unpersist()
        edges = _read_batches(spark, f"{out}/edges", edge_schema).where(
            F.col("batch_id") <= F.lit(batch_id)).select("src", "dst", "weight")
        new_edges = _read_batches(spark, f"{out}/edges", edge_schema).where(
            F.col("batch_id") == F.lit(batch_id))
        base = routes_log.current(ROUTE_TABLE_SCHEMA, before=batch_id).select(
            "source", "node", "dist", F.col("hops").cast("int"), "path")
        starts = new_edges.select(F.col("src").alias("node")).distinct()
        seeds = base.join(starts, "node", "left_semi").unionByName(
            sp.seed_routes(spark, [source]).join(base.select("source", "node"), ["source", "node"],
                                                 "left_anti"))
        routes = sp.shortest_routes(edges, seeds, f"{out}/rounds/batch-{batch_id}-{uuid.uuid4().hex}",
                                    base=base, resume=False)
        improved = routes.join(base.select("source", "node", F.struct("dist", "hops", "path").alias("old")),
                               ["source", "node"], "left").where(
            F.col("old").isNull() | (F.struct("dist", "hops", "path") < F.col("old"))).drop("old")
        routes_log.write(batch_id, improved)

    run_until_caught_up(classified.writeStream.foreachBatch(sink), f"{out}/_checkpoints/routes")
    current = routes_log.current(ROUTE_TABLE_SCHEMA)
    return current.select("node", "dist", F.col("hops").cast("int"), sp.route_text().alias("route"))


SET_LINE_SCHEMA = "set_id bigint, line_id bigint, tokens array<string>"
SET_TABLE_SCHEMA = "set_id bigint, tokens array<string>"
PAIR_SCHEMA = "id_a bigint, id_b bigint, jaccard double"


def stream_similarity_join(spark: SparkSession, tables_dir: str, t: float = 0.8,
                           out_dir: str | None = None,
                           source: StreamSource | None = None) -> DataFrame:
    """Keep the exact list of similar set pairs current as set records arrive.

    Per micro-batch: the batch's lines are added to the line table; the ids it
    touched are re-checked against all their lines; ids that became kept are
    joined against every kept set (pairs with at least one new id only), and
    ids that became conflicting are removed with all their pairs.  Returns
    ``id_a, id_b, jaccard``.
    """
    if not (0.0 < t <= 1.0):
        raise ValueError(f"threshold must lie in (0, 1], got {t}")
    out = output_folder(spark, out_dir, "similarity")
    classified = classify_set_lines(table_source(tables_dir, "set_lines", source).read(spark))
    sets_log = UpsertLog(spark, f"{out}/sets", ["set_id"])
    pairs_log = UpsertLog(spark, f"{out}/pairs", ["id_a", "id_b"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch.where("id_ok").select("set_id", "line_id", "tokens"), f"{out}/lines", batch_id)
        _write_batch(batch.where(~F.col("blank") & ~F.col("id_ok")).select(*QUARANTINE_COLUMNS),
                     f"{out}/quarantine", batch_id)
        touched = batch.where("id_ok").select("set_id").distinct()
        lines = _read_batches(spark, f"{out}/lines", SET_LINE_SCHEMA).where(
            F.col("batch_id") <= F.lit(batch_id))
        status = (lines.join(touched, "set_id", "left_semi").groupBy("set_id")
                  .agg(F.min("tokens").alias("lo"), F.max("tokens").alias("hi")))
        before = sets_log.current(SET_TABLE_SCHEMA, before=batch_id, only=touched)
        known = before.select("set_id", F.lit(True).alias("known"))
        status = materialize(status.join(known, "set_id", "left").withColumn("known", F.coalesce("known", F.lit(False))), "status")
        fresh = status.where((F.col("lo") == F.col("hi")) & ~F.col("known")).select(
            "set_id", F.col("lo").alias("tokens"))
        dropped = status.where((F.col("lo") != F.col("hi")) & F.col("known")).select("set_id")
        sets_log.write(batch_id, fresh.withColumn("deleted", F.lit(False)).unionByName(
            dropped.withColumn("tokens", F.lit(None).cast("array<string>"))
            .withColumn("deleted", F.lit(True))))
        kept = materialize(sets_log.current(SET_TABLE_SCHEMA, before=batch_id + 1), "sets")
        added = sim.similarity_join(set_members(kept), t, fresh=fresh.select("set_id")).select(
            "id_a", "id_b", "jaccard").withColumn("deleted", F.lit(False))
        old_pairs = pairs_log.current(PAIR_SCHEMA, before=batch_id)
        gone = dropped.select("set_id")
        retracted = (old_pairs.join(gone.withColumnRenamed("set_id", "id_a"), "id_a", "left_semi")
                     .unionByName(old_pairs.join(gone.withColumnRenamed("set_id", "id_b"), "id_b",
                                                 "left_semi"))
                     .distinct().withColumn("deleted", F.lit(True)))
        pairs_log.write(batch_id, added.unionByName(retracted))
        batch.unpersist()

    run_until_caught_up(classified.writeStream.foreachBatch(sink), f"{out}/_checkpoints/pairs")
    return pairs_log.current(PAIR_SCHEMA).select("id_a", "id_b", "jaccard")
