"""Streaming corpus jobs: clean load, letter statistics, term counts, hourly top terms.

Redeliveries are dropped with a streaming de-duplication on ``line_id``,
which keeps one state entry per id (sharded by id across tasks), so a line
redelivered days later still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.numbers import utc_hour
from skein.functions.text import strip_line_residue
from skein.operators import text as tx
from skein.operators.sketches import merged_quantiles, value_summaries
from skein.operators.store import UpsertLog
from skein.sources.lines import LINE_COLUMNS
from skein.streaming.common import (LINE_SCHEMA, StreamSource, output_folder,
                                    run_until_caught_up, table_source)


def _clean_stream(spark: SparkSession, tables_dir: str, source: StreamSource | None) -> DataFrame:
    raw = table_source(tables_dir, "corpus_lines", source).read(spark)
    return (raw.where(F.col("line").isNotNull()).dropDuplicates(["line_id"])
            .withColumn("line", strip_line_residue("line")).select(*LINE_COLUMNS))


def stream_corpus_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         source: StreamSource | None = None) -> DataFrame:
    """Append each new non-null line to the clean line table exactly once.

    The parquet file sink commits each micro-batch atomically with the
    checkpoint, so a restart neither loses nor repeats a line.  Returns the
    clean table ``line_id, file_name, line_no, line, loaded_at``.
    """
    out = output_folder(spark, out_dir, "corpus-dedupe")
    clean = _clean_stream(spark, tables_dir, source)
    writer = clean.writeStream.format("parquet").option("path", f"{out}/lines").outputMode("append")
    run_until_caught_up(writer, f"{out}/_checkpoints/lines")
    return spark.read.schema(LINE_SCHEMA).parquet(f"{out}/lines").select(*LINE_COLUMNS)


def _upsert_sink(log: UpsertLog, prepare=None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, prepare(batch) if prepare else batch)
    return sink


def stream_letter_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        source: StreamSource | None = None) -> DataFrame:
    """Keep per-letter ``total_length, word_count, avg_length`` current as lines arrive.

    A streaming aggregation in update mode emits the new totals of the letters
    a micro-batch touched; they are upserted into a table keyed by letter.
    """
    out = output_folder(spark, out_dir, "letter-stats")
    stats = tx.letter_length_stats(tx.words(_clean_stream(spark, tables_dir, source)))
    log = UpsertLog(spark, f"{out}/letters", ["letter"])
    writer = stats.writeStream.outputMode("update").foreachBatch(_upsert_sink(log, tx.with_average))
    run_until_caught_up(writer, f"{out}/_checkpoints/letters")
    return log.current("letter string, total_length bigint, word_count bigint, avg_length double").select(
        "letter", "avg_length", "total_length", "word_count")


def stream_term_frequency_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 source: StreamSource | None = None) -> DataFrame:
    """Keep ``term, line_count`` current as lines arrive (upserted per micro-batch)."""
    out = output_folder(spark, out_dir, "term-frequency")
    freq = tx.line_frequency(tx.line_terms(_clean_stream(spark, tables_dir, source)))
    log = UpsertLog(spark, f"{out}/terms", ["term"])
    writer = freq.writeStream.outputMode("update").foreachBatch(_upsert_sink(log))
    run_until_caught_up(writer, f"{out}/_checkpoints/terms")
    return log.current("term string, line_count bigint").select("term", "line_count")


TOP_SCHEMA = "window_start timestamp, rank int, term string, line_count bigint"


def _rank_top(rows: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("window_start").orderBy(F.col("line_count").desc(), F.col("term"))
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int"), "term", "line_count"))


def stream_hourly_top_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            source: StreamSource | None = None, k: int = 3) -> DataFrame:
    """Top ``k`` terms per UTC hour of loading, corrected when late lines arrive.

    Per-hour term counts are a streaming aggregation in update mode.  Counts
    only grow, so a window's new top k lies within its old top k plus the
    terms whose counts changed in this micro-batch; each batch re-ranks just
    those and upserts the touched windows' rows, keyed by window and rank.
    """
    out = output_folder(spark, out_dir, "hourly-top")
    lines = _clean_stream(spark, tables_dir, source).withColumn(
        "window_start", utc_hour("loaded_at"))
    counts = tx.line_frequency(tx.line_terms(lines, ["window_start"]), by=["window_start"])
    top_log = UpsertLog(spark, f"{out}/top", ["window_start", "rank"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("window_start", "term", "line_count").persist()
        touched = changed.select("window_start").distinct()
        previous = (top_log.current(TOP_SCHEMA, before=batch_id, only=touched)
                    .select("window_start", "term", "line_count"))
        merged = changed.unionByName(previous).groupBy("window_start", "term").agg(
            F.max("line_count").alias("line_count"))
        top_log.write(batch_id, _rank_top(merged, k))
        changed.unpersist()

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(sink),
                        f"{out}/_checkpoints/top")
    return top_log.current(TOP_SCHEMA).select("window_start", "rank", "term", "line_count")


def windowed_top_terms_with_watermark(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                      source: StreamSource | None = None, delay: str = "2 hours",
                                      k: int = 3) -> DataFrame:
    """Hourly top ``k`` terms, final once the watermark passes the hour.

    Lines arriving more than ``delay`` behind the latest load time seen are
    dropped; each closed hour is emitted once in append mode and ranked in its
    micro-batch.  Columns ``window_start, rank, term, line_count``.
    """
    out = output_folder(spark, out_dir, "watermarked-top")
    raw = table_source(tables_dir, "corpus_lines", source).read(spark)
    lines = (raw.where(F.col("line").isNotNull()).withWatermark("loaded_at", delay)
             .dropDuplicatesWithinWatermark(["line_id"])
             .withColumn("line", strip_line_residue("line")))
    terms = tx.line_terms(lines, ["loaded_at"])
    counts = terms.groupBy(F.window("loaded_at", "1 hour").alias("w"), "term").agg(
        F.count(F.lit(1)).alias("line_count"))
    log = UpsertLog(spark, f"{out}/top", ["window_start", "rank"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), "term", "line_count")
        log.write(batch_id, _rank_top(rows, k))

    run_until_caught_up(counts.writeStream.outputMode("append").foreachBatch(sink),
                        f"{out}/_checkpoints/top")
    return log.current(TOP_SCHEMA).select("window_start", "rank", "term", "line_count")


QUANTILE_SCHEMA = "letter string, word_count bigint, p50 int, p90 int, summary binary"


def stream_word_length_quantiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 source: StreamSource | None = None) -> DataFrame:
    """Keep each first letter's approximate median and 90th percentile of word length current.

    Each micro-batch is summarised in one KLL sketch per letter, which is merged
    into the stored one of bounded size.  A replayed batch merges into what
    earlier batches stored, so no line counts twice.  Returns ``letter,
    word_count, p50, p90``; the count is exact.
    """
    out = output_folder(spark, out_dir, "word-length-quantiles")
    log = UpsertLog(spark, f"{out}/quantiles", ["letter"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        stored = log.current(QUANTILE_SCHEMA, before=batch_id).select("letter", "summary")
        log.write(batch_id, merged_quantiles(value_summaries(batch, "letter", "length"), stored, "letter",
                                             {"p50": 0.5, "p90": 0.9}).withColumnRenamed("n", "word_count"))

    words = tx.words(_clean_stream(spark, tables_dir, source)).select("letter", "length")
    run_until_caught_up(words.writeStream.outputMode("append").foreachBatch(sink), f"{out}/_checkpoints/quantiles")
    return log.current(QUANTILE_SCHEMA).select("letter", "word_count", "p50", "p90")
