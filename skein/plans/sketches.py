"""Approximate corpus and graph statistics in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import sketches as sk
from skein.operators import text as tx
from skein.plans.graphs import links_of
from skein.session import read_table
from skein.sources.lines import corpus_text


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_text(read_table(spark, tables_dir, "corpus_lines"))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` terms on the most lines, found through a bounded frequent-items summary.

    Columns ``term, est_line_count``.
    """
    terms = tx.line_terms(_lines(spark, tables_dir)).select(F.col("term").alias("item"))
    top = sk.approx_top_items(terms, k)
    return top.select(F.col("item").alias("term"), F.col("count").alias("est_line_count"))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``distinct_terms``, a HyperLogLog estimate of the corpus vocabulary."""
    terms = tx.line_terms(_lines(spark, tables_dir)).select(F.col("term"))
    return sk.approx_distinct(terms, "term").select(F.col("distinct_term").alias("distinct_terms"))


def approx_word_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first letter: word count and approximate median and 90th percentile length."""
    words = tx.words(_lines(spark, tables_dir))
    q = sk.approx_quantiles(words, "letter", "length", {"p50": 0.5, "p90": 0.9})
    return q.select("letter", F.col("n").alias("word_count"), "p50", "p90")


def approx_in_degree_heavy_hitters(spark: SparkSession, tables_dir: str, phi: float = 0.001,
                                   eps: float = 0.0001) -> DataFrame:
    """Nodes receiving at least a ``phi`` share of all links: ``node, est_in_degree``."""
    targets = links_of(spark, tables_dir).select(F.col("dst").alias("item"))
    hh = sk.heavy_hitters(targets, phi, eps)
    return hh.select(F.col("item").alias("node"), F.col("est_count").alias("est_in_degree"))
