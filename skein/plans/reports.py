"""The five text reports, from plain text files to plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import graph as gr
from skein.operators import similarity as sim
from skein.operators import text as tx
from skein.plans.corpus import TOP_K, most_frequent_terms
from skein.plans.graphs import routes_from
from skein.session import materialize
from skein.sources.feeds import parse_edges, parse_links, parse_sets, set_members
from skein.sources.lines import corpus_text
from skein.sources.textfiles import read_lines, write_report


def _letter_averages(lines: DataFrame) -> DataFrame:
    return tx.average_word_length(corpus_text(lines, once=True))


def _top_terms(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    return most_frequent_terms(corpus_text(lines, once=True), k)


def _in_neighbors(lines: DataFrame) -> DataFrame:
    return gr.in_neighbors(parse_links(lines, once=True).good)


def _routes(lines: DataFrame, source: int = 1) -> DataFrame:
    return routes_from(parse_edges(lines, once=True).good, source)


def _similar_pairs(lines: DataFrame, t: float = 0.8) -> DataFrame:
    return sim.similarity_join(set_members(materialize(parse_sets(lines).good, "sets")), t)


REPORTS = {"letter_avg": _letter_averages, "top_terms": _top_terms, "in_neighbors": _in_neighbors,
           "routes": _routes, "similar_pairs": _similar_pairs}


def text_report(spark: SparkSession, report: str, source_path: str, target_path: str,
                num_files: int | None = None, **settings) -> None:
    """Write one of ``REPORTS`` over the text file or folder ``source_path`` to ``target_path``.

    The report is spread over up to ``num_files`` files, in order of their
    names, without headers.  ``settings`` are ``k`` for top terms, ``source``
    for routes and ``t`` for similar pairs.
    """
    write_report(REPORTS[report](read_lines(spark, source_path), **settings), target_path, report, num_files)


def report_rows(spark: SparkSession, report: str, path: str) -> DataFrame:
    """A written report as a table: ``report, line_no, label, amount, list``.

    ``amount`` is the line's number and ``list`` its sources or route, if it has them.
    """
    fields = F.split("line", "\t")
    amount = None if report == "in_neighbors" else fields[1]
    items = {"in_neighbors": fields[1], "routes": fields[2]}.get(report)
    return read_lines(spark, path).select(
        F.lit(report).alias("report"), F.col("line_id").alias("line_no"), fields[0].alias("label"),
        (F.lit(None) if amount is None else amount).cast("double").alias("amount"),
        (F.lit(None) if items is None else items).cast("string").alias("list"))
