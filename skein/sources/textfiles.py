"""Plain text files in and out: line readers and ordered report writers.

Readers turn text files into the same ``line`` column the table parsers use,
so files in the original formats (``edge_id src dst weight``, ``src dst``,
``id tok tok ...`` or free text) load through the same code paths.

Report writers produce header-less text part files in a fixed layout, ordered
by the layout's keys: a global sort range-partitions the rows, so part files
are in order and rows are in order within each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.session import broadcast_if_small, materialize
from skein.sources.feeds import Parsed, parse_edges, parse_links, parse_sets


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``: ``line_id, file_name, line_no, line``.

    Spark's line reader splits on LF, CR LF or CR and drops the line break.
    ``line_no`` numbers the lines of each file from 1 and ``line_id`` numbers
    all lines, with files in order of their names.  The lines are read once and
    written below the shared root with their place in the file split that a task
    read.  Counts of that copy tell where a split's numbers start, so text is
    neither sorted nor shuffled, and splits of other sizes later change nothing.
    """
    raw = materialize(spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos")), "lines")
    splits = raw.groupBy("file_name", "_block").agg(F.min("_pos").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_in_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(splits.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_lines").over(earlier_in_file), F.lit(0)).alias("_before_in_file")), "splits")
    place = F.col("_pos") - F.col("_first") + 1
    return raw.join(broadcast_if_small(starts), ["file_name", "_block"]).select(
        (F.col("_before") + place).alias("line_id"), "file_name", (F.col("_before_in_file") + place).alias("line_no"), "line")


def read_edge_file(spark: SparkSession, path: str) -> Parsed:
    """Weighted edges from ``edge_id src dst weight`` text files."""
    return parse_edges(read_lines(spark, path))


def read_link_file(spark: SparkSession, path: str) -> Parsed:
    """Links from ``src dst`` text files."""
    return parse_links(read_lines(spark, path))


def read_set_file(spark: SparkSession, path: str) -> Parsed:
    """Token sets from ``id tok tok ...`` text files."""
    return parse_sets(read_lines(spark, path))


def _num(c) -> "F.Column":
    """A double as text in Java's default notation (``8.0``, ``1.0E7``)."""
    return F.col(c).cast("string")


# Report layouts: how a row becomes one text line, and the keys it is ordered by.
LAYOUTS = {
    "letter_avg": (lambda: F.concat_ws("\t", F.col("letter"), _num("avg_length")), ["letter"]),
    "top_terms": (lambda: F.concat_ws("\t", F.col("term"), F.col("line_count").cast("string")),
                  ["rank"]),
    "in_neighbors": (lambda: F.concat_ws("\t", F.col("node").cast("string"),
                                         F.array_join(F.col("sources").cast("array<string>"), ",")),
                     ["node"]),
    "routes": (lambda: F.concat_ws("\t", F.col("node").cast("string"), _num("dist"), F.col("route")),
               ["node"]),
    "similar_pairs": (lambda: F.concat(F.lit("("), F.col("id_a").cast("string"), F.lit(","),
                                       F.col("id_b").cast("string"), F.lit(")\t"), _num("jaccard")),
                      ["id_a", "id_b"]),
}


def write_report(df: DataFrame, path: str, layout: str, num_files: int | None = None) -> None:
    """Write ``df`` as an ordered text report in ``layout`` to ``path`` (replacing it).

    ``num_files`` is the most files that the report is spread over; by default
    Spark chooses.  Read in order of their names, the files hold the report in order.
    """
    fmt, keys = LAYOUTS[layout]
    rows = df.select(*keys, fmt().alias("value"))
    if num_files is None:
        rows = rows.orderBy(*keys)
    else:
        rows = rows.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys)
    rows.select("value").write.mode("overwrite").text(path)
