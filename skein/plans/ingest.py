"""Ingest jobs for the edge, link and set feeds: typed tables plus quarantine.

Each job reads one raw line table, keeps each ``line_id`` once, parses the
lines, writes the typed table to ``out_dir/<name>`` and the malformed lines to
``out_dir/quarantine`` (both overwritten, so reruns are idempotent), and returns
the typed table.  By default ``out_dir`` is a new folder below the shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.sources.feeds import (Parsed, classify_edge_lines, classify_link_lines,
                                 classify_set_lines, parse_edges, parse_links, parse_sets,
                                 set_id_summary)
from skein.session import fresh_folder, read_table, written


def write_parsed(spark: SparkSession, parsed: Parsed, out_dir: str | None, name: str) -> DataFrame:
    out_dir = out_dir or fresh_folder(spark, f"{name}-ingest")
    written(parsed.bad, f"{out_dir}/quarantine")
    return written(parsed.good, f"{out_dir}/{name}")


def edge_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed weighted edges ``line_id, file_name, line_no, src, dst, weight``."""
    parsed = parse_edges(read_table(spark, tables_dir, "edge_lines"))
    return write_parsed(spark, parsed, out_dir, "edges")


def link_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed links ``line_id, file_name, line_no, src, dst``."""
    parsed = parse_links(read_table(spark, tables_dir, "link_lines"))
    return write_parsed(spark, parsed, out_dir, "links")


def set_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed set per kept record id: ``set_id, tokens, size``.

    Ids whose lines give different sets are dropped and all their lines are
    quarantined with the malformed ones.
    """
    parsed = parse_sets(read_table(spark, tables_dir, "set_lines"))
    good = parsed.good.select("set_id", "tokens", F.col("size").cast("int"))
    parsed = Parsed(good, parsed.bad)
    return write_parsed(spark, parsed, out_dir, "sets")


def bad_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed table and file: ``table_name, file_name, lines, blank_lines, bad_lines``."""
    def counts(name: str, classified: DataFrame, bad: "F.Column") -> DataFrame:
        return classified.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
            F.count(F.when(bad, 1)).alias("bad_lines")).select(
            F.lit(name).alias("table_name"), "file_name", "lines", "blank_lines", "bad_lines")

    edges = classify_edge_lines(read_table(spark, tables_dir, "edge_lines"))
    links = classify_link_lines(read_table(spark, tables_dir, "link_lines"))
    sets = classify_set_lines(read_table(spark, tables_dir, "set_lines"))
    conflicts = set_id_summary(sets).where(F.col("lo") != F.col("hi")).select(
        "set_id", F.lit(True).alias("conflict"))
    sets = sets.join(conflicts, "set_id", "left")
    set_bad = ~F.col("blank") & (~F.col("id_ok") | F.coalesce(F.col("conflict"), F.lit(False)))
    return (counts("edge_lines", edges, ~F.col("blank") & ~F.col("good"))
            .unionByName(counts("link_lines", links, ~F.col("blank") & ~F.col("good")))
            .unionByName(counts("set_lines", sets, set_bad)))


# DuckDB statements of the same results.  ``fields`` splits a trimmed line on
# runs of feed separators; integers and weights are matched exactly first.
FIELDS_SQL = r"""
CASE WHEN regexp_replace(line, '[ \t\x0B\f\r\n]', '', 'g') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(line, '^[ \t\x0B\f\r\n]+|[ \t\x0B\f\r\n]+$', '', 'g'),
                                '[ \t\x0B\f\r\n]+') END"""


def int_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END)"


def weight_sql(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END)")


EDGE_ROWS_SQL = f"""
e0 AS (SELECT line_id, file_name, line_no, line, {FIELDS_SQL} AS f
       FROM (SELECT DISTINCT ON (line_id) * FROM edge_lines)),
e1 AS (SELECT *, len(f) = 0 AS blank, {int_sql('f[2]')} AS src, {int_sql('f[3]')} AS dst,
              {weight_sql('f[4]')} AS weight FROM e0),
e2 AS (SELECT *, NOT blank AND len(f) >= 4 AND src IS NOT NULL AND dst IS NOT NULL
              AND weight IS NOT NULL AS good FROM e1),
edges AS (SELECT line_id, file_name, line_no, src, dst, weight FROM e2 WHERE good)"""

LINK_ROWS_SQL = f"""
l0 AS (SELECT line_id, file_name, line_no, line, {FIELDS_SQL} AS f
       FROM (SELECT DISTINCT ON (line_id) * FROM link_lines)),
l1 AS (SELECT *, len(f) = 0 AS blank, {int_sql('f[1]')} AS src, {int_sql('f[2]')} AS dst FROM l0),
l2 AS (SELECT *, NOT blank AND len(f) >= 2 AND src IS NOT NULL AND dst IS NOT NULL AS good FROM l1),
links AS (SELECT line_id, file_name, line_no, src, dst FROM l2 WHERE good)"""

SET_ROWS_SQL = f"""
s0 AS (SELECT line_id, file_name, line_no, line, {FIELDS_SQL} AS f
       FROM (SELECT DISTINCT ON (line_id) * FROM set_lines)),
s1 AS (SELECT *, len(f) = 0 AS blank, {int_sql('f[1]')} AS set_id,
              list_sort(list_distinct(f[2:])) AS tokens FROM s0),
s2 AS (SELECT *, NOT blank AND set_id IS NOT NULL AS id_ok FROM s1),
ids AS (SELECT set_id, count(DISTINCT tokens) > 1 AS conflict, any_value(tokens) AS tokens
        FROM s2 WHERE id_ok GROUP BY set_id),
sets AS (SELECT set_id, tokens, CAST(len(tokens) AS INTEGER) AS size FROM ids WHERE NOT conflict)"""

EDGE_INGEST_SQL = "WITH " + EDGE_ROWS_SQL + " SELECT * FROM edges"
LINK_INGEST_SQL = "WITH " + LINK_ROWS_SQL + " SELECT * FROM links"
SET_INGEST_SQL = "WITH " + SET_ROWS_SQL + " SELECT * FROM sets"

BAD_LINE_COUNTS_SQL = "WITH " + EDGE_ROWS_SQL + "," + LINK_ROWS_SQL + "," + SET_ROWS_SQL + """
SELECT 'edge_lines' AS table_name, file_name, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank_lines, count(*) FILTER (WHERE NOT blank AND NOT good) AS bad_lines
FROM e2 GROUP BY file_name
UNION ALL
SELECT 'link_lines', file_name, count(*), count(*) FILTER (WHERE blank),
       count(*) FILTER (WHERE NOT blank AND NOT good)
FROM l2 GROUP BY file_name
UNION ALL
SELECT 'set_lines', s2.file_name, count(*), count(*) FILTER (WHERE blank),
       count(*) FILTER (WHERE NOT blank AND (NOT id_ok OR coalesce(ids.conflict, false)))
FROM s2 LEFT JOIN ids ON s2.set_id = ids.set_id GROUP BY s2.file_name"""
