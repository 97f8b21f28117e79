"""Build small raw line tables for tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, loaded_at timestamp"
START = dt.datetime(2026, 3, 2, 12, 0, 0)


def line_rows(lines, file_name="f/a.txt", first_id=1, start=START, step_s=1):
    """Rows ``(line_id, file_name, line_no, line, loaded_at)`` for consecutive lines."""
    return [(first_id + i, file_name, i + 1, text, start + dt.timedelta(seconds=step_s * i))
            for i, text in enumerate(lines)]


def write_table(spark: SparkSession, folder: str, name: str, rows) -> str:
    """Write ``rows`` as ``<folder>/<name>.parquet`` with the raw line schema."""
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return folder


def edge_lines(edges, with_ids=True):
    """Edge lines ``edge_id src dst weight`` from ``(src, dst, weight)`` triples."""
    return [f"{i} {s} {d} {w}" for i, (s, d, w) in enumerate(edges, start=1)]
