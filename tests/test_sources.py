"""Text files in and out, and strict field parsing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skein.functions.numbers import parse_finite_double, parse_int64
from skein.sources.textfiles import read_edge_file, read_lines, write_report


def test_read_lines_handles_bom_and_line_endings(spark, scratch):
    path = os.path.join(scratch, "f.txt")
    with open(path, "wb") as fh:
        fh.write(b"\xef\xbb\xbfThe a\r\nb\rc\n\nd")
    got = [(r.line_no, r.line) for r in read_lines(spark, path).orderBy("line_no").collect()]
    assert got == [(1, "The a"), (2, "b"), (3, "c"), (4, ""), (5, "d")]


def test_edge_file_in_the_original_format(spark, scratch):
    path = os.path.join(scratch, "edges.txt")
    with open(path, "w") as fh:
        fh.write("0 0 1 10 \n1 0 2 5\n2 1 two 3\n\n3 1 2 2")
    parsed = read_edge_file(spark, path)
    assert sorted((r.src, r.dst, r.weight) for r in parsed.good.collect()) == [(0, 1, 10.0), (0, 2, 5.0),
                                                                               (1, 2, 2.0)]
    assert [r.line for r in parsed.bad.collect()] == ["2 1 two 3"]


def test_strict_numbers(spark):
    values = ["007", "-5", "+7", "1.5", " 12", "x1", "9223372036854775807", "9223372036854775808", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_int64("v")).collect()]
    assert got == [7, -5, 7, None, None, None, 9223372036854775807, None, None]
    weights = ["7.5", "63", "6.3e+01", ".5", "NaN", "inf", "-inf", "?", "1e400", "1d", "-3"]
    wf = spark.createDataFrame([(v,) for v in weights], "v string")
    assert [r[0] for r in wf.select(parse_finite_double("v")).collect()] == [
        7.5, 63.0, 63.0, 0.5, None, None, None, None, None, None, -3.0]


def test_report_layouts(spark, scratch):
    pairs = spark.createDataFrame([(10, 2, 0.5), (1, 2, 1.0), (1, 10, 0.75)], "id_a long, id_b long, jaccard double")
    write_report(pairs, f"{scratch}/pairs", "similar_pairs")
    assert [r.value for r in spark.read.text(f"{scratch}/pairs").collect()] == [
        "(1,2)\t1.0", "(1,10)\t0.75", "(10,2)\t0.5"]
    routes = spark.createDataFrame([(3, 1e7, "0->3"), (0, 0.0, "0")], "node long, dist double, route string")
    write_report(routes.withColumn("hops", F.lit(1)), f"{scratch}/routes", "routes", num_files=1)
    files = [f for f in os.listdir(f"{scratch}/routes") if f.startswith("part-")]
    assert len(files) == 1
    assert [r.value for r in spark.read.text(f"{scratch}/routes").collect()] == ["0\t0.0\t0", "3\t1.0E7\t0->3"]


def test_lines_keep_their_numbers_when_splits_change(spark, scratch):
    os.mkdir(f"{scratch}/in")
    for name in "ab":
        with open(f"{scratch}/in/{name}.txt", "w") as fh:
            fh.writelines(f"{name} {i}\n" for i in range(1, 20001))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "20000")
        lines = read_lines(spark, f"{scratch}/in")
        spark.conf.set(setting, "50000")
        wrong = lines.where(~F.col("line").endswith(F.concat(F.lit(" "), F.col("line_no").cast("string"))))
        assert (lines.count(), wrong.count(), lines.select("line_id").distinct().count()) == (40000, 0, 40000)
    finally:
        spark.conf.set(setting, before)
