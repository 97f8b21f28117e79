"""Reports from text files to text files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skein.operators.paths import NegativeCycleError
from skein.plans.corpus import term_cooccurrence
from skein.plans.graphs import route_change_report
from skein.plans.reports import report_rows, text_report
from skein.sources.textfiles import read_lines

from .tables import edge_lines, line_rows, write_table

# Input lines of each report, its settings, and its lines.
CASES = {
    "letter_avg": (["The cat", "a tiger"], {}, ["a\t1.0", "c\t3.0", "t\t4.0"]),
    "top_terms": (["b a", "b c", "b a"], {"k": 2}, ["b\t3", "a\t2"]),
    "in_neighbors": (["10 2", "1 2", "2 10", "x 2"], {}, ["2\t1,10", "10\t2"]),
    "routes": (["0 0 1 10", "1 0 2 5", "2 2 1 3"], {"source": 0}, ["0\t0.0\t0", "1\t8.0\t0->2->1", "2\t5.0\t0->2"]),
    "similar_pairs": (["1 a b", "2 b a", "3 a b c", "4 z"], {"t": 0.6},
                      ["(1,2)\t1.0", "(1,3)\t0.6666666666666666", "(2,3)\t0.6666666666666666"]),
}


@pytest.mark.parametrize("report", CASES)
def test_text_report(spark, scratch, report):
    lines, settings, expected = CASES[report]
    os.mkdir(f"{scratch}/in")
    for name, part in (("a.txt", lines[:1]), ("b.txt", lines[1:])):
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write("\r\n".join(part))
    for files in (1, 2):
        text_report(spark, report, f"{scratch}/in", f"{scratch}/out{files}", num_files=files, **settings)
        assert len([name for name in os.listdir(f"{scratch}/out{files}") if name.startswith("part-")]) <= files
        got = read_lines(spark, f"{scratch}/out{files}").orderBy("line_id").collect()
        assert [(row.line_id, row.line) for row in got] == list(enumerate(expected, 1))
    rows = report_rows(spark, report, f"{scratch}/out2").orderBy("line_no").collect()
    assert [row.label for row in rows] == [line.split("\t")[0] for line in expected]
    assert all((row.amount is None) == (report == "in_neighbors") for row in rows)


def test_new_roads_change_routes(spark, scratch):
    later = dt.datetime(2026, 3, 20)
    old = line_rows(edge_lines([(1, 2, 5), (2, 3, 5), (3, 4, 1), (8, 9, 1)]))
    new = line_rows(edge_lines([(1, 3, 4), (4, 5, 1), (1, 2, 5)]), first_id=50, start=later)
    folder = write_table(spark, scratch, "edge_lines", old + new + new)
    got = {row.node: (row.old_dist, row.new_dist) for row in route_change_report(spark, folder).collect()}
    assert got == {3: (10.0, 4.0), 4: (11.0, 5.0), 5: (None, 6.0)}
    loop = line_rows(edge_lines([(3, 1, -20)]), first_id=90, start=later)
    folder = write_table(spark, f"{scratch}/loop", "edge_lines", old + loop)
    with pytest.raises(NegativeCycleError):
        route_change_report(spark, folder).collect()


def test_pairs_of_terms(spark, scratch):
    folder = write_table(spark, scratch, "corpus_lines", line_rows(["b a B", "a-b c", "c", "a c"]))
    for k in (0, 1, 3, 9):
        got = [(row.term_a, row.term_b, row.line_count) for row in term_cooccurrence(spark, folder, k).orderBy("rank").collect()]
        assert got == [("a", "b", 2), ("a", "c", 2), ("b", "c", 1)][:k]
