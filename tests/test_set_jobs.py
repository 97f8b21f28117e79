"""Set parsing and similarity joins on small hand-made feeds."""

from __future__ import annotations

import itertools
import tempfile

import pytest
from skein.plans import ingest as I

from .tables import line_rows, write_table

SETS = ["1 a b c d", "2 c a b", "3 d c", "10 d c b a a", "11 x y"]


def _sets_dir(spark, scratch, lines):
    return write_table(spark, scratch, "set_lines", line_rows(lines))


def _pairs(df):
    return {(r.id_a, r.id_b): r.jaccard for r in df.collect()}


def test_conflicting_ids_and_bad_lines(spark, scratch):
    lines = ["1 a b", "1 b a a", "2 a b", "2 a c", "id3 a b", "", "4", "5 a b",
             "99999999999999999999 a b"]
    folder = _sets_dir(spark, scratch, lines)
    sets = {r.set_id: (list(r.tokens), r.size) for r in I.set_ingest(spark, folder).collect()}
    assert sets == {1: (["a", "b"], 2), 4: ([], 0), 5: (["a", "b"], 2)}
    out = f"{scratch}/out"
    I.set_ingest(spark, folder, out_dir=out)
    bad = sorted(r.line for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert bad == sorted(["2 a b", "2 a c", "id3 a b", "99999999999999999999 a b"])
    write_table(spark, folder, "edge_lines", [])
    write_table(spark, folder, "link_lines", [])
    counts = {r.table_name: (r.lines, r.blank_lines, r.bad_lines)
              for r in I.bad_line_counts(spark, folder).collect()}
    assert counts == {"set_lines": (9, 1, 4)}


def _brute(sets, t):
    out = {}
    for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2):
        if x and y:
            j = len(x & y) / len(x | y)
            if j >= t:
                out[(a, b)] = j
    return out
