"""Jobs that write files: clean tables, quarantine, ordered reports, resumable state."""

from __future__ import annotations

import glob
import os

import pytest

from skein.operators.store import LetterSummaryStore
from skein.plans import corpus as C
from skein.plans import graphs as G
from skein.plans import ingest as I


def _lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_clean_table_rerun_is_idempotent(spark, sf0001, scratch):
    first = C.corpus_ingest(spark, sf0001, out_dir=scratch).count()
    again = C.corpus_ingest(spark, sf0001, out_dir=scratch).count()
    assert first == again == C.corpus_ingest(spark, sf0001).count()


def test_top_terms_report_in_rank_order(spark, sf0001, scratch):
    rows = C.top_terms_report(spark, sf0001, out_dir=scratch).orderBy("rank").collect()
    assert _lines(spark, f"{scratch}/report") == [f"{r.term}\t{r.line_count}" for r in rows]


def test_in_neighbor_report_and_quarantine(spark, sf0001, scratch):
    result = G.in_neighbor_report(spark, sf0001, out_dir=scratch).orderBy("node").collect()
    lines = _lines(spark, f"{scratch}/report")
    assert lines == [f"{r.node}\t" + ",".join(map(str, r.sources)) for r in result]
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.columns == ["line_id", "file_name", "line_no", "line"]
    parsed = I.link_ingest(spark, sf0001).count()
    raw = spark.read.parquet(os.path.join(sf0001, "link_lines.parquet")).select("line_id").distinct().count()
    assert parsed + bad.count() <= raw


def test_route_report_writes_one_ordered_file(spark, sf0001, scratch):
    result = G.shortest_route_report(spark, sf0001, out_dir=scratch).orderBy("node").collect()
    parts = [f for f in os.listdir(f"{scratch}/report") if f.startswith("part-")]
    assert len(parts) == 1
    assert _lines(spark, f"{scratch}/report") == [f"{r.node}\t{r.dist}\t{r.route}" for r in result]
    before = {path: os.path.getmtime(path) for path in glob.glob(f"{scratch}/state/**/round=*", recursive=True)}
    again = G.shortest_route_report(spark, sf0001, out_dir=scratch).orderBy("node").collect()
    assert again == result
    assert before and all(os.path.getmtime(path) == then for path, then in before.items())


def test_a_stopped_search_goes_on_and_a_finished_one_starts_afresh(spark):
    edges = spark.createDataFrame([(4711, 1), (4712, 1)], "src long, dst long")
    with pytest.raises(ZeroDivisionError):
        with G.resumable(edges, None, "test") as first:
            1 / 0
    with G.resumable(edges, None, "test") as second:
        assert second == first
    with G.resumable(edges, None, "test") as third:
        assert third != first


def test_letter_summaries_of_one_day_add_up(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, "letter string, total_length long, word_count long")

    store = LetterSummaryStore(spark, f"{scratch}/store")
    store.merge("morning", batch(("a", 3, 1)))
    store.merge("noon", batch(("a", 5, 1), ("b", 2, 1)))
    store.merge("noon", batch(("a", 5, 1), ("b", 2, 1)))
    assert sorted(map(tuple, store.totals().collect())) == [("a", 8, 2), ("b", 2, 1)]


def test_edge_ingest_outputs(spark, sf0001, scratch):
    typed = I.edge_ingest(spark, sf0001, out_dir=scratch)
    assert typed.columns == ["line_id", "file_name", "line_no", "src", "dst", "weight"]
    assert typed.count() == I.edge_ingest(spark, sf0001).count()
    bad = {r.line for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert all(line.strip() for line in bad)
