"""Streaming jobs fed in several micro-batches equal the batch jobs on the whole input."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from skein.plans import corpus as C
from skein.plans import graphs as G
from skein.streaming import corpus as CS
from skein.streaming import feeds as FS
from skein.streaming.common import StreamSource

from .oracle import assert_same


def _write_file(df, path):
    """Write ``df`` as one plain parquet file (a stream source lists files, not folders)."""
    pq.write_table(df.toArrow(), path)


def _split(spark, tables_dir, table, folder, parts=4):
    """Copy ``table`` into ``parts`` files in arrival order, with redeliveries across files."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))
    rows = df.orderBy("loaded_at", "line_id").collect()
    chunk = (len(rows) + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        part = rows[i * chunk:(i + 1) * chunk]
        if i > 0:
            part = part + rows[:3]  # lines delivered again in a later file
        _write_file(spark.createDataFrame(part, df.schema), os.path.join(folder, f"part{i}.parquet"))
    return StreamSource(folder, "*.parquet", max_files_per_trigger=1)


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


def _same(got, expected):
    assert_same(got.toPandas(), expected.toPandas()[got.columns])


def test_corpus_streams(spark, small, scratch):
    src = _split(spark, small, "corpus_lines", f"{scratch}/in")
    _same(CS.stream_corpus_dedupe(spark, small, f"{scratch}/a", src), C.corpus_ingest(spark, small))
    _same(CS.stream_letter_stats(spark, small, f"{scratch}/b", src), C.word_length_report(spark, small))
    _same(CS.stream_term_frequency_upsert(spark, small, f"{scratch}/c", src),
          C.line_term_frequency(spark, small))
    _same(CS.stream_hourly_top_terms(spark, small, f"{scratch}/d", src), C.hourly_top_terms(spark, small))


def test_restart_does_not_double_count(spark, small, scratch):
    src = _split(spark, small, "corpus_lines", f"{scratch}/in")
    out = f"{scratch}/letters"
    first = CS.stream_letter_stats(spark, small, out, src).toPandas()
    again = CS.stream_letter_stats(spark, small, out, src).toPandas()
    assert_same(again, first)


def test_incremental_routes(spark, small, scratch):
    edges = _split(spark, small, "edge_lines", f"{scratch}/edges", parts=3)
    _same(FS.incremental_shortest_paths(spark, small, 1, f"{scratch}/r", edges),
          G.shortest_route_report(spark, small))


def test_similarity_stream_retracts_conflicting_ids(spark, scratch):
    from .tables import line_rows
    folder = f"{scratch}/sets"
    batches = [["1 a b c d", "2 a b c"], ["1 x y", "10 a b c d", "2 c b a"]]
    os.makedirs(folder)
    first = 1
    for i, lines in enumerate(batches):
        _write_file(spark.createDataFrame(line_rows(lines, first_id=first), "line_id bigint, file_name "
                                          "string, line_no bigint, line string, loaded_at timestamp"),
                    f"{folder}/part{i}.parquet")
        first += len(lines)
    src = StreamSource(folder, "*.parquet", max_files_per_trigger=1)
    got = {(r.id_a, r.id_b): r.jaccard for r in
           FS.stream_similarity_join(spark, folder, 0.5, f"{scratch}/out", src).collect()}
    assert got == {(2, 10): 0.75}


def test_table_of_part_files(spark, small, scratch):
    lines = spark.read.parquet(os.path.join(small, "corpus_lines.parquet"))
    lines.repartition(3).write.parquet(f"{scratch}/corpus_lines.parquet")
    _same(CS.stream_letter_stats(spark, scratch), C.word_length_report(spark, small))


def test_quantiles_over_batches_and_after_a_stop(spark, small, scratch):
    src = _split(spark, small, "corpus_lines", f"{scratch}/in")
    os.makedirs(f"{scratch}/arrived")
    out = f"{scratch}/out"
    for files in (["part0", "part1"], ["part2", "part3"]):  # the second run resumes from the checkpoint
        for name in files:
            os.link(f"{scratch}/in/{name}.parquet", f"{scratch}/arrived/{name}.parquet")
        found = CS.stream_word_length_quantiles(spark, small, out, StreamSource(f"{scratch}/arrived", "*.parquet", 1)).collect()
    lengths = {}
    for r in C.word_occurrences(spark, small).collect():
        lengths.setdefault(r.letter, []).append(r.length)
    assert {r.letter: r.word_count for r in found} == {letter: len(all_) for letter, all_ in lengths.items()}
    for r in found:
        ordered = sorted(lengths[r.letter])
        for value, share in ((r.p50, .5), (r.p90, .9)):
            first, last = ordered.index(value) + 1, len(ordered) - ordered[::-1].index(value)
            slack = .01 * len(ordered) + 1
            assert first - slack <= share * len(ordered) <= last + slack
