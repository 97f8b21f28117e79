"""Word-length and term jobs on small hand-made corpora."""

from __future__ import annotations

import datetime as dt

import pytest

from skein.plans import corpus as C

from .tables import line_rows, write_table

# Five lines, the third empty: both tokenizers' edge cases.
TOKENIZER_LINES = ["Apple apple ant", "back\\slash don't", "", "9lives a+b élan", "ANT-apple"]


@pytest.fixture
def corpus_dir(spark, scratch):
    rows = line_rows(TOKENIZER_LINES) + [(99, "f/a.txt", 6, None, dt.datetime(2026, 3, 2, 12, 0, 9))]
    rows.append(rows[0])  # a redelivered copy of line 1
    return write_table(spark, scratch, "corpus_lines", rows)


def test_average_word_length_per_letter(spark, corpus_dir):
    got = {r.letter: r.avg_length for r in C.word_length_report(spark, corpus_dir).collect()}
    assert got == {"a": 4.0, "b": 4.0, "d": 3.0, "s": 5.0, "t": 1.0}


def test_line_term_frequency(spark, corpus_dir):
    got = {r.term: r.line_count for r in C.line_term_frequency(spark, corpus_dir).collect()}
    assert got == {"ant": 2, "apple": 2, "9lives": 1, "a+b": 1, "back\\slash": 1, "don": 1,
                   "t": 1, "élan": 1}


def test_top_terms_k(spark, corpus_dir):
    assert [r.term for r in C.top_terms_report(spark, corpus_dir, k=1).collect()] == ["ant"]
    assert C.top_terms_report(spark, corpus_dir, k=0).count() == 0
    everything = C.top_terms_report(spark, corpus_dir, k=100).orderBy("rank").collect()
    assert len(everything) == 8
    assert [r.rank for r in everything] == list(range(1, 9))
    with pytest.raises(ValueError):
        C.top_terms_report(spark, corpus_dir, k=-1)


def test_residue_is_removed_once(spark, scratch):
    rows = line_rows(["﻿The cat\r", "﻿﻿dog\r\r", "  "])
    folder = write_table(spark, scratch, "corpus_lines", rows)
    clean = {r.line_id: r.line for r in C.corpus_ingest(spark, folder).collect()}
    assert clean == {1: "The cat", 2: "﻿dog\r", 3: "  "}


def test_final_sigma_and_dotted_capital_i(spark, scratch):
    folder = write_table(spark, scratch, "corpus_lines", line_rows(["ΟΔΟΣ İstanbul"]))
    terms = {r.term for r in C.line_term_frequency(spark, folder).collect()}
    assert terms == {"οδος", "i̇stanbul"}
    words = {r.word: r.length for r in C.word_occurrence_counts(spark, folder).collect()}
    assert words == {"i̇stanbul": 9}


def test_word_positions_skip_dropped_pieces(spark, scratch):
    folder = write_table(spark, scratch, "corpus_lines", line_rows(["9x Big, small 1 end"]))
    got = [(r.position, r.word, r.letter, r.length)
           for r in C.word_occurrences(spark, folder).orderBy("position").collect()]
    assert got == [(1, "big", "b", 3), (2, "small", "s", 5), (3, "end", "e", 3)]


def test_per_file_stats_add_up_to_the_corpus(spark, scratch):
    rows = line_rows(["alpha beta", "gamma"], "f/one.txt") + line_rows(["alpha delta"], "f/two.txt", 10)
    folder = write_table(spark, scratch, "corpus_lines", rows)
    per_file = C.letter_length_stats(spark, folder).groupBy("letter").sum("total_length", "word_count")
    summed = {r[0]: (r[1], r[2]) for r in per_file.collect()}
    whole = {r.letter: (r.total_length, r.word_count) for r in C.word_length_report(spark, folder).collect()}
    assert summed == whole


def test_merging_a_batch_twice_counts_once(spark, scratch):
    early = line_rows(["alpha beta"], start=dt.datetime(2026, 3, 10))
    late = line_rows(["apple"], first_id=50, start=dt.datetime(2026, 3, 20))
    folder = write_table(spark, scratch, "corpus_lines", early + late)
    out = f"{scratch}/out"
    first = {r.letter: r.total_length for r in C.letter_stats_merge(spark, folder, out).collect()}
    again = {r.letter: r.total_length for r in C.letter_stats_merge(spark, folder, out).collect()}
    later = {r.letter: r.total_length for r in
             C.letter_stats_merge(spark, folder, out, cutoff="2026-03-18 12:00:00").collect()}
    assert first == again == later == {"a": 10, "b": 4}


def test_late_lines_across_buckets(spark, scratch):
    base = dt.datetime(2026, 3, 2)
    rows = [
        (1, "f", 1, "x", base + dt.timedelta(hours=5)),       # later lines loaded earlier
        (2, "f", 2, "x", base),
        (3, "f", 200_000, "x", base + dt.timedelta(minutes=30)),
        (4, "f", 200_001, None, base + dt.timedelta(hours=3)),
        (5, "g", 1, "x", base + dt.timedelta(hours=9)),
        (6, "f", 3, "x", base + dt.timedelta(hours=2)),       # late against a far bucket
    ]
    folder = write_table(spark, scratch, "corpus_lines", rows)
    got = {r.line_id: r.lateness_us for r in C.late_line_report(spark, folder).collect()}
    assert got == {1: 5 * 3600 * 10**6, 6: 90 * 60 * 10**6}


def test_report_is_written_in_letter_order(spark, corpus_dir, scratch):
    out = f"{scratch}/report-run"
    C.word_length_report(spark, corpus_dir, out_dir=out)
    lines = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert lines == ["a\t4.0", "b\t4.0", "d\t3.0", "s\t5.0", "t\t1.0"]
