"""Corpus jobs against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from skein.plans import corpus as C

from .oracle import assert_same, duckdb_result

CASES = [
    ("corpus_ingest", C.CORPUS_INGEST_SQL),
    ("word_length_report", C.WORD_LENGTH_REPORT_SQL),
    ("top_terms_report", C.TOP_TERMS_REPORT_SQL),
    ("daily_letter_averages", C.DAILY_LETTER_AVERAGES_SQL),
    ("file_text_profile", C.FILE_TEXT_PROFILE_SQL),
    ("late_line_report", C.LATE_LINE_REPORT_SQL),
    ("letter_length_stats", C.LETTER_LENGTH_STATS_SQL),
    ("letter_stats_merge", C.LETTER_STATS_MERGE_SQL),
    ("line_terms", C.LINE_TERMS_SQL),
    ("line_term_frequency", C.LINE_TERM_FREQUENCY_SQL),
    ("word_occurrence_counts", C.WORD_OCCURRENCE_COUNTS_SQL),
    ("letter_length_histogram", C.LETTER_LENGTH_HISTOGRAM_SQL),
    ("distinct_words_per_letter", C.DISTINCT_WORDS_PER_LETTER_SQL),
    ("top_terms_per_file", C.TOP_TERMS_PER_FILE_SQL),
    ("term_file_spread", C.TERM_FILE_SPREAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    got = getattr(C, name)(spark, sf001).toPandas()
    assert_same(got, duckdb_result(sql, sf001))
