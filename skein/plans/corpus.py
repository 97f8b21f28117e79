"""Jobs over the corpus line table: clean load, word-length and term statistics.

Every job takes the session and the folder holding the tables, reads
``corpus_lines`` from it and returns a DataFrame.  Jobs that have side
effects (clean tables, reports, stored summaries) perform them when given an
``out_dir`` and return what they wrote.

Lines are counted once per ``line_id`` (redeliveries are exact copies), null
lines yield nothing, and one leading byte-order mark and one trailing CR are
removed before tokenizing.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the test suite compares the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.numbers import utc_hour
from skein.operators.store import LetterSummaryStore
from skein.functions.text import FIELD_SEPARATORS, kept_words_a
from skein.operators import text as tx
from skein.operators.ranking import top_k, top_k_per_group
from skein.session import broadcast_if_small, fresh_folder, materialize, read_table, written
from skein.sources.lines import clean_corpus, corpus_text, distinct_lines
from skein.sources.textfiles import write_report

TOP_K = 20


def unicode_lower_sql(expr: str) -> str:
    """DuckDB expression lowercasing ``expr`` with the Unicode default full mapping.

    DuckDB's ``lower`` maps capital dotted I to a plain ``i`` and has no final
    sigma rule; this spells out both: U+0130 becomes ``i`` + U+0307, and a
    capital sigma after a letter and not before one becomes a final sigma.
    """
    return (f"lower(regexp_replace(replace({expr}, '\u0130', 'i\u0307'), "
            f"'(\\pL)\u03a3(\\PL|$)', '\\1\u03c2\\2', 'g'))")

# Shared SQL pieces: clean distinct lines, tokenizer A words, tokenizer B terms.
CLEAN_LINES_SQL = r"""
clean AS (
  SELECT line_id, file_name, line_no, loaded_at,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line
  FROM (SELECT DISTINCT ON (line_id) * FROM corpus_lines)
  WHERE line IS NOT NULL)"""

WORDS_SQL = CLEAN_LINES_SQL + r""",
pieces AS (
  SELECT line_id, file_name, loaded_at,
         unnest(regexp_split_to_array(line, '[ \t\n\f*$&#/"''\\,.:;?!\[\](){}<>~_-]+')) AS piece
  FROM clean),
lowered AS (SELECT line_id, file_name, loaded_at, """ + unicode_lower_sql("piece") + r""" AS word FROM pieces),
words AS (
  SELECT line_id, file_name, loaded_at, word, substr(word, 1, 1) AS letter,
         CAST(length(word) AS INTEGER) AS length
  FROM lowered WHERE word >= 'a' AND word < '{')"""

TERMS_SQL = CLEAN_LINES_SQL + r""",
terms AS (
  SELECT DISTINCT line_id, file_name, term FROM (
    SELECT line_id, file_name,
           unnest(regexp_split_to_array(""" + unicode_lower_sql("line") + r""", '[ \t\n\x0B\f\r*$&#/"'',.:;?!\[\](){}<>~_-]+')) AS term
    FROM clean)
  WHERE term <> '')"""


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def corpus_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean line table: each non-null ``line_id`` once, BOM and trailing CR removed.

    The table is written to ``out_dir/lines`` (overwriting, so a rerun on the
    same input leaves the same table) and read back.
    """
    out_dir = out_dir or fresh_folder(spark, "corpus-ingest")
    return written(clean_corpus(_corpus(spark, tables_dir)), f"{out_dir}/lines")


CORPUS_INGEST_SQL = "WITH " + CLEAN_LINES_SQL + """
SELECT line_id, file_name, line_no, line, loaded_at FROM clean"""


def word_length_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average word length per first letter over the corpus.

    Columns ``letter, avg_length, total_length, word_count``.  The report
    ``letter TAB average`` is written in letter order to ``out_dir/report``, and
    its rows to ``out_dir/rows``.
    """
    out_dir = out_dir or fresh_folder(spark, "word-length-report")
    result = written(tx.average_word_length(corpus_text(_corpus(spark, tables_dir))), f"{out_dir}/rows")
    write_report(result, f"{out_dir}/report", "letter_avg")
    return result


WORD_LENGTH_REPORT_SQL = "WITH " + WORDS_SQL + """
SELECT letter, CAST(sum(length) AS DOUBLE) / count(*) AS avg_length,
       CAST(sum(length) AS BIGINT) AS total_length, count(*) AS word_count
FROM words GROUP BY letter"""


def most_frequent_terms(lines: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms on the most of ``lines``: ``rank, term, line_count``; ties by term."""
    freq = tx.line_frequency(tx.line_terms(lines))
    return top_k(freq, [F.col("line_count").desc(), F.col("term")], k).select(
        F.col("rank").cast("int"), "term", "line_count")


def top_terms_report(spark: SparkSession, tables_dir: str, k: int = TOP_K,
                     out_dir: str | None = None) -> DataFrame:
    """The ``k`` terms on the most lines: ``rank, term, line_count``.

    Ties are broken by term in code-point order.  ``k = 0`` gives an empty
    report and a negative ``k`` is refused.  The report ``term TAB count`` is
    written in rank order to ``out_dir/report``, and its rows to ``out_dir/rows``.
    """
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")
    out_dir = out_dir or fresh_folder(spark, "top-terms-report")
    result = most_frequent_terms(corpus_text(_corpus(spark, tables_dir)), k).persist()
    written(result, f"{out_dir}/rows")
    write_report(result, f"{out_dir}/report", "top_terms")
    return result


TOP_TERMS_REPORT_SQL = "WITH " + TERMS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, term) AS INTEGER) AS rank,
       term, count(*) AS line_count
FROM terms GROUP BY term ORDER BY line_count DESC, term LIMIT 20"""


def _with_load_day(lines: DataFrame) -> DataFrame:
    """Add the UTC ``day`` of loading."""
    return lines.withColumn(
        "day", F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int")))


def daily_letter_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average word length per UTC load day and first letter.

    Columns ``day, letter, word_count, avg_length``.
    """
    lines = _with_load_day(corpus_text(_corpus(spark, tables_dir), ["loaded_at"]))
    stats = tx.letter_length_stats(tx.words(lines, ["day"]), by=["day"])
    return tx.with_average(stats).select("day", "letter", "word_count", "avg_length")


DAILY_LETTER_AVERAGES_SQL = "WITH " + WORDS_SQL + """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, letter, count(*) AS word_count,
       CAST(sum(length) AS DOUBLE) / count(*) AS avg_length
FROM words GROUP BY 1, 2"""


def file_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: line, null, blank, word and distinct-term counts and load span.

    Columns ``file_name, lines, null_lines, blank_lines, words, distinct_terms,
    first_loaded_at, last_loaded_at``.  Word counts use tokenizer A and
    distinct terms tokenizer B.
    """
    raw = _corpus(spark, tables_dir)
    lines = distinct_lines(raw, ["file_name", "line", "loaded_at"])
    cleaned = F.regexp_replace(F.col("line"), r"\A\uFEFF", "")
    clean_line = F.regexp_replace(cleaned, r"\r\z", "")
    blank = F.col("line").isNotNull() & (F.regexp_replace(cleaned, FIELD_SEPARATORS, "") == "")
    base = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").isNull(), 1)).alias("null_lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.coalesce(F.sum(F.when(F.col("line").isNotNull(), F.size(kept_words_a(clean_line)))), F.lit(0)).cast("bigint").alias("words"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    text_lines = lines.where(F.col("line").isNotNull()).withColumn("line", clean_line)
    terms = tx.line_terms(text_lines, ["file_name"]).distinct()
    distinct_terms = terms.groupBy("file_name").agg(F.count(F.lit(1)).alias("distinct_terms"))
    return (base.join(distinct_terms, "file_name", "left")
            .select("file_name", "lines", "null_lines", "blank_lines", "words",
                    F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms"),
                    "first_loaded_at", "last_loaded_at"))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines loaded more than an hour after some later line of the same file.

    Columns ``line_id, file_name, line_no, loaded_at, lateness_us``; null lines
    count like any other line.
    """
    lines = distinct_lines(_corpus(spark, tables_dir), ["file_name", "line_no", "loaded_at"])
    return tx.late_lines(lines)


LATE_LINE_REPORT_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) line_id, file_name, line_no, loaded_at FROM corpus_lines),
s AS (
  SELECT *, min(epoch_us(loaded_at)) OVER (PARTITION BY file_name ORDER BY line_no DESC
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min
  FROM l)
SELECT line_id, file_name, line_no, loaded_at, epoch_us(loaded_at) - later_min AS lateness_us
FROM s WHERE epoch_us(loaded_at) - later_min > 3600000000"""


def word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept word occurrence: ``line_id, position, word, letter, length``."""
    return tx.word_positions(corpus_text(_corpus(spark, tables_dir)))


WORD_OCCURRENCES_SQL = "WITH " + CLEAN_LINES_SQL + r""",
kept AS (
  SELECT line_id, list_filter(list_transform(
           regexp_split_to_array(line, '[ \t\n\f*$&#/"''\\,.:;?!\[\](){}<>~_-]+'),
           lambda p: """ + unicode_lower_sql("p") + r"""), lambda w: w >= 'a' AND w < '{') AS ws
  FROM clean),
flat AS (SELECT line_id, generate_subscripts(ws, 1) AS position, unnest(ws) AS word FROM kept)
SELECT line_id, CAST(position AS INTEGER) AS position, word, substr(word, 1, 1) AS letter,
       CAST(length(word) AS INTEGER) AS length
FROM flat"""


def letter_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and first letter: ``file_name, letter, total_length, word_count``.

    Summing the rows over files gives the corpus-wide totals.
    """
    lines = corpus_text(_corpus(spark, tables_dir), ["file_name"])
    return tx.letter_length_stats(tx.words(lines, ["file_name"]), by=["file_name"]).select(
        "file_name", "letter", "total_length", "word_count")


LETTER_LENGTH_STATS_SQL = "WITH " + WORDS_SQL + """
SELECT file_name, letter, CAST(sum(length) AS BIGINT) AS total_length, count(*) AS word_count
FROM words GROUP BY 1, 2"""

# Lines loaded before this instant form the stored summary; later ones the batch.
MERGE_CUTOFF = "2026-03-16 00:00:00"


def letter_stats_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Merge the letter summary of newly loaded lines into a stored summary.

    The stored summary covers lines loaded before ``cutoff`` (UTC), the batch
    the rest.  Columns ``letter, total_length, word_count, avg_length``.  Both
    summaries are kept in a store below ``out_dir``, by default a new folder
    below the shared root.  A rerun replaces them, so nothing counts twice.
    """
    lines = corpus_text(_corpus(spark, tables_dir), ["loaded_at"])
    cut = F.to_timestamp(F.lit(cutoff + "+00:00"))
    store = LetterSummaryStore(spark, f"{out_dir or fresh_folder(spark, 'letter-stats')}/letter_summary")
    for batch, side in (("stored", F.col("loaded_at") < cut), ("new", F.col("loaded_at") >= cut)):
        store.merge(batch, tx.letter_length_stats(tx.words(lines.where(side))))
    return tx.with_average(store.totals()).select("letter", "total_length", "word_count", "avg_length")


LETTER_STATS_MERGE_SQL = "WITH " + WORDS_SQL + """
SELECT letter, CAST(sum(length) AS BIGINT) AS total_length, count(*) AS word_count,
       CAST(sum(length) AS DOUBLE) / count(*) AS avg_length
FROM words GROUP BY letter"""


def line_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line and distinct term: ``line_id, term``."""
    return tx.line_terms(corpus_text(_corpus(spark, tables_dir)))


LINE_TERMS_SQL = "WITH " + TERMS_SQL + " SELECT line_id, term FROM terms"


def line_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines having each term: ``term, line_count``."""
    return tx.line_frequency(tx.line_terms(corpus_text(_corpus(spark, tables_dir))))


LINE_TERM_FREQUENCY_SQL = "WITH " + TERMS_SQL + """
SELECT term, count(*) AS line_count FROM terms GROUP BY term"""


def word_occurrence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each kept word: ``word, occurrences, length``."""
    return tx.word_counts(tx.words(corpus_text(_corpus(spark, tables_dir))))


WORD_OCCURRENCE_COUNTS_SQL = "WITH " + WORDS_SQL + """
SELECT word, count(*) AS occurrences, CAST(any_value(length) AS INTEGER) AS length
FROM words GROUP BY word"""


def letter_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per first letter and word length: ``letter, length, word_count``."""
    return tx.length_histogram(tx.words(corpus_text(_corpus(spark, tables_dir))))


LETTER_LENGTH_HISTOGRAM_SQL = "WITH " + WORDS_SQL + """
SELECT letter, length, count(*) AS word_count FROM words GROUP BY 1, 2"""


def distinct_words_per_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size per first letter: ``letter, distinct_words, word_count``."""
    return tx.vocabulary_per_letter(tx.words(corpus_text(_corpus(spark, tables_dir))))


DISTINCT_WORDS_PER_LETTER_SQL = "WITH " + WORDS_SQL + """
SELECT letter, count(DISTINCT word) AS distinct_words, count(*) AS word_count
FROM words GROUP BY letter"""


def top_terms_per_file(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per file the ``k`` terms on the most of its lines: ``file_name, rank, term, line_count``."""
    lines = corpus_text(_corpus(spark, tables_dir), ["file_name"])
    freq = tx.line_frequency(tx.line_terms(lines, ["file_name"]), by=["file_name"])
    ranked = top_k_per_group(freq, ["file_name"], [F.col("line_count").desc(), F.col("term")], k)
    return ranked.select("file_name", F.col("rank").cast("int"), "term", "line_count")


TOP_TERMS_PER_FILE_SQL = "WITH " + TERMS_SQL + """,
freq AS (SELECT file_name, term, count(*) AS line_count FROM terms GROUP BY 1, 2)
SELECT file_name, CAST(rank AS INTEGER) AS rank, term, line_count FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_count DESC, term) AS rank
  FROM freq) WHERE rank <= 5"""


def file_key_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per file the ``k`` terms that set it apart: ``file_name, rank, term, line_count, score``.

    A term scores its number of lines times the logarithm of how many times
    more files there are than files that hold it.  Ties, to six decimals, go by term.
    """
    lines = corpus_text(_corpus(spark, tables_dir), ["file_name"])
    freq = materialize(tx.line_frequency(tx.line_terms(lines, ["file_name"]), by=["file_name"]), "file-terms")
    files = freq.select("file_name").distinct().count()
    spread = freq.groupBy("term").agg(F.count("*").alias("file_count"))
    scored = freq.join(spread, "term").withColumn("score", F.col("line_count") * F.ln(F.lit(files) / F.col("file_count")))
    ranked = top_k_per_group(scored, ["file_name"], [F.round("score", 6).desc(), F.col("term")], k)
    return ranked.select("file_name", F.col("rank").cast("int"), "term", "line_count", "score")


FILE_KEY_TERMS_SQL = "WITH " + TERMS_SQL + """,
freq AS (SELECT file_name, term, count(*) AS line_count FROM terms GROUP BY 1, 2),
scored AS (
  SELECT file_name, term, line_count,
         line_count * ln((SELECT count(DISTINCT file_name) FROM freq) / count(*) OVER (PARTITION BY term)) AS score
  FROM freq)
SELECT file_name, CAST(rank AS INTEGER) AS rank, term, line_count, score FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, term) AS rank FROM scored)
WHERE rank <= 10"""


def _pair_counts(terms: DataFrame, kept: DataFrame) -> DataFrame:
    """``term_a, term_b, line_count`` of the ``kept`` terms that share lines."""
    per_line = (terms.join(broadcast_if_small(kept.select("term")), "term")
                .groupBy("line_id").agg(F.array_sort(F.collect_list("term")).alias("all")))
    firsts = per_line.select("all", F.posexplode("all").alias("place", "term_a"))
    pairs = firsts.select("term_a", F.explode(F.expr("slice(all, place + 2, size(all))")).alias("term_b"))
    return pairs.groupBy("term_a", "term_b").agg(F.count("*").alias("line_count"))


def term_cooccurrence(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs of terms on the most lines: ``rank, term_a, term_b, line_count``.

    No pair is on more lines than its rarer term.  So the pairs of a few very
    frequent terms are counted first, and then only terms that are on as many
    lines as the ``k``-th of those pairs can still matter.  Ties go by term.
    """
    terms = materialize(tx.line_terms(corpus_text(_corpus(spark, tables_dir))), "line-terms")
    freq = materialize(tx.line_frequency(terms), "term-counts")
    order = [F.col("line_count").desc(), F.col("term_a"), F.col("term_b")]
    frequent = freq.orderBy(F.col("line_count").desc(), "term").limit(int((2 * k) ** 0.5) + 50)
    found = top_k(_pair_counts(terms, frequent), order, k).agg(F.count("*"), F.min("line_count")).first()
    least = found[1] if found[0] == k and k else 1
    best = top_k(_pair_counts(terms, freq.where(F.col("line_count") >= least)), order, k)
    return best.select(F.col("rank").cast("int"), "term_a", "term_b", "line_count")


TERM_COOCCURRENCE_SQL = "WITH " + TERMS_SQL + """,
pairs AS (
  SELECT a.term AS term_a, b.term AS term_b, count(*) AS line_count
  FROM terms a JOIN terms b ON a.line_id = b.line_id AND a.term < b.term GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, term_a, term_b) AS INTEGER) AS rank, term_a, term_b, line_count
FROM pairs ORDER BY line_count DESC, term_a, term_b LIMIT 100"""


def hourly_top_terms(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per UTC hour of loading the ``k`` terms on the most lines loaded in it.

    Columns ``window_start, rank, term, line_count``; ties by term.  This is
    the batch form of the streaming hourly report.
    """
    lines = corpus_text(_corpus(spark, tables_dir), ["loaded_at"]).withColumn(
        "window_start", utc_hour("loaded_at"))
    freq = tx.line_frequency(tx.line_terms(lines, ["window_start"]), by=["window_start"])
    ranked = top_k_per_group(freq, ["window_start"], [F.col("line_count").desc(), F.col("term")], k)
    return ranked.select("window_start", F.col("rank").cast("int"), "term", "line_count")


HOURLY_TOP_TERMS_SQL = "WITH " + TERMS_SQL.replace(
    "SELECT DISTINCT line_id, file_name, term FROM (\n    SELECT line_id, file_name,",
    "SELECT DISTINCT line_id, file_name, hour, term FROM (\n    SELECT line_id, file_name, "
    "date_trunc('hour', timezone('UTC', loaded_at)) AS hour,") + """,
freq AS (SELECT hour, term, count(*) AS line_count FROM terms GROUP BY 1, 2)
SELECT timezone('UTC', hour) AS window_start, CAST(rank AS INTEGER) AS rank, term, line_count FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY line_count DESC, term) AS rank FROM freq)
WHERE rank <= 3"""


def term_file_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term the number of files and lines containing it: ``term, file_count, line_count``."""
    lines = corpus_text(_corpus(spark, tables_dir), ["file_name"])
    return tx.term_spread(tx.line_terms(lines, ["file_name"]))


TERM_FILE_SPREAD_SQL = "WITH " + TERMS_SQL + """
SELECT term, count(DISTINCT file_name) AS file_count, count(*) AS line_count
FROM terms GROUP BY term"""


FILE_TEXT_PROFILE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
c AS (SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS cl,
             regexp_replace(line, '^\x{FEFF}', '') AS nobom FROM l),
w AS (
  SELECT file_name, count(*) AS words FROM (
    SELECT file_name, """ + unicode_lower_sql("piece") + r""" AS word FROM (
      SELECT file_name, unnest(regexp_split_to_array(cl, '[ \t\n\f*$&#/"''\\,.:;?!\[\](){}<>~_-]+')) AS piece
      FROM c WHERE line IS NOT NULL))
  WHERE word >= 'a' AND word < '{' GROUP BY 1),
t AS (
  SELECT file_name, count(DISTINCT term) AS distinct_terms FROM (
    SELECT file_name, unnest(regexp_split_to_array(""" + unicode_lower_sql("cl") + r""", '[ \t\n\x0B\f\r*$&#/"'',.:;?!\[\](){}<>~_-]+')) AS term
    FROM c WHERE line IS NOT NULL)
  WHERE term <> '' GROUP BY 1),
b AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
         count(*) FILTER (WHERE line IS NOT NULL AND regexp_replace(nobom, '[ \t\n\x0B\f\r]', '', 'g') = '') AS blank_lines,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM c GROUP BY 1)
SELECT b.file_name, lines, null_lines, blank_lines, coalesce(words, 0) AS words,
       coalesce(distinct_terms, 0) AS distinct_terms, first_loaded_at, last_loaded_at
FROM b LEFT JOIN w USING (file_name) LEFT JOIN t USING (file_name)"""
