"""Text statistics over clean lines: word lengths by first letter and line terms.

Inputs are DataFrames of clean lines with at least ``line_id`` and ``line``
(see ``skein.sources.lines.corpus_text``).  Word expansion uses ``explode`` and
plain column expressions so it stays inside whole-stage code generation; all
aggregations are sums, counts, minima or distinct counts, which Spark
pre-aggregates in each map task before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import (first_letter, is_kept_word, kept_words_a, pieces_a, terms_b,
                                  word_length)


def words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per kept word occurrence: ``keep..., word, letter, length``.

    Tokenizer A: split on its delimiters, lowercase each piece, keep pieces
    starting with a-z.  Repeated words each give a row.
    """
    pieces = lines.select(*keep, F.explode(pieces_a("line")).alias("piece"))
    lowered = pieces.select(*keep, F.lower("piece").alias("word"))
    return lowered.where(is_kept_word("word")).select(
        *keep, "word", first_letter("word").alias("letter"),
        word_length("word").cast("int").alias("length"))


def word_positions(lines: DataFrame) -> DataFrame:
    """Kept words with their 1-based position among the kept words of the line.

    Columns ``line_id, position, word, letter, length``.  The kept-word array is
    built per line, so no window or shuffle is needed for the positions.
    """
    exploded = lines.select("line_id", F.posexplode(kept_words_a("line")).alias("pos", "word"))
    return exploded.select(
        "line_id", (F.col("pos") + 1).cast("int").alias("position"), "word",
        first_letter("word").alias("letter"), word_length("word").cast("int").alias("length"))


def letter_length_stats(word_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable summary ``by..., letter, total_length, word_count``.

    Summaries of separate corpora add up letter by letter, which is what makes
    incremental merging and per-file summaries possible.
    """
    return word_rows.groupBy(*by, "letter").agg(
        F.sum("length").cast("bigint").alias("total_length"),
        F.count(F.lit(1)).alias("word_count"))


def with_average(stats: DataFrame) -> DataFrame:
    """Add ``avg_length = total_length / word_count`` (unrounded double)."""
    return stats.withColumn(
        "avg_length", F.col("total_length").cast("double") / F.col("word_count").cast("double"))


def merge_letter_stats(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum several letter summaries into one."""
    union = summaries[0]
    for s in summaries[1:]:
        union = union.unionByName(s)
    return union.groupBy(*by, "letter").agg(
        F.sum("total_length").cast("bigint").alias("total_length"),
        F.sum("word_count").cast("bigint").alias("word_count"))


def average_word_length(lines: DataFrame) -> DataFrame:
    """``letter, avg_length, total_length, word_count`` over all lines."""
    return with_average(letter_length_stats(words(lines))).select(
        "letter", "avg_length", "total_length", "word_count")


def length_histogram(word_rows: DataFrame) -> DataFrame:
    """``letter, length, word_count``: occurrences per first letter and length."""
    return word_rows.groupBy("letter", "length").agg(F.count(F.lit(1)).alias("word_count"))


def vocabulary_per_letter(word_rows: DataFrame) -> DataFrame:
    """``letter, distinct_words, word_count``.

    Distinct words are counted by aggregating ``(letter, word)`` first and then
    per letter, so each step is a partial aggregation.
    """
    per_word = word_rows.groupBy("letter", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_word.groupBy("letter").agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.sum("n").cast("bigint").alias("word_count"))


def word_counts(word_rows: DataFrame) -> DataFrame:
    """``word, occurrences, length`` per distinct lowercased kept word."""
    return word_rows.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.first("length").alias("length"))


def line_terms(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per line and distinct term: ``keep..., term`` (tokenizer B)."""
    return lines.select(*keep, F.explode(terms_b("line")).alias("term"))


def line_frequency(term_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., term, line_count``: the number of lines having each term."""
    return term_rows.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("line_count"))


def term_spread(term_rows: DataFrame) -> DataFrame:
    """``term, file_count, line_count`` from rows ``file_name, term``."""
    per_file = term_rows.groupBy("term", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("term").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("n").cast("bigint").alias("line_count"))


def late_lines(lines: DataFrame, hour_us: int = 3_600_000_000, bucket_lines: int = 65_536) -> DataFrame:
    """Lines loaded more than ``hour_us`` after some later line of their file.

    Input columns ``line_id, file_name, line_no, loaded_at``.  For each line the
    earliest load time among lines of the same file with a greater ``line_no``
    is a suffix minimum.  To keep a very large file from landing in one task,
    lines are grouped in buckets of ``bucket_lines`` consecutive line numbers:
    a window computes the suffix minimum inside each bucket, and a small
    per-bucket table (one row per file and bucket) supplies the minimum of
    all later buckets.

    Output ``line_id, file_name, line_no, loaded_at, lateness_us``.
    """
    us = F.unix_micros("loaded_at")
    df = lines.select("line_id", "file_name", "line_no", "loaded_at", us.alias("_us"),
                      F.floor(F.col("line_no") / F.lit(bucket_lines)).alias("_bucket"))
    per_bucket = df.groupBy("file_name", "_bucket").agg(F.min("_us").alias("_bmin"))
    later_buckets = Window.partitionBy("file_name").orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_bucket.select("file_name", "_bucket",
                              F.min("_bmin").over(later_buckets).alias("_carry"))
    later_in_bucket = Window.partitionBy("file_name", "_bucket").orderBy(
        F.col("line_no").desc()).rangeBetween(Window.unboundedPreceding, -1)
    inside = df.withColumn("_inmin", F.min("_us").over(later_in_bucket))
    joined = inside.join(carry, ["file_name", "_bucket"], "left")
    later_min = F.least(F.col("_inmin"), F.col("_carry"))
    return (joined.withColumn("lateness_us", F.col("_us") - later_min)
            .where(F.col("lateness_us") > F.lit(hour_us))
            .select("line_id", "file_name", "line_no", "loaded_at",
                    F.col("lateness_us").cast("bigint").alias("lateness_us")))
