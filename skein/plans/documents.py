"""Text statistics over the shared documents table, split into lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import text as tx
from skein.operators.ranking import top_k
from skein.plans.corpus import TOP_K, unicode_lower_sql
from skein.session import read_table
from skein.sources.lines import document_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return document_lines(docs)


def avg_word_length_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average word length per first letter over all document lines."""
    return tx.average_word_length(_lines(spark, tables_dir))


def top_terms_documents(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` terms on the most document lines: ``rank, term, line_count``."""
    lines = _lines(spark, tables_dir).withColumn("line_id", F.monotonically_increasing_id())
    freq = tx.line_frequency(tx.line_terms(lines))
    return top_k(freq, [F.col("line_count").desc(), F.col("term")], k).select(
        F.col("rank").cast("int"), "term", "line_count")


DOC_LINES_SQL = r"""
lines AS (SELECT doc_id, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line
          FROM documents WHERE text IS NOT NULL),
numbered AS (SELECT row_number() OVER () AS line_id, line FROM lines)"""

AVG_WORD_LENGTH_DOCUMENTS_SQL = "WITH " + DOC_LINES_SQL + r""",
pieces AS (SELECT unnest(regexp_split_to_array(line, '[ \t\n\f*$&#/"''\\,.:;?!\[\](){}<>~_-]+')) AS piece
           FROM numbered),
words AS (SELECT """ + unicode_lower_sql("piece") + r""" AS word FROM pieces)
SELECT substr(word, 1, 1) AS letter, CAST(sum(length(word)) AS DOUBLE) / count(*) AS avg_length,
       CAST(sum(length(word)) AS BIGINT) AS total_length, count(*) AS word_count
FROM words WHERE word >= 'a' AND word < '{' GROUP BY 1"""

TOP_TERMS_DOCUMENTS_SQL = "WITH " + DOC_LINES_SQL + r""",
terms AS (SELECT DISTINCT line_id, term FROM (
  SELECT line_id, unnest(regexp_split_to_array(""" + unicode_lower_sql("line") + r""",
         '[ \t\n\x0B\f\r*$&#/"'',.:;?!\[\](){}<>~_-]+')) AS term FROM numbered) WHERE term <> '')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, term) AS INTEGER) AS rank, term,
       count(*) AS line_count
FROM terms GROUP BY term ORDER BY line_count DESC, term LIMIT 20"""
