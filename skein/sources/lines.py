"""Delivered line tables: one row per line of a text file as it was loaded.

Every line table has ``line_id, file_name, line_no, line, loaded_at``.  A line
may be delivered more than once; redeliveries keep their ``line_id`` and are
exact copies, so one row per ``line_id`` is the clean form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.text import split_lines, strip_line_residue

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line", "loaded_at")


def distinct_lines(raw: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """One row per ``line_id``, keeping only ``columns``.

    Rows sharing a ``line_id`` are exact copies, so a plain ``distinct`` over
    the kept columns removes redeliveries.  It plans as a hash aggregation
    with map-side de-duplication, where ``dropDuplicates`` would sort every
    row to carry the other columns through ``first``.  Columns are pruned
    first so the shuffle carries only what the caller needs.
    """
    cols = list(dict.fromkeys(["line_id", *columns]))
    return raw.select(*cols).distinct()


def corpus_text(raw: DataFrame, columns: Sequence[str] = ("line_id", "line"), once: bool = False) -> DataFrame:
    """Corpus lines ready for tokenizing: each ``line_id`` once, null lines
    dropped, one leading byte-order mark and one trailing CR removed.  ``once``
    says that ``raw`` has no redeliveries, which saves a shuffle."""
    cols = list(dict.fromkeys(["line_id", "line", *columns]))
    kept = raw.select(*cols).where(F.col("line").isNotNull())
    return (kept if once else kept.distinct()).withColumn("line", strip_line_residue("line"))


def clean_corpus(raw: DataFrame) -> DataFrame:
    """The clean line table: one row per non-null ``line_id`` with residue removed."""
    return corpus_text(raw, LINE_COLUMNS).select(*LINE_COLUMNS)


def document_lines(documents: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Split each document's text into lines (CR LF, CR or LF); null text gives none.

    Result columns: ``doc_id, line_no, line``; empty lines are kept.
    """
    return documents.select(
        F.col(id_col).alias("doc_id"),
        F.posexplode(split_lines(text_col)).alias("pos", "line"),
    ).select("doc_id", (F.col("pos") + 1).alias("line_no"), "line")
