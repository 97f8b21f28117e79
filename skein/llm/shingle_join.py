"""Exact Jaccard similarity join of documents on their word shingles.

Sets meet at combinations of shingles, as :mod:`skein.operators.set_keys`
describes, so no similar pair is missed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skein.llm.set_links import linked_groups
from skein.operators.set_keys import index_keys
from skein.session import read_table


def similar_document_groups(documents: DataFrame, width: int = 3, numerator: int = 90, denominator: int = 100,
                            key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that chains of similar pairs connect, without missing any.

    Two documents link when their sets of ``width``-word shingles agree to
    ``numerator / denominator``.  :func:`skein.llm.set_links.linked_groups`
    describes sets, the result ``key, n_shingles, component``, and odd rows.
    """
    similarity = (numerator, denominator)
    return linked_groups(documents, partial(index_keys, similarity=similarity), width, similarity, key, text)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document among those whose 3-word shingles agree to nine tenths."""
    groups = similar_document_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumnRenamed("component", "component_id")
