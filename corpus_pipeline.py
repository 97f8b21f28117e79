"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote, so a run that loses an executor
repeats one stage's tasks at most.  Each stage takes the documents left so far
and returns the columns of ``documents``; only the last returns token pieces.
No documents give no documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.decontaminate import find_benchmark_items
from skein.llm.packing import pack_documents
from skein.llm.quality import select_good
from skein.llm.secrets import scan_secrets
from skein.llm.shingle_join import similar_document_groups
from skein.session import materialize, read_table

# Words that a benchmark item needs before documents that hold it are dropped.
# Shorter answers, such as "Yes", stand in documents that give nothing away.
LEAST_ITEM_WORDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely to be insulting or poor.

    Repeated rows are judged alike.  Null and empty texts get the grade of a
    neutral score.  Without ratings nothing is dropped.
    """
    return select_good(docs, read_table(spark, sf_dir, "labels")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies share four fifths of their five-word shingles.  Of rows that
    repeat an id, the one with the smallest text stays.  Documents without
    words or without an id are kept.
    """
    groups = similar_document_groups(docs, width=5, numerator=80)
    known = groups.where("doc_id is not null").groupBy("doc_id").agg(F.min("component").alias("component"), F.count("*").alias("rows"))
    repeats = materialize(known.where("component != doc_id or rows > 1"), "repeats")
    once = docs.join(repeats.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    again = docs.join(repeats.where("component = doc_id").select("doc_id"), "doc_id").select(docs.columns)
    smallest = Window.partitionBy("doc_id").orderBy("text")
    return once.union(again.withColumn("place", F.row_number().over(smallest)).where("place = 1").drop("place"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold four fifths of a benchmark item of eight words or more.

    All rows with the id of such a document go.  Null and empty texts and
    documents without an id are kept.
    """
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    items = read_table(spark, sf_dir, "benchmark").where(words >= LEAST_ITEM_WORDS)
    leaks = find_benchmark_items(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark and keep all documents; null texts stay null."""
    clean = scan_secrets(docs, redact="[SECRET]")
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' token pieces in sequences of 4,096 tokens.

    Null and empty texts are one closing token; repeated rows are packed each.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
