"""Ordinal quality model: a cumulative-link regression on hashed text.

One weight per hashed token gives a document's score; ordered thresholds cut
the score into grades.  All grades share the weights, so "worse than fair" and
"worse than good" are judged along the same scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skein.llm import textcode
from skein.session import read_table

BUCKETS = 1 << 20
# Rated documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
# Distinct tokens of each that the fit uses, at most, evenly spread over the buckets.
SAMPLE_TOKENS = 5_000
# Rated documents that must hold a token before it gets a weight.
LEAST_DOCUMENTS = 5
ROUNDS = 150

# Grades of the rating table: insulting text, poor text, good text.
TOXIC, POOR, GOOD = 0, 1, 2

_KIND = np.full(256, 2, np.uint8)  # 0 space, 1 letter, 2 anything else
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1


class Model(NamedTuple):
    """Token weights and the thresholds between grades, in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray


def token_buckets(chunk: textcode.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed tokens per row: runs of letters in one case, and runs of signs.

    Tokens that directly repeat add a token of their own for each power of two
    that their number reaches, so stuttering text can be told from prose.
    """
    kinds = _KIND[chunk.data]
    if not len(kinds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.r_[True, kinds[1:] != kinds[:-1], True]
    cut[chunk.offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    solid = kinds[starts] > 0
    starts, ends = starts[solid], ends[solid]
    hashes = textcode.mix(textcode.PrefixHash(textcode.folded_values(chunk)).spans(starts, ends))
    rows = np.searchsorted(chunk.offsets, starts, "right") - 1
    again = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
    repeats = np.bincount(rows[1:][again], minlength=len(chunk.offsets) - 1)
    for level in range(int(repeats.max()).bit_length()):
        stutters = np.flatnonzero(repeats >= 1 << level)
        rows = np.concatenate([rows, stutters])
        hashes = np.concatenate([hashes, np.full(len(stutters), level, np.uint64)])
    found = np.unique(rows * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    return found // BUCKETS, found % BUCKETS


def _scaled(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(rows, values, size)


def fit(rows: np.ndarray, buckets: np.ndarray, grades: np.ndarray, rounds: int = ROUNDS,
        decay: float = 0.02, levels: int = GOOD + 1) -> Model:
    """Fit by gradient steps with per-weight step sizes; ``rows`` index ``grades``.

    There are ``levels`` grades from 0, whether or not all of them are given.
    """
    if not len(grades):
        return Model(np.zeros(BUCKETS, np.float32), np.array([-np.inf]))
    common = np.bincount(buckets, minlength=BUCKETS) >= LEAST_DOCUMENTS
    kept = common[buckets]
    rows, used = rows[kept], np.flatnonzero(common & (np.bincount(buckets, minlength=BUCKETS) > 0))
    index = np.zeros(BUCKETS, np.int32)
    index[used] = np.arange(len(used))
    index = index[buckets[kept]]
    weights = np.zeros(len(used))
    shares = np.bincount(grades, minlength=levels).cumsum()[:-1] / max(1, len(grades))
    shares = np.clip(shares, 1e-3, 1 - 1e-3)
    thresholds = np.maximum.accumulate(np.log(shares / (1 - shares)) + 1e-3 * np.arange(levels - 1))
    steps = [np.zeros(len(used)), np.zeros(levels - 1)]
    means = [np.zeros(len(used)), np.zeros(levels - 1)]
    for turn in range(1, rounds + 1):
        scores = _scaled(rows, weights[index], len(grades))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        with np.errstate(over="ignore"):
            upper = 1 / (1 + np.exp(scores - bounds[grades + 1]))
            lower = 1 / (1 + np.exp(scores - bounds[grades]))
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.bincount(index, (up - low)[rows], len(used)) / len(grades) + decay * weights / len(grades) ** 0.5
        shift = (np.bincount(grades, low, levels)[1:] - np.bincount(grades, up, levels)[:-1]) / len(grades)
        for k, (value, gradient) in enumerate(((weights, slope), (thresholds, shift))):
            means[k] += 0.1 * (gradient - means[k])
            steps[k] += 0.01 * (gradient ** 2 - steps[k])
            value -= 0.05 * (means[k] / (1 - 0.9 ** turn)) / (np.sqrt(steps[k] / (1 - 0.99 ** turn)) + 1e-8)
        thresholds.sort()
    whole = np.zeros(BUCKETS, np.float32)
    whole[used] = weights
    return Model(whole, thresholds)


def fit_grades(documents: DataFrame, grades: DataFrame, key: str = "doc_id", text: str = "text",
               sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample_rows`` documents that ``grades`` (``key, grade``: 0 to 2) rates.

    The sample is the ratings with the smallest hashed keys, so it is the same
    on every run.  Ratings without a grade or a key are ignored.
    """
    sample = (grades.where(F.col("grade").isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("doc"), F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc"), "doc").limit(sample_rows))
    rated = (documents.select(F.col(key).alias("doc"), F.col(text).alias("body"))
             .join(F.broadcast(sample), "doc").select("grade", "body"))
    found = rated.mapInArrow(_token_lister, "grade int, buckets array<int>").toArrow()
    grade = found.column("grade").to_numpy().astype(np.int64)
    lists = found.column("buckets").combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy()
    return fit(np.repeat(np.arange(len(grade), dtype=np.int32), sizes), lists.flatten().to_numpy(), grade)


def _token_lister(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in textcode.chunks(batch.column(1)):
            size = chunk.last - chunk.first
            rows, buckets = token_buckets(chunk)
            heads = np.searchsorted(rows, np.arange(size))
            sizes, place = np.bincount(rows, minlength=size)[rows], np.arange(len(rows)) - heads[rows]
            few = np.minimum(sizes, SAMPLE_TOKENS)
            used = (place + 1) * few // np.maximum(sizes, 1) > place * few // np.maximum(sizes, 1)
            rows, buckets = rows[used], buckets[used]
            offsets = pa.array(np.searchsorted(rows, np.arange(size + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, size),
                 pa.ListArray.from_arrays(offsets, pa.array(buckets.astype(np.int32)))], ["grade", "buckets"])


def grade_documents(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``top_grade_probability`` to all documents.

    Null and empty texts have no tokens and get the grade of a neutral score.
    Columns of those two names are replaced, all others are kept.
    """
    added = ["expected_grade", "top_grade_probability"]
    rows = documents.drop(*added)
    schema = StructType([*rows.schema.fields, *(StructField(name, DoubleType()) for name in added)])
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_grader(rows.columns.index(text), shared), schema)


def _grader(place: int, shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            for chunk in textcode.chunks(batch.column(place)):
                size = chunk.last - chunk.first
                rows, buckets = token_buckets(chunk)
                scores = _scaled(rows, weights[buckets], size)
                with np.errstate(over="ignore"):
                    above = 1 / (1 + np.exp(thresholds[None, :] - scores[:, None]))
                part = batch.slice(chunk.first, size)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1].copy())],
                    [*part.schema.names, "expected_grade", "top_grade_probability"])
    return run


def select_good(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents whose chance of the top grade is at least ``least``, with both scores.

    ``labels`` rates documents by ``doc_id``: ``toxic`` 1 is the lowest grade,
    then ``quality`` 0, then ``quality`` 1.  Without any ratings all documents
    are kept, with null scores.  Repeated documents are graded alike, row by row.
    """
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    grades = labels.select("doc_id", grade.alias("grade")).where("grade is not null")
    if grades.isEmpty():
        none = F.lit(None).cast("double")
        return documents.withColumns({"expected_grade": none, "top_grade_probability": none})
    return grade_documents(documents, fit_grades(documents, grades)).where(F.col("top_grade_probability") >= least)


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents worth training on, with their expected grade."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return select_good(documents, read_table(spark, tables_dir, "labels")).drop("text")
