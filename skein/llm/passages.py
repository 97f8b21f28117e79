"""Removal of word passages that an earlier document already holds.

The token k-mers of all documents are the edges of a de Bruijn graph.  Keeping
one row for each is too much for a large corpus, so each window of words is
represented by its smallest k-mer, and each such k-mer carries a hash of all
words that any window around it can reach:

* Documents that agree on the whole reach run along one nonbranching path
  there.  Such a path is compacted to one entry, whose first source decides for
  all windows on it.
* Where paths branch, one source of each branch lists its single windows, and
  the source coordinates of equal windows decide.

Every step is a shuffle on hashes; no task holds more than a few documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm import textcode
from skein.session import read_table

# Words of a k-mer that represents a window.
GRAM_WORDS = 5


def remove_repeated_passages(documents: DataFrame, window: int = 20, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Drop each word covered by a ``window``-word passage that also starts earlier.

    Earlier means in a document with a smaller ``key``, or further left in the
    same one.  Passages are judged on the input, not on what is left of it.
    Words are runs of anything but ``[\\x20\\x09-\\x0D]``, taken unchanged.

    Returns ``key, n_words, n_removed, kept_text``, the kept words joined by
    one space.  Null and blank texts have no words and an empty ``kept_text``.
    Rows that share a key count as one place, so they never remove each
    other's words; rows with a null key keep all words and remove none.  Other
    columns are ignored.
    """
    if window < GRAM_WORDS:
        raise ValueError(f"window must be at least {GRAM_WORDS} words")
    docs = documents.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("body"))
    kmers = docs.where("doc is not null").mapInArrow(
        _kmer_lister(window), "doc bigint, gram bigint, reach bigint")
    by_gram = Window.partitionBy("gram")
    by_path = Window.partitionBy("gram", "reach")
    paths = (kmers.repartition("gram").sortWithinPartitions("gram", "reach")
             .withColumn("branches", F.min("reach").over(by_gram) != F.max("reach").over(by_gram))
             .withColumn("source", F.min("doc").over(by_path)))
    mine = F.col("doc") == F.col("source")
    marks = (paths.where(~mine | F.col("branches")).groupBy("doc")
             .agg(F.collect_set(F.when(~mine, F.col("reach"))).alias("copied"),
                  F.collect_set(F.when(mine, F.col("reach"))).alias("branching")))
    marked = docs.join(marks, "doc", "left")
    firsts = (marked.mapInArrow(_branch_lister(window), "doc bigint, passage bigint")
              .groupBy("passage").agg(F.min("doc").alias("doc"))
              .groupBy("doc").agg(F.collect_list("passage").alias("first_here")))
    kept = marked.join(firsts, "doc", "left").mapInArrow(
        _remover(window), "doc bigint, n_words bigint, n_removed bigint, kept_text string")
    return kept.withColumnRenamed("doc", key)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _kmer_lister(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in textcode.chunks(batch.column(1)):
                found = textcode.words(chunk)
                at = textcode.anchors(found.hashes, found.rows, window, GRAM_WORDS)
                once = np.unique(packed(at.rows, at.contexts), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[chunk.first + at.rows[once]]), signed(at.grams[once]), signed(at.contexts[once])],
                    ["doc", "gram", "reach"])
    return run


def members(batch: pa.RecordBatch, name: str, first: int, last: int,
            beside: str | None = None) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """Sorted ``(row, value)`` marks of a list column's rows, packed for lookups.

    With ``beside``, also the values of that column's lists, in the same order.
    """
    lists, more = (batch.column(batch.schema.get_field_index(one)).slice(first, last - first)
                   for one in (name, beside or name))
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    marks = packed(np.repeat(np.arange(last - first), sizes), values.view(np.uint64))
    if beside is None:
        return np.sort(marks)
    order = np.argsort(marks)
    return marks[order], more.flatten().to_numpy(zero_copy_only=False).astype(np.int64)[order]


def packed(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    return textcode.mix(values ^ textcode.mix(rows.astype(np.uint64) + np.uint64(1)))


def among(wanted: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(wanted), bool)
    return known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted


def _of_windows(at: textcode.Anchors, flags: np.ndarray) -> np.ndarray:
    """What holds for each chosen k-mer, for each window that it represents."""
    return flags[np.cumsum(np.r_[False, at.anchor_of[1:] != at.anchor_of[:-1]])]


def _branch_lister(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in textcode.chunks(batch.column(1)):
                branching = members(batch, "branching", chunk.first, chunk.last)
                if not len(branching):
                    continue
                found = textcode.words(chunk)
                at = textcode.anchors(found.hashes, found.rows, window, GRAM_WORDS)
                if not len(at.starts):
                    continue
                starts = at.starts[_of_windows(at, among(packed(at.rows, at.contexts), branching))]
                passages = textcode.mix(textcode.PrefixHash(found.hashes).spans(starts, starts + window))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[chunk.first + found.rows[starts]].astype(np.int64)), signed(passages)],
                    ["doc", "passage"])
    return run


def _repeated(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which entries equal an earlier one of the same row."""
    order = np.lexsort((values, rows))
    again = np.zeros(len(values), bool)
    again[order[1:]] = (values[order[1:]] == values[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    return again


def _removed(found: textcode.Words, window: int, copied: np.ndarray, branching: np.ndarray,
             first_here: np.ndarray) -> np.ndarray:
    """Which words a repeated window covers."""
    at = textcode.anchors(found.hashes, found.rows, window, GRAM_WORDS)
    gone = np.zeros(len(found.rows) + 1, np.int64)
    if not len(at.starts):
        return gone[:-1] > 0
    places = packed(at.rows, at.contexts)
    drop = _of_windows(at, among(places, copied))
    prefix = textcode.PrefixHash(found.hashes)

    unsure = np.flatnonzero(_of_windows(at, among(places, branching)))
    starts = at.starts[unsure]
    passages = textcode.mix(prefix.spans(starts, starts + window))
    drop[unsure] |= ~among(packed(found.rows[starts], passages), first_here)

    # Windows that recur inside one document have the same k-mer each time.
    pairs = packed(at.rows, at.grams)
    ordered = np.sort(pairs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    inner = np.flatnonzero(_of_windows(at, among(pairs, twice)))
    starts = at.starts[inner]
    drop[inner] |= _repeated(found.rows[starts], textcode.mix(prefix.spans(starts, starts + window)))

    np.add.at(gone, at.starts[drop], 1)
    np.add.at(gone, at.starts[drop] + window, -1)
    return np.cumsum(gone)[:-1] > 0


def _remover(window: int) -> Callable:
    names = ["doc", "n_words", "n_removed", "kept_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in textcode.chunks(batch.column(1)):
                found = textcode.words(chunk)
                gone = _removed(found, window, *(members(batch, name, chunk.first, chunk.last)
                                                 for name in ("copied", "branching", "first_here")))
                size = chunk.last - chunk.first
                edges = np.searchsorted(found.rows, np.arange(size + 1))
                removed = np.diff(np.r_[0, np.cumsum(gone)][edges])
                kept, raw = [], chunk.data.tobytes()
                for row in range(size):
                    parts = raw[chunk.offsets[row]:chunk.offsets[row + 1]].split()
                    if removed[row]:
                        stays = ~gone[edges[row]:edges[row + 1]]
                        parts = [part for part, stay in zip(parts, stays.tolist()) if stay]
                    kept.append(b" ".join(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, size), pa.array(np.diff(edges)),
                     pa.array(removed.astype(np.int64)), pa.array(kept, pa.binary()).cast(pa.string())], names)
    return run


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once 20-word passages seen earlier are gone."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
