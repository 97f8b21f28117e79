"""Order-independent document fingerprints that can be updated in place.

Each paragraph is hashed to a wide vector and a document's fingerprint is the
sum of these vectors, modulo powers of two.  Inserting or deleting a paragraph
adds or subtracts its vector, and the order of paragraphs doesn't matter.

A vector has two parts.  Four 64-bit lanes are the paragraph's 256-bit BLAKE2
hash and decide equality.  The other lanes add up random signs of the paragraph's word
pairs, so that two sums point in similar directions when the documents share
much of their wording.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import textcode
from skein.session import read_table

EXACT_LANES = 4
SIGN_LANES = 128
# Key ranges for each partition, which is hashed from them: many small ones even out.
RANGES_PER_PART = 16
_SALT = np.uint64(0xD6E8FEB86659FD93)


class Fingerprints(NamedTuple):
    """One row per document: exact lanes modulo 2**64 and sign lanes modulo 2**32."""

    exact: np.ndarray
    signs: np.ndarray

    def plus(self, other: Fingerprints) -> Fingerprints:
        """Fingerprints after the other's paragraphs are inserted."""
        return Fingerprints(self.exact + other.exact, self.signs + other.signs)

    def minus(self, other: Fingerprints) -> Fingerprints:
        """Fingerprints after the other's paragraphs are deleted."""
        return Fingerprints(self.exact - other.exact, self.signs - other.signs)

    def texts(self) -> list[str]:
        """Hexadecimal form."""
        joined = np.concatenate([self.exact.astype("<u8").view(np.uint8).reshape(len(self.exact), -1),
                                 self.signs.astype("<i4").view(np.uint8).reshape(len(self.signs), -1)], axis=1)
        return [row.tobytes().hex() for row in joined]

    def likeness(self, other: Fingerprints) -> np.ndarray:
        """From 0 for unrelated wording to 1 for equal fingerprints, and only for these."""
        a, b = self.signs.astype(np.float64), other.signs.astype(np.float64)
        scale = (a * a).sum(axis=1) + (b * b).sum(axis=1)
        alike = np.clip(2 * (a * b).sum(axis=1) / np.maximum(scale, 1), 0, np.nextafter(1, 0))
        return np.where((self.exact == other.exact).all(axis=1) & (self.signs == other.signs).all(axis=1), 1.0, alike)


def _sum_rows(values: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Column sums of ``values`` for each of the sorted ``rows``."""
    out = np.zeros((size, values.shape[1]), values.dtype if values.dtype == np.uint64 else np.int64)
    if len(rows):
        heads = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        out[rows[heads]] = np.add.reduceat(values, heads, axis=0, dtype=out.dtype)
    return out


def fingerprints(texts: pa.Array) -> Fingerprints:
    """Fingerprints of texts, whose paragraphs are their non-empty lines; null counts as empty."""
    exact, signs = [np.zeros((0, EXACT_LANES), np.uint64)], [np.zeros((0, SIGN_LANES), np.int32)]
    for chunk in textcode.chunks(texts, textcode.CHUNK_BYTES // 4):
        size = chunk.last - chunk.first
        feeds = np.flatnonzero(chunk.data == 0x0A)
        edges = np.unique(np.concatenate([chunk.offsets, feeds, feeds + 1]))
        starts, ends = edges[:-1], edges[1:]
        solid = chunk.data[starts] != 0x0A if len(starts) else np.zeros(0, bool)
        starts, ends = starts[solid], ends[solid]
        data = chunk.data.tobytes()
        lanes = b"".join([hashlib.blake2b(data[a:b], digest_size=8 * EXACT_LANES).digest() for a, b in zip(starts.tolist(), ends.tolist())])
        lanes = np.frombuffer(lanes, "<u8").reshape(-1, EXACT_LANES)
        exact.append(_sum_rows(lanes, np.searchsorted(chunk.offsets, starts, "right") - 1, size))

        found = textcode.words(chunk)
        paragraph = np.searchsorted(starts, found.starts, "right")
        before = np.r_[np.uint64(0), found.hashes[:-1]] if len(found.hashes) else found.hashes
        before = np.where(np.r_[False, paragraph[1:] == paragraph[:-1]][:len(before)], before, np.uint64(0))
        pairs = textcode.mix(found.hashes * _SALT + before)
        wide = np.stack([textcode.mix(pairs + np.uint64(k) * _SALT) for k in range(SIGN_LANES // 64)], axis=1)
        bits = np.unpackbits(wide.view(np.uint8), axis=1) if len(pairs) else np.zeros((0, SIGN_LANES), np.uint8)
        ones = _sum_rows(bits, found.rows, size)
        signs.append((2 * ones - np.bincount(found.rows, minlength=size)[:, None]).astype(np.int32))
    return Fingerprints(np.concatenate(exact), np.concatenate(signs))


def with_next_text(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, body, next_body``: each text with that of the next larger key; the first follows the last.

    Null keys come first, and rows that share a key follow each other by text.
    Documents are dealt by key into ranges, and the first one of each range is
    also sent to the end of the range before, so that no task needs another's
    rows and each text is shuffled once.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(key).cast("bigint").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body"),
                            F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63))).alias("place"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = RANGES_PER_PART * parts
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    row = docs.agg(F.min("place"), F.percentile_approx("place", shares, 100 * ranges)).first()
    first, cuts = row[0], sorted({cut for cut in row[1] or [] if cut > row[0]})
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    part = F.size(F.filter(bounds, lambda cut: cut <= F.col("place")))
    ahead = F.when(F.array_contains(bounds, F.col("place")), part - 1).when(F.col("place") == F.lit(first), len(cuts))
    sent = F.array(F.struct(part.alias("part"), F.lit(0).alias("ahead")), F.struct(ahead.alias("part"), F.lit(1).alias("ahead")))
    dealt = (docs.withColumn("sent", F.explode(sent)).where("sent.part is not null")
             .select("sent.part", "sent.ahead", "place", "doc", "body")
             .repartition(parts, "part").sortWithinPartitions("part", "ahead", "place", "body"))
    return dealt.mapInArrow(_pair_up, "doc bigint, body string, next_body string")


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "body", "next_body"]
    held = None
    for batch in batches:
        whole = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        held = whole.slice(whole.num_rows - 1)
        now, after = whole.slice(0, whole.num_rows - 1), whole.slice(1)
        real = pa.array((now["ahead"].to_numpy() == 0) & (now["part"].to_numpy() == after["part"].to_numpy()))
        yield from pa.table([now["doc"], now["body"], after["body"]], names).filter(real).combine_chunks().to_batches()


def compare_with_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How well fingerprints tell an edited document from an unrelated one.

    A text is edited by replacing its last quarter of code points by as many
    from the start of the next text by key (or all of it, if that is shorter).
    Returns ``key, n_chars, edited_sha256, fingerprint,
    edited_fingerprint`` and the likeness of the document's fingerprint to the
    edited text's, ``near_edited``, and to the next document's, ``near_next``.
    Null texts count as empty, and empty texts have equal fingerprints.
    """
    schema = ("doc bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return with_next_text(documents, key, text).mapInArrow(_comparer(), schema).withColumnRenamed("doc", key)


def _comparer() -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts, following = batch.column(1).to_pylist(), batch.column(2).to_pylist()
                edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, following)]
                own = fingerprints(batch.column(1))
                changed = fingerprints(pa.array(edited, batch.column(1).type))
                after = fingerprints(batch.column(2))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(one) for one in texts], pa.int64()),
                     pa.array([hashlib.sha256(one.encode()).hexdigest() for one in edited]), pa.array(own.texts()),
                     pa.array(changed.texts()), pa.array(own.likeness(changed)), pa.array(own.likeness(after))],
                    ["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
    return run


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of its edited text and its neighbour."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
