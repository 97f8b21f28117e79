"""Groups of documents with similar sets of word shingles, found by any index.

An index gives each set keys that similar sets share.  Candidates are first
paired with one hub for each key, verified, and merged into components.  After
that only members of one key that lie in different components are paired, so a
large group of near copies costs a few pairs for each member and yet no link
between components is lost.

Before texts are compared, a bitmap of each set bounds the difference from
below: every shingle flips one of its bits, so two bitmaps never differ in more
bits than the sets do in shingles.  The join of a key's members tests it, so
looser copies of one text, of which a large group may have many pairs, are
never paired.  Pairs that pass are tested again on bitmaps as long as the sets
are large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from skein.llm import textcode
from skein.operators.components import connected_components
from skein.operators.set_keys import content_hashes
from skein.session import broadcast_if_small, materialize

# An index: from the sorted shingle hashes of some sets and the edges between
# these sets to ``(row, key)`` of every key.
Index = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Bitmap words of 64 bits.
BITMAP = [f"bits{i}" for i in range(16)]
PAIR = ["a", "b", "doc_a", "doc_b"]


def linked_groups(documents: DataFrame, index: Index, width: int, similarity: tuple[int, int],
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that chains of similar pairs connect.

    A document's set holds its distinct ``width``-word shingles, with A-Z in
    lower case and words being runs of anything but ``[\\x20\\x09-\\x0D]``; fewer
    words form one shingle.  Two documents link when ``index`` gives them a
    common key and the intersection of their sets is at least ``similarity``,
    a fraction over one half, of the union.

    Returns ``key, n_shingles, component``: the smallest key of the group.
    Documents without words have no shingles and form groups of their own, and
    so do rows with a null key, whose component is null.  Rows that share a
    key stay in the result, each with the component that the smallest of their
    sets' groups gives it.  Other columns are ignored.
    """
    numerator, denominator = similarity
    if not denominator / 2 < numerator <= denominator:
        raise ValueError("the similarity must be over one half and at most 1")
    docs = documents.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("body"))
    bitmap = ", ".join(f"{name} bigint" for name in BITMAP)
    sets = materialize(docs.mapInArrow(_summary(width), f"doc bigint, n_shingles bigint, set bigint, {bitmap}, long_bits binary"), "sets")
    holders = materialize(sets.where("n_shingles > 0 and doc is not null").groupBy("set").agg(
        F.min("doc").alias("doc"), F.min("n_shingles").alias("size"), *(F.min(name).alias(name) for name in BITMAP),
        F.min("long_bits").alias("long_bits")), "holders")
    long_bits = holders.select("set", "long_bits")
    holders = holders.drop("long_bits")

    by_key = Window.partitionBy("key")
    postings = materialize(
        docs.where("doc is not null").mapInArrow(_indexer(width, index), "key bigint, set bigint")
        .repartition("key").withColumn("first", F.min("set").over(by_key)).withColumn("last", F.max("set").over(by_key))
        .where("first != last").select("key", "set").distinct(), "postings")
    # The hub is the member that shares most keys with most sets, which the
    # others are copies of, as a rule.
    company = postings.join(postings.groupBy("key").agg(F.count("*").alias("sharing")), "key").groupBy("set").agg(F.sum("sharing").alias("company"))
    hubs = postings.join(company, "set").groupBy("key").agg(F.max_by("set", F.struct("company", "set")).alias("hub"))

    about = [holders.select(*(F.col(name).alias(f"{name}_{side}") for name in holders.columns)) for side in "ab"]
    near_hub = (postings.join(hubs, "key").where("set != hub").select(F.col("hub").alias("set_a"), F.col("set").alias("set_b")).distinct()
                .join(about[0], "set_a").join(about[1], "set_b").where(_may_be_similar(similarity)))
    links = _similar(near_hub, long_bits, docs, width, similarity)
    found = materialize(connected_components(links), "components")

    placed = materialize(postings.join(found.withColumnRenamed("node", "set"), "set", "left").select(
        "key", "set", F.coalesce("component", "set").alias("component")), "postings")
    mixed = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    placed = placed.join(mixed.select("key"), "key")
    sides = [placed.select("key", F.col("set").alias(f"set_{side}"), F.col("component").alias(f"component_{side}"))
             .join(about["ab".index(side)], f"set_{side}") for side in "ab"]
    apart = sides[0].join(sides[1], (sides[0]["key"] == sides[1]["key"]) & F.expr("set_a < set_b")
                          & F.expr("component_a != component_b") & _may_be_similar(similarity))
    links = materialize(links.union(_similar(apart, long_bits, docs, width, similarity)), "links")

    members = connected_components(links).join(holders.withColumnRenamed("set", "node"), "node")
    smallest = members.groupBy("component").agg(F.min("doc").alias("smallest"))
    named = members.join(smallest, "component").select(F.col("node").alias("set"), "smallest")
    return (sets.join(holders.select("set", F.col("doc").alias("holder")), "set", "left").join(named, "set", "left")
            .select(F.col("doc").alias(key), "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc"))
                    .when(F.col("doc").isNotNull(), F.coalesce("smallest", "holder")).alias("component")))


def _may_be_similar(similarity: tuple[int, int]) -> Column:
    """Whether the sizes and bitmaps of the sets ``a`` and ``b`` allow enough similarity."""
    numerator, denominator = similarity
    differ = sum((F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))) for name in BITMAP), F.lit(0))
    return ((F.least("size_a", "size_b") * denominator >= F.greatest("size_a", "size_b") * numerator)
            & (differ * (denominator + numerator) <= (F.col("size_a") + F.col("size_b")) * (denominator - numerator)))


def _folded(bits: bytes, size: int) -> int:
    """A long bitmap as it would be with ``size`` bytes: halves are laid over each other."""
    value, length = int.from_bytes(bits, "little"), len(bits)
    while length > size:
        length //= 2
        value = (value >> 8 * length) ^ (value & ((1 << 8 * length) - 1))
    return value


def bits_apart(a: bytes, b: bytes) -> int:
    """In how many bits two long bitmaps differ: never more than their sets do in shingles."""
    size = min(len(a), len(b))
    return (_folded(a, size) ^ _folded(b, size)).bit_count()


def _close(similarity: tuple[int, int]) -> Callable:
    """Passes on the pairs whose long bitmaps, in the last two columns, allow enough similarity."""
    numerator, denominator = similarity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits_a, bits_b = (batch.column(name).to_pylist() for name in ("bits_a", "bits_b"))
            sizes = pc.add(batch.column("size_a"), batch.column("size_b")).to_numpy()
            apart = np.array([bits_apart(a, b) for a, b in zip(bits_a, bits_b)], np.int64)
            yield batch.select(PAIR).filter(pa.array(apart * (denominator + numerator) <= sizes * (denominator - numerator)))
    return run


def _similar(pairs: DataFrame, long_bits: DataFrame, docs: DataFrame, width: int,
             similarity: tuple[int, int]) -> DataFrame:
    """Those ``a, b`` among pairs of sets whose texts have similar enough shingles."""
    pairs = pairs.select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), "doc_a", "doc_b", "size_a", "size_b").distinct()
    with_bits = pairs.join(long_bits.toDF("a", "bits_a"), "a").join(long_bits.toDF("b", "bits_b"), "b")
    pairs = materialize(with_bits.mapInArrow(_close(similarity), ", ".join(f"{name} bigint" for name in PAIR)), "pairs")
    wanted = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc")).distinct()
    texts = materialize(docs.join(broadcast_if_small(wanted), "doc").groupBy("doc").agg(F.min("body").alias("body")), "texts")
    with_texts = (pairs.join(texts.selectExpr("doc as doc_a", "body as body_a"), "doc_a")
                  .join(texts.selectExpr("doc as doc_b", "body as body_b"), "doc_b")
                  .select("a", "b", "body_a", "body_b"))
    compared = with_texts.mapInArrow(_comparer(width, similarity), "a bigint, b bigint, similar boolean")
    return materialize(compared.where("similar").select("a", "b"), "links")


def _sets(column: pa.Array, width: int, limit: int = textcode.CHUNK_BYTES) -> Iterator[tuple]:
    for chunk in textcode.chunks(column, limit):
        rows, hashes = textcode.shingles(textcode.words(chunk, fold_case=True), width)
        yield chunk, rows, hashes, np.searchsorted(rows, np.arange(chunk.last - chunk.first + 1))


def long_bitmaps(hashes: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A bitmap of each set with two to four bits for each shingle, which flips one of them."""
    sizes = np.diff(edges)
    bits = 2 << np.ceil(np.log2(np.maximum(sizes, 32))).astype(np.int64)
    starts = np.r_[0, np.cumsum(bits)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = starts[owner] + (hashes & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    flips = np.packbits((np.bincount(at, minlength=starts[-1]) & 1).astype(np.uint8)).tobytes()
    ends = (starts // 8).tolist()
    return pa.array([flips[a:b] for a, b in zip(ends, ends[1:])], pa.binary())


def _summary(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows, hashes, edges in _sets(batch.column(1), width):
                bits = 64 * len(BITMAP)
                flips = np.bincount(rows * bits + (hashes % np.uint64(bits)).astype(np.int64),
                                    minlength=(len(edges) - 1) * bits)
                bitmap = np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(-1, len(BITMAP))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.last - chunk.first), pa.array(np.diff(edges)),
                     pa.array(content_hashes(hashes, edges).view(np.int64)), *(pa.array(one) for one in bitmap.T.copy()),
                     long_bitmaps(hashes, edges)],
                    ["doc", "n_shingles", "set", *BITMAP, "long_bits"])
    return run


def _indexer(width: int, index: Index) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are indexed once
        for batch in batches:
            for _, _, hashes, edges in _sets(batch.column(1), width):
                ids = content_hashes(hashes, edges)
                rows, keys = index(hashes, edges)
                fresh = np.zeros(len(ids), bool)
                for row, value in enumerate(ids.tolist()):
                    if value not in seen:
                        seen.add(value)
                        fresh[row] = True
                kept = fresh[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[kept].view(np.int64)), pa.array(ids[rows[kept]].view(np.int64))], ["key", "set"])
    return run


def _comparer(width: int, similarity: tuple[int, int]) -> Callable:
    numerator, denominator = similarity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows, hashes, edges in _sets(batch.column(2), width):
                size = chunk.last - chunk.first
                others = batch.column(3).slice(chunk.first, size)
                _, other_rows, other_hashes, other_edges = next(_sets(others, width, 1 << 62))
                both = np.concatenate([rows, other_rows])
                marks = textcode.mix(np.concatenate([hashes, other_hashes]) ^ textcode.mix(both.astype(np.uint64) + np.uint64(1)))
                order = np.argsort(marks, kind="stable")
                shared = order[1:][marks[order[1:]] == marks[order[:-1]]]
                common = np.bincount(both[shared], minlength=size)
                union = np.diff(edges) + np.diff(other_edges) - common
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, size), batch.column(1).slice(chunk.first, size),
                     pa.array(common * denominator >= union * numerator)], ["a", "b", "similar"])
    return run
