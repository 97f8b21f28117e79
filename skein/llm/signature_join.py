"""Near duplicates by MinHash signatures, joined on their Hamming distance.

A signature has a few bits of one minimum for each of ``CHUNKS * VALUES`` hash
functions.  Two sets of similarity ``s`` agree on each value with a chance of
about ``s``.  Signatures are split into chunks: if two of them differ in fewer
than ``2 * CHUNKS`` values, then some chunk differs in one value at most.  All
places for that one error are enumerated: each chunk is indexed once without
each of its values, so such a pair always meets.

A chunk of five values has at most one error with a chance of 0.835 at a
similarity of 0.85, so that pairs right at this bound are missed by all eight
chunks less often than once in a million.  More similar pairs are safer still.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import textcode
from skein.llm.set_links import linked_groups
from skein.session import read_table

CHUNKS = 8
VALUES = 5
# Bits kept of each minimum.
BITS = 16
_SEEDS = textcode.mix(np.arange(1, CHUNKS * VALUES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def signatures(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """``BITS`` bits of each hash function's minimum, for every set; sets must not be empty."""
    out = np.empty((len(edges) - 1, len(_SEEDS)), np.uint64)
    for number, seed in enumerate(_SEEDS):
        spread = hashes * seed
        spread ^= spread >> np.uint64(32)
        spread *= seed
        out[:, number] = np.minimum.reduceat(spread, edges[:-1])
    return textcode.mix(out) >> np.uint64(64 - BITS)


def signature_keys(hashes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` of each chunk of each set's signature without each of its values."""
    filled = np.flatnonzero(np.diff(edges))
    if not len(filled):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found = signatures(hashes, np.r_[edges[filled], edges[-1]]).reshape(-1, CHUNKS, VALUES)
    placed = textcode.mix(found + (np.arange(CHUNKS * VALUES, dtype=np.uint64) << np.uint64(BITS)).reshape(CHUNKS, VALUES))
    whole = placed.sum(axis=2, dtype=np.uint64)
    keys = textcode.mix(whole[:, :, None] - placed + np.arange(VALUES, dtype=np.uint64))
    return np.repeat(filled, CHUNKS * VALUES), keys.ravel()


def near_duplicate_groups(documents: DataFrame, width: int = 5, key: str = "doc_id", text: str = "text",
                          numerator: int = 85, denominator: int = 100) -> DataFrame:
    """Group near copies, and choose the document to keep of each group.

    Documents link when their sets of ``width``-word shingles agree to
    ``numerator / denominator``, which is confirmed on the full sets.
    Signatures are made for a similarity of 0.85 or more; at 0.8, some 23
    pairs in a million are missed.

    Returns ``key, n_shingles, component, kept``; ``kept`` is true for the
    smallest key of each group, on every row that has it, and null without a
    key.  :func:`skein.llm.set_links.linked_groups` describes the sets, the
    other columns and odd rows.
    """
    groups = linked_groups(documents, signature_keys, width, (numerator, denominator), key, text)
    return groups.withColumn("kept", F.col(key) == F.col("component"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumnRenamed("component", "component_id")
