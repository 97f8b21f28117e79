"""Vectorised hashing of texts, for use inside Arrow-batched tasks.

Texts arrive as Arrow string columns and are treated as their UTF-8 bytes, so
one pass of numpy operations covers many documents.  A *sequence* below is an
array of 64-bit values (one per byte or per word) with the row each belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skein.operators.set_keys import mix

# Bytes of text that one round of numpy operations covers; a longer document
# is a round of its own.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0x00000000FFFFFFFF)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class PrefixHash:
    """Prefix polynomial hashes of a sequence: any span's hash in constant time."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` values, by their start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n])


class Chunk(NamedTuple):
    """Some consecutive texts of a batch as one run of bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk: byte spans, row within the chunk, and hash."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Whole texts of ``column`` in runs of about ``limit`` bytes; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        last = min(last, n)
        yield Chunk(row, last, raw[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


def byte_values(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The chunk as a sequence of byte values, with the row of each."""
    rows = np.repeat(np.arange(chunk.last - chunk.first, dtype=np.int32), np.diff(chunk.offsets))
    return _BYTE_VALUES[chunk.data], rows


def folded_values(chunk: Chunk) -> np.ndarray:
    """Byte values that are equal for the two cases of A-Z."""
    return _FOLDED_VALUES[chunk.data]


def words(chunk: Chunk, fold_case: bool = False) -> Words:
    """Words as runs of anything but ``[\\x20\\x09-\\x0D]``.

    ``fold_case`` gives words that differ only in ASCII case the same hash.
    """
    data, offsets = chunk.data, chunk.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    solid = ~_SPACE[data]
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = solid[cuts]
    closes[cuts - 1] = solid[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    values = folded_values(chunk) if fold_case else _BYTE_VALUES[data]
    return Words(starts, ends, np.searchsorted(offsets, starts, "right") - 1,
                 mix(PrefixHash(values).spans(starts, ends)))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingle hashes per row, sorted: ``(rows, hashes)``.

    A row with fewer words has its whole word sequence as one shingle.
    """
    rows, total = found.rows, len(found.rows)
    if not total:
        return rows, found.hashes
    prefix = PrefixHash(found.hashes)
    grams = prefix.windows(width)
    inside = rows[:len(grams)] == rows[width - 1:] if len(grams) else np.zeros(0, bool)
    heads = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    tails = np.r_[heads[1:], total]
    short = tails - heads < width
    whole = mix(prefix.spans(heads[short], tails[short]))
    all_rows = np.concatenate([rows[:len(grams)][inside], rows[heads[short]]])
    hashes = np.concatenate([grams[inside], whole])
    order = np.argsort(all_rows, kind="stable")
    all_rows, hashes = all_rows[order], hashes[order]
    # Sorting each row alone is much faster than sorting by row and hash.
    bounds = np.flatnonzero(np.r_[True, all_rows[1:] != all_rows[:-1], True]).tolist()
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    fresh = np.r_[True, (all_rows[1:] != all_rows[:-1]) | (hashes[1:] != hashes[:-1])]
    return all_rows[fresh], hashes[fresh]


class Anchors(NamedTuple):
    """Chosen positions of a sequence.

    ``starts`` are the starts of all windows that lie in one row, and
    ``anchor_of`` the chosen position that represents each.  ``at`` lists the
    chosen positions in order with the hash of the ``gram`` values there and
    the hash of all values within reach of any window around it.
    """

    starts: np.ndarray
    anchor_of: np.ndarray
    at: np.ndarray
    rows: np.ndarray
    grams: np.ndarray
    contexts: np.ndarray


def anchors(values: np.ndarray, rows: np.ndarray, window: int, gram: int) -> Anchors:
    """Represent every window by the leftmost smallest ``gram``-hash inside it.

    The choice depends on the window's content alone, so equal windows have
    equal grams at equal places, wherever they stand.
    """
    n = len(values) - window + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        empty = np.zeros(0, np.uint64)
        return Anchors(none, none, none, none, empty, empty)
    prefix = PrefixHash(values)
    grams = prefix.windows(gram)
    least = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, window - gram + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    starts = np.flatnonzero(rows[:n] == rows[window - 1:])
    anchor_of = (least[starts] & _LOW).astype(np.int64)
    at = anchor_of[np.r_[True, anchor_of[1:] != anchor_of[:-1]]] if len(starts) else anchor_of
    own = rows[at]
    heads = np.searchsorted(rows, own, "left")
    tails = np.searchsorted(rows, own, "right")
    low = np.maximum(at - (window - gram), heads)
    high = np.minimum(at + window, tails)
    reach = mix(prefix.spans(low, high) + (at - low).astype(np.uint64) * np.uint64(_BASE))
    return Anchors(starts, anchor_of, at, own, grams[at], reach)
