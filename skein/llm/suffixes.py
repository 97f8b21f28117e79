"""Removal of byte strings that occur more than once in a corpus.

Sorting every suffix of a corpus is out of reach, so every window of bytes is
represented by its smallest k-gram, and only suffixes that start at a k-gram
that occurs twice are sorted.  Where the whole surroundings of such a place
occur twice, nothing is left to decide.  For the others, tasks sort the
suffixes that start at one k-gram, and the reversed texts before it.  A k-gram
at the edge of a passage that very many documents share has too many different
surroundings for one task; there, the hashes of all windows around the k-gram
are counted instead, wherever they are.

Prefix polynomial hashes compare two suffixes in logarithmic time: a binary
search finds how far they agree, and the next byte decides.  Neighbours in
sorted order agree furthest, which gives the longest repeated string around
each place; its bytes are compared at the end, in case two hashes collided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm import textcode
from skein.llm.passages import among, members, packed, signed
from skein.session import read_table

# Places that a task sorts in one round, or more if they share one k-gram.
ROUND_PLACES = 4096
# Different surroundings of one k-gram that a task sorts at most.
MOST_SORTED = 50_000


def gram_bytes(window: int) -> int:
    return max(4, window // 6)


def remove_repeated_strings(documents: DataFrame, window: int = 200, key: str = "doc_id",
                            text: str = "text", most_sorted: int = MOST_SORTED) -> DataFrame:
    """Drop every byte covered by a ``window``-byte string that also starts elsewhere.

    Elsewhere may be in the same document, overlapping the string.  Texts are
    their UTF-8 bytes, strings never cross documents, and they are judged on
    the input, not on what is left of it.  Returns ``key, n_bytes, n_removed,
    n_spans, kept``: ``n_spans`` counts runs of removed bytes, and ``kept`` is
    binary, as a string may start or end inside a character.

    Null texts count as empty.  Rows with a null key are kept whole and remove
    nothing.  Rows that share a key are separate texts.  Other columns are
    ignored.  K-grams with more than ``most_sorted`` different surroundings are
    solved by counting windows, which gives the same result.
    """
    docs = documents.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("body"))
    by_gram, by_reach = Window.partitionBy("gram"), Window.partitionBy("gram", "reach")
    places = (docs.where("doc is not null").mapInArrow(_place_lister(window), "doc bigint, gram bigint, reach bigint, here int")
              .repartition("gram").sortWithinPartitions("gram", "reach")
              .withColumn("branches", F.min("reach").over(by_gram) != F.max("reach").over(by_gram))
              .withColumn("times", F.sum("here").over(by_reach)).withColumn("source", F.min("doc").over(by_reach))
              .withColumn("kinds", F.sum((F.col("doc") == F.col("source")).cast("int")).over(by_gram)))
    repeated, shown = F.col("times") > 1, F.col("branches") & (F.col("doc") == F.col("source"))
    marks = places.where(repeated | shown).groupBy("doc").agg(
        F.collect_set(F.when(repeated, F.col("reach"))).alias("repeated"),
        F.collect_set(F.when(shown & (F.col("kinds") <= most_sorted), F.col("reach"))).alias("shown"),
        F.collect_set(F.when(shown & (F.col("kinds") > most_sorted), F.col("reach"))).alias("counted"))
    marked = docs.join(marks, "doc", "left")
    windows = marked.mapInArrow(_window_lister(window), "doc bigint, reach bigint, open boolean, back int, mark bigint")
    twice = windows.groupBy("mark").agg(F.count("*").alias("times")).where("times > 1").select("mark")
    counted = (windows.where("open").join(twice, "mark", "left_semi").groupBy("doc", "reach")
               .agg(F.max("back").alias("left"), (window - F.min("back")).alias("right")))
    found = (marked.mapInArrow(_context_lister(window),
                               "gram bigint, doc bigint, reach bigint, open boolean, before int, context binary")
             .repartition("gram").sortWithinPartitions("gram", "reach")
             .mapInArrow(_sorter(window), "doc bigint, reach bigint, left int, right int")
             .unionByName(counted).groupBy("doc").agg(F.collect_list("reach").alias("partly"),
                                 F.collect_list(F.col("left") * 65536 + F.col("right")).alias("extents")))
    kept = marked.join(found, "doc", "left").mapInArrow(
        _remover(window), "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return kept.withColumnRenamed("doc", key)


def _places(chunk: textcode.Chunk, window: int) -> textcode.Anchors:
    return textcode.anchors(*textcode.byte_values(chunk), window, gram_bytes(window))


def _reach(chunk: textcode.Chunk, at: textcode.Anchors, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of what the windows around each place cover."""
    return (np.maximum(at.at - (window - gram_bytes(window)), chunk.offsets[at.rows]),
            np.minimum(at.at + window, chunk.offsets[at.rows + 1]))


def _place_lister(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in textcode.chunks(batch.column(1)):
                at = _places(chunk, window)
                _, once, here = np.unique(packed(at.rows, at.contexts), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[chunk.first + at.rows[once]]), signed(at.grams[once]), signed(at.contexts[once]),
                     pa.array(here.astype(np.int32))], ["doc", "gram", "reach", "here"])
    return run


def _context_lister(window: int) -> Callable:
    names = ["gram", "doc", "reach", "open", "before", "context"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in textcode.chunks(batch.column(1)):
                shown = members(batch, "shown", chunk.first, chunk.last)
                if not len(shown):
                    continue
                at = _places(chunk, window)
                marks = packed(at.rows, at.contexts)
                used = np.flatnonzero(among(marks, shown))
                used = used[np.unique(marks[used], return_index=True)[1]]
                low, high = (bound[used] for bound in _reach(chunk, at, window))
                raw = chunk.data.tobytes()
                sure = among(marks[used], members(batch, "repeated", chunk.first, chunk.last))
                yield pa.RecordBatch.from_arrays(
                    [signed(at.grams[used]), pa.array(ids[chunk.first + at.rows[used]].astype(np.int64)),
                     signed(at.contexts[used]), pa.array(~sure), pa.array((at.at[used] - low).astype(np.int32)),
                     pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())], names)
    return run


def _window_lister(window: int) -> Callable:
    """Every window around the places whose k-grams have too many surroundings to sort."""
    names = ["doc", "reach", "open", "back", "mark"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch.column(batch.schema.get_field_index("counted")).flatten()):
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in textcode.chunks(batch.column(1)):
                wanted = members(batch, "counted", chunk.first, chunk.last)
                if not len(wanted):
                    continue
                at = _places(chunk, window)
                marks = packed(at.rows, at.contexts)
                used = np.flatnonzero(among(marks, wanted))
                used = used[np.unique(marks[used], return_index=True)[1]]
                low, high = (bound[used] for bound in _reach(chunk, at, window))
                sure = among(marks[used], members(batch, "repeated", chunk.first, chunk.last))
                hashes = textcode.PrefixHash(textcode.byte_values(chunk)[0]).windows(window)
                for back in range(window - gram_bytes(window) + 1):
                    starts = at.at[used] - back
                    fits = np.flatnonzero((starts >= low) & (starts + window <= high))
                    one = used[fits]
                    # The k-gram and its place keep apart what two k-grams say of one window.
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[chunk.first + at.rows[one]].astype(np.int64)), signed(at.contexts[one]),
                         pa.array(~sure[fits]), pa.array(np.full(len(one), back, np.int32)),
                         signed(packed(at.grams[one] + np.uint64(back), hashes[starts[fits]]))], names)
    return run


class _Suffixes:
    """Places in texts that share a k-gram, compared to both sides by prefix hashes."""

    def __init__(self, groups: np.ndarray, before: np.ndarray, contexts: pa.Array):
        joined = next(textcode.chunks(contexts, 1 << 62))
        self.data, self.groups, self.before = joined.data, groups, before.astype(np.int64)
        self.at = joined.offsets[:-1] + self.before
        self.after = joined.offsets[1:] - self.at
        self.hashes = textcode.PrefixHash(textcode.byte_values(joined)[0])

    def agree(self, a: np.ndarray, b: np.ndarray, right: bool) -> np.ndarray:
        """How many bytes the texts at ``a`` and ``b`` have in common to one side."""
        room = np.minimum(self.after[a], self.after[b]) if right else np.minimum(self.before[a], self.before[b])
        low, high = np.zeros(len(a), np.int64), room.copy()
        at_a, at_b = self.at[a], self.at[b]
        while (low < high).any():
            middle = (low + high + 1) // 2
            back, ahead = (0, middle) if right else (middle, 0)
            same = (self.hashes.spans(at_a - back, at_a + ahead) == self.hashes.spans(at_b - back, at_b + ahead))
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _side(self, a: np.ndarray, b: np.ndarray, right: bool) -> np.ndarray:
        """-1, 0 or 1 as the text to one side of ``a`` sorts before, with or after that of ``b``."""
        same = self.agree(a, b, right)
        size = self.after if right else self.before
        ended_a, ended_b = same == size[a], same == size[b]
        step = same if right else -same - 1
        top = len(self.data) - 1
        byte_a = np.where(ended_a, -1, self.data[np.clip(self.at[a] + step, 0, top)].astype(np.int64))
        byte_b = np.where(ended_b, -1, self.data[np.clip(self.at[b] + step, 0, top)].astype(np.int64))
        return np.sign(byte_a - byte_b)

    def before_in_order(self, a: np.ndarray, b: np.ndarray, right: bool, ties: bool) -> np.ndarray:
        order = np.sign(self.groups[a] - self.groups[b])
        for side in (right, not right):
            level = np.flatnonzero(order == 0)
            if len(level):
                order[level] = self._side(a[level], b[level], side)
        return (order < 0) | ((order == 0) & ties)

    def sort(self, right: bool) -> np.ndarray:
        """Merge sort by group, then by the text to one side, then by the other side."""
        order, total, width = np.arange(len(self.at)), len(self.at), 1
        while width < total:
            index = np.arange(total)
            pair = index // (2 * width) * (2 * width)
            first = index < pair + width
            # Each element moves past those of the other run that sort before it.
            start = np.where(first, np.minimum(pair + width, total), pair)
            low, high = start.copy(), np.where(first, np.minimum(pair + 2 * width, total), np.minimum(pair + width, total))
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                passed = np.where(first[open_],
                                  self.before_in_order(order[middle], order[open_], right, False),
                                  self.before_in_order(order[middle], order[open_], right, True))
                low[open_] = np.where(passed, middle + 1, low[open_])
                high[open_] = np.where(passed, high[open_], middle)
            place = np.where(first, index, index - width) + low - start
            merged = np.empty_like(order)
            merged[place] = order
            order, width = merged, 2 * width
        return order

    def equal_bytes(self, a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the bytes that hashes found equal really are."""
        if not len(a):
            return np.zeros(0, bool)
        steps = np.arange(int((left + right).max()))[None, :]
        inside = steps < (left + right)[:, None]
        top = len(self.data) - 1
        one = self.data[np.minimum((self.at[a] - left)[:, None] + steps, top)]
        two = self.data[np.minimum((self.at[b] - left)[:, None] + steps, top)]
        return ((one == two) | ~inside).all(axis=1)


def repeated_extents(groups: np.ndarray, before: np.ndarray, contexts: pa.Array,
                     window: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings of at least ``window`` bytes reach to both sides of each place.

    Both are 0 where no such string covers the place.
    """
    texts = _Suffixes(groups, before, contexts)
    size = len(groups)
    left, right, furthest = np.zeros(size, np.int64), np.zeros(size, np.int64), {}
    for side in (True, False):
        order = texts.sort(side)
        best = np.zeros(size, np.int64)
        for a, b in ((order[:-1], order[1:]), (order[1:], order[:-1])):
            together = groups[a] == groups[b]
            a, b = a[together], b[together]
            l, r = texts.agree(a, b, False), texts.agree(a, b, True)
            np.maximum.at(best, a, r if side else l)
            long = np.flatnonzero(l + r >= window)
            long = long[texts.equal_bytes(a[long], b[long], l[long], r[long])]
            np.maximum.at(left, a[long], l[long])
            np.maximum.at(right, a[long], r[long])
        furthest[side] = best
    # A string can reach further one way with a partner that is no neighbour.
    unsure = (furthest[True] + furthest[False] >= window) & ((left < furthest[False]) | (right < furthest[True]))
    if unsure.any():
        mates = np.flatnonzero(np.isin(groups, groups[unsure]))
        for back in range(int(texts.before[mates].max()) + 1):
            fits = mates[(texts.before[mates] >= back) & (texts.after[mates] >= window - back)]
            starts = texts.at[fits] - back
            marks = packed(groups[fits], texts.hashes.spans(starts, starts + window))
            order = np.argsort(marks, kind="stable")
            same = np.r_[False, marks[order[1:]] == marks[order[:-1]]]
            twice = fits[order[same | np.r_[same[1:], False]]] if len(fits) else fits
            left[twice] = np.maximum(left[twice], back)
            right[twice] = np.maximum(right[twice], window - back)
    return left, right


def _sorter(window: int) -> Callable:
    def solve(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        column = {name: table[name].chunk(0) for name in table.column_names}
        groups = np.unique(column["gram"].to_numpy(), return_inverse=True)[1]
        left, right = repeated_extents(groups, column["before"].to_numpy(), column["context"], window)
        told = pa.array((left + right > 0) & column["open"].to_numpy(zero_copy_only=False))
        return pa.RecordBatch.from_arrays(
            [column["doc"], column["reach"], pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32))],
            ["doc", "reach", "left", "right"]).filter(told)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for whole in batches:
            for first in range(0, whole.num_rows, ROUND_PLACES):
                held.append(whole.slice(first, ROUND_PLACES))
                rows = pa.Table.from_batches(held)
                grams = rows["gram"].to_numpy()
                last = int(np.searchsorted(grams, grams[-1]))  # the last k-gram may go on
                if last:
                    yield solve(rows.slice(0, last))
                    held = rows.slice(last).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))
    return run


def _remover(window: int) -> Callable:
    names = ["doc", "n_bytes", "n_removed", "n_spans", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in textcode.chunks(batch.column(1)):
                size = chunk.last - chunk.first
                gone = np.zeros(len(chunk.data) + 1, np.int64)
                repeated = members(batch, "repeated", chunk.first, chunk.last)
                partly, extents = members(batch, "partly", chunk.first, chunk.last, "extents")
                if len(repeated) or len(partly):
                    at = _places(chunk, window)
                    marks = packed(at.rows, at.contexts)
                    low, high = _reach(chunk, at, window)
                    whole = among(marks, repeated)
                    some = np.flatnonzero(among(marks, partly) & ~whole)
                    extent = extents[np.searchsorted(partly, marks[some])] if len(some) else some
                    starts = np.concatenate([low[whole], at.at[some] - extent // 65536])
                    ends = np.concatenate([high[whole], at.at[some] + extent % 65536])
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, ends, -1)
                gone = np.cumsum(gone)[:-1] > 0
                heads = gone.copy()
                heads[1:] &= ~gone[:-1]
                inner = chunk.offsets[:-1][chunk.offsets[:-1] < len(gone)]
                heads[inner] = gone[inner]
                removed, spans = (np.diff(np.r_[0, np.cumsum(one)][chunk.offsets]) for one in (gone, heads))
                left = chunk.data[~gone].tobytes()
                ends = np.r_[0, np.cumsum(np.diff(chunk.offsets) - removed)].tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, size), pa.array(np.diff(chunk.offsets)),
                     pa.array(removed.astype(np.int64)), pa.array(spans.astype(np.int64)),
                     pa.array([left[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], names)
    return run


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur twice."""
    kept = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
