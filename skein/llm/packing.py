"""Packing of tokenised documents into training sequences of bounded length.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit.
If room is left, its shortest piece is taken out again when two other pieces
fill the wider gap more tightly.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skein.session import materialize, read_table

# Pieces that one task packs together: each such group leaves at most one
# sequence badly filled.
GROUP_PIECES = 20_000
# Distinct words whose ids a worker keeps; beyond that it starts afresh.
CACHED_WORDS = 400_000
# Signs that may follow a plain word, as one run.
SIGNS = ".,:;!?%$#&*|"
# Closes every document.
END_ID = 1

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, encoding each distinct word once.

    Right for tokenizers that drop white space, whose tokens never span it.
    Most of the tokenizer's time goes into normalising and splitting.  Plain
    words need neither, so they go to its model directly, if a set of probes
    shows that this gives the same ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        split = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: split.pre_tokenize_str(chr(i))[0][0] for i in range(33, 256) if chr(i).isalpha()}
        self.known: dict[bytes, bytes] = {}
        probes = ["a", "The", "WORD", "straße", "Élève", "niño", "don", "internationalisation", "word.", "Été,", "end!!", "a|", "x###"]
        whole = [self._ids(one.ids) for one in self._encoded(probes)]
        self.direct = all(ids == self._plain(word) for word, ids in zip(probes, whole))

    def _encoded(self, words: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(words, add_special_tokens=False)

    @staticmethod
    def _ids(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _plain(self, word: str) -> bytes | None:
        """Ids of a word of Latin letters with signs after it at most; None for any other."""
        core = word.rstrip(SIGNS)
        if not core.isalpha() or max(core) > "\xff":
            return None
        ids = self._ids([token.id for token in self.model.tokenize(core.lower().translate(self.letters))])
        if len(core) == len(word):
            return ids
        signs = word[len(core):].encode()
        if signs not in self.known:
            self.known[signs] = self._ids(self._encoded([signs.decode()])[0].ids)
        return ids + self.known[signs]

    def encode(self, text: str | None) -> bytes:
        words = (text or "").encode().split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = {word: None for word in words if word not in self.known}
        if self.direct:
            for word in new:
                new[word] = self._plain(word.decode())
        rest = [word for word, ids in new.items() if ids is None]
        if rest:
            new.update((word, self._ids(one.ids)) for word, one in zip(rest, self._encoded([w.decode() for w in rest])))
        self.known.update(new)
        return b"".join([self.known[word] for word in words])


def encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def document_pieces(documents: DataFrame, tokenizer: str, limit: int = 4096, key: str = "doc_id",
                    text: str = "text", with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``limit`` ids; only longer documents are cut.

    A document is its text's ids and one closing id, so null and empty texts
    are one piece of one id.  Returns ``key, piece, start, length, ids_crc32``
    and, ``with_ids``, the ids themselves.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("body"))
    schema = f"doc {docs.schema['doc'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    cut = docs.mapInArrow(_cutter(tokenizer, limit, with_ids), schema + (", ids array<int>" if with_ids else ""))
    return cut.withColumnRenamed("doc", key)


def _cutter(path: str, limit: int, with_ids: bool) -> Callable:
    end = array("I", [END_ID]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        encode = words.encode
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
                for row, body in enumerate(batch.column(1)):
                    data = encode(body.as_py()) + end
                    for piece, at in enumerate(range(0, len(data), 4 * limit)):
                        part = data[at:at + 4 * limit]
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(at // 4)
                        lengths.append(len(part) // 4)
                        sums.append(zlib.crc32(part))
                        if with_ids:
                            ids.append(np.frombuffer(part, "<i4"))
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                           pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
                names = ["doc", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
        words.known.clear()  # the worker may go on to other work
    return run


def pack_documents(documents: DataFrame, tokenizer: str, limit: int = 4096, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Place every document's pieces in sequences of at most ``limit`` tokens.

    Returns the pieces of :func:`document_pieces` with ``sequence_id`` and
    ``offset``, the place in that sequence; a sequence has no gaps.  Sequence
    numbers are unique but not consecutive.  Rows that share a key are packed
    as separate documents, and no input gives no sequences.  Other columns are
    ignored.  Use :func:`packed_sequences` for the sequences' ids.
    """
    return _placed(materialize(document_pieces(documents, tokenizer, limit, key, text), "pieces"), limit)


def packed_sequences(documents: DataFrame, tokenizer: str, limit: int = 4096, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The packed sequences: ``sequence_id, n_tokens, ids``, and the documents' keys in order."""
    pieces = materialize(document_pieces(documents, tokenizer, limit, key, text, with_ids=True), "pieces")
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(key).alias("key"), "ids")))
    return (_placed(pieces, limit).groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .select("sequence_id", "n_tokens", F.flatten("parts.ids").alias("ids"), F.col("parts.key").alias(f"{key}s")))


def _placed(pieces: DataFrame, limit: int) -> DataFrame:
    groups = pieces.count() // GROUP_PIECES + 1
    numbered = pieces.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        bins = best_two_fit(np.bincount(lengths, minlength=limit + 1), limit)
        order = np.array([length for one in bins for length in one], np.int64)
        place = np.empty(len(order), np.int64)
        place[np.argsort(-order, kind="stable")] = np.argsort(-lengths, kind="stable")
        sizes = np.array([len(one) for one in bins], np.int64)
        ends = np.cumsum(order)
        heads = np.r_[0, np.cumsum(sizes)[:-1]]
        sequence = group["group"][0].as_py() * (1 << 32) + np.repeat(np.arange(len(bins)), sizes)
        offset = ends - order - np.repeat(ends[heads] - order[heads], sizes)
        return (group.drop_columns("group").take(pa.array(place))
                .append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)))

    return numbered.groupBy("group").applyInArrow(pack, schema + ", sequence_id bigint, offset bigint")


def best_two_fit(counts: np.ndarray, limit: int) -> list[list[int]]:
    """Lengths of the pieces in each sequence; ``counts[n]`` pieces have length ``n``."""
    left = counts.astype(np.int64)
    lengths = np.arange(limit + 1)
    # The longest length up to each one that still has pieces.
    longest = np.maximum.accumulate(np.where(left > 0, lengths, 0))

    def take(length: int, by: int = 1) -> None:
        left[length] -= by
        if left[length] == 0 or (by < 0 and left[length] == -by):
            after = longest[length - 1] if left[length] == 0 else length
            stop = length + 1 + int(np.argmax(left[length + 1:] > 0)) if (left[length + 1:] > 0).any() else limit + 1
            longest[length:stop] = after

    out = []
    while longest[limit]:
        filled, gap = [], limit
        while longest[gap]:
            length = int(longest[gap])
            take(length)
            filled.append(length)
            gap -= length
        while gap:
            shortest = filled[-1]
            room = gap + shortest
            one = lengths[1:room]
            two = longest[room - one]
            fits = (left[one] > 0) & (two > 0) & ((two != one) | (left[one] > 1))
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, one + two, 0)))
            pair = sorted((int(one[best]), int(two[best])), reverse=True)
            if sum(pair) <= shortest:
                break
            take(shortest, -1)
            for length in pair:
                take(length)
            filled = sorted(filled[:-1] + pair, reverse=True)
            gap = room - sum(pair)
        out.append(filled)
    return out


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies among sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
