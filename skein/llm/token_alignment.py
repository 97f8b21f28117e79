"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers split a text's bytes without gaps.  In each batch of documents,
every token's start looks up the other side's token that covers it, and both
directions together give all overlaps.  Overlapping tokens that end together
are links, and their ends cut both token sequences into groups that spell the
same bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skein.session import materialize, read_table

# How the byte-level tokenizer splits a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text that one round of numpy and pandas operations covers; a
# longer document is a round of its own.
ROUND_CHARS = 1 << 18

_sides: dict[tuple, _Side] = {}


class _Side:
    """A tokenizer with the bytes of its tokens, and its ids as decimal text with each separator."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes], separators: list[str]):
        self.encode = encode
        self.tokens = pa.array(tokens, pa.binary())
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.texts = [f"{number}{mark}" for mark in separators for number in range(len(tokens))]


def _byte_side(path: str) -> _Side:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return _Side(lambda text: encoding.encode_ordinary(" " + text), tokens, [",", "|"])


def _piece_side(path: str) -> _Side:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return _Side(lambda text: model.encode(text, num_threads=1), tokens, [",", ";", ""])


def _side(make: Callable[[str], _Side], path: str) -> _Side:
    if (make, path) not in _sides:
        _sides[make, path] = make(path)
    return _sides[make, path]


def align_tokens(documents: DataFrame, byte_ranks: str, piece_model: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Align a byte-level tokenizer's tokens (A) with a piece model's (B), document by document.

    ``byte_ranks`` is a file of base64 tokens with their ranks, ``piece_model`` a
    sentencepiece model that puts a space before each text, so A reads the text
    with a space before it as well.  Special tokens' names are ordinary text.

    Returns ``key, n_a, n_b, n_groups, links, groups``.  ``links`` lists the ids
    ``a, b`` of tokens that end together, and ``groups`` is text such as
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts have no tokens, nor have texts
    that either side doesn't spell out byte for byte.  Rows that share a key
    are separate documents, no rows give none, and other columns are ignored.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("body"))
    schema = (f"doc {docs.schema['doc'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, "
              "links array<struct<a: int, b: int>>, groups string")
    return docs.mapInArrow(_aligner(byte_ranks, piece_model), schema).withColumnRenamed("doc", key)


def _rounds(texts: list[str]) -> Iterator[tuple[int, int]]:
    first, chars = 0, 0
    for at, text in enumerate(texts):
        if chars and chars + len(text) > ROUND_CHARS:
            yield first, at
            first, chars = at, 0
        chars += len(text)
    if first < len(texts):
        yield first, len(texts)


def _aligner(byte_ranks: str, piece_model: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _side(_byte_side, byte_ranks), _side(_piece_side, piece_model)
        marks = pa.array(a.texts + b.texts)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for first, last in _rounds(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *_align(texts[first:last], a, b, marks)],
                    ["doc", "n_a", "n_b", "n_groups", "links", "groups"])
    return run


def _spelled(texts: list[str], side: _Side) -> tuple[list[np.ndarray], list[bool]]:
    """Token ids of each text, and whether their bytes are a space and the text."""
    ids = [np.array(side.encode(text) if text else [], np.int64) for text in texts]
    _, _, data = side.tokens.take(pa.array(np.concatenate(ids))).buffers()
    data, at, same = memoryview(data or b"").cast("B"), 0, []
    for text, own in zip(texts, ids):
        end = at + int(side.sizes[own].sum())
        same.append(data[at:end] == b" " + text.encode())
        at = end
    return ids, same


def _align(texts: list[str], a: _Side, b: _Side, marks: pa.Array) -> list[pa.Array]:
    (ids_a, right_a), (ids_b, right_b) = _spelled(texts, a), _spelled(texts, b)
    none = np.zeros(0, np.int64)
    right = [one and two for one, two in zip(right_a, right_b)]
    ids_a, ids_b = ([ids if ok else none for ids, ok in zip(side, right)] for side in (ids_a, ids_b))
    stops_a, stops_b = (np.cumsum([0, *map(len, side)]) for side in (ids_a, ids_b))
    ids_a, ids_b = np.concatenate(ids_a), np.concatenate(ids_b)

    # Both sides spell the same bytes, so places in the round's joined texts
    # tell documents apart as well.
    end_a, end_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    token_a = pd.DataFrame({"start": end_a - a.sizes[ids_a], "a": np.arange(len(ids_a))})
    token_b = pd.DataFrame({"start": end_b - b.sizes[ids_b], "b": np.arange(len(ids_b))})
    overlaps = pd.concat([pd.merge_asof(token_a, token_b, on="start"), pd.merge_asof(token_b, token_a, on="start")])
    at_a, at_b = overlaps["a"].to_numpy(np.int64), overlaps["b"].to_numpy(np.int64)
    together = end_a[at_a] == end_b[at_b]
    # Tokens that also start together are found from both directions.
    at_a, first_seen = np.unique(at_a[together], return_index=True)
    at_b = at_b[together][first_seen]
    ends = end_a[at_a]

    group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
    last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), np.int64)
    last_a[at_a], last_b[at_b] = True, 1
    last_b[stops_b[1:][np.diff(stops_b) > 0] - 1] = 2
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[np.arange(len(ids_a)) + np.r_[0, at_b + 1][group_a]] = ids_a + last_a * len(a.tokens)
    order[np.arange(len(ids_b)) + (at_a + 1)[group_b]] = len(a.texts) + ids_b + last_b * len(b.tokens)
    written = marks.take(pa.array(order))
    _, places, data = written.buffers()
    places = np.frombuffer(places, np.int32)[:len(order) + 1] if len(order) else np.zeros(1, np.int32)
    groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(places[stops_a + stops_b].copy()), data or pa.py_buffer(b""))

    stops = np.searchsorted(at_a, stops_a).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(ids[at].astype(np.int32)) for ids, at in ((ids_a, at_a), (ids_b, at_b))], ["a", "b"])
    return [pa.array(np.diff(stops_a)), pa.array(np.diff(stops_b)), pa.array(np.diff(stops).astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(stops), pairs), groups]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``a, b, count, highest``, the latter for any pair with the same ``b``.

    The shorter of two linked tokens is the end of the longer one, so there are
    at most as many pairs as the two vocabularies' tokens have characters.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", "highest")


def link_usage(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to rows with ``links``, which are left out.

    ``n_best`` is how many links no other link with the same ``b`` outnumbers,
    ``count_sum`` adds up how often each link occurs.  ``counts`` comes from
    :func:`link_counts`, whose bound on its size allows to send it to all tasks.
    """
    table = counts.orderBy("a", "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")).toArrow()
    a, b, count, best = (column.to_numpy() for column in table.columns)
    shared = aligned.sparkSession.sparkContext.broadcast((_pairs(a, b), count, best))
    kept = aligned.drop("links", "n_best", "count_sum")
    schema = StructType([*kept.schema.fields, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return aligned.select(*kept.columns, "links").mapInArrow(_looker(shared), schema)


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


def _looker(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                links = batch.column("links")
                at = np.searchsorted(pairs, _pairs(*(one.to_numpy() for one in links.flatten().flatten())))
                stops = np.r_[0, np.cumsum(pc.list_value_length(links).to_numpy())]
                sums = [np.r_[0, np.cumsum(values[at], dtype=np.int64)][stops] for values in (best, counts)]
                rest = batch.drop_columns("links")
                yield pa.RecordBatch.from_arrays([*rest.columns, *(pa.array(np.diff(one)) for one in sums)],
                                                 [*rest.schema.names, "n_best", "count_sum"])
    return run


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of each document agree between two public tokenizers, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("bigint").alias("n_links"),
                                         "links", digest.alias("groups_sha256")), "aligned")
    return link_usage(aligned, link_counts(aligned))
