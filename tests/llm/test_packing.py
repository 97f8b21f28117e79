"""Packing: exact round trips, and how full the sequences are."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from skein.llm.packing import best_two_fit, pack_documents, packed_sequences

SCHEMA = "doc_id bigint, text string, length string, `group` int"


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["Ünder", "the,", "don't", "<|endoftext|>", "x y", "é", "12%%"], k=k))
             for k in (0, 1, 5, 30, 31, 60, 90, 200, 500)] * 3
    return list(enumerate(texts + [None, "", " \t"]))


def test_round_trip(spark):
    rows, limit = made_up_texts(), 64
    encode = Tokenizer.from_file(tokenizer_path()).encode
    table = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], SCHEMA).repartition(3)
    ids = {k: [*encode(t or "", add_special_tokens=False).ids, 1] for k, t in rows}
    placed = pack_documents(table, tokenizer_path(), limit).collect()
    sequences = {}
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == r.piece * limit and len(part) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in placed) == sum(map(len, ids.values()))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= limit

    whole = packed_sequences(table, tokenizer_path(), limit).collect()
    assert sum(len(r.ids) for r in whole) == sum(map(len, ids.values()))
    assert all(len(r.ids) == r.n_tokens <= limit for r in whole)
    assert sorted(x for r in whole for x in r.ids) == sorted(x for one in ids.values() for x in one)


def test_fills_sequences_tightly():
    draw = np.random.default_rng(1)
    counts = np.bincount(np.minimum(draw.lognormal(5.5, 1, 5000).astype(int) + 1, 4096), minlength=4097)
    bins = best_two_fit(counts, 4096)
    assert (np.bincount([x for one in bins for x in one], minlength=4097) == counts).all()
    assert max(map(sum, bins)) <= 4096
    assert len(bins) <= -(-int((counts * np.arange(4097)).sum()) // 4096) + 1


def test_swaps_the_shortest_for_two():
    counts = np.zeros(11, int)
    counts[[7, 2]] = 1
    counts[1] = 0
    assert best_two_fit(counts, 10) == [[7, 2]]
    counts[[6, 3, 1]] = 1
    assert sum(map(len, best_two_fit(counts, 10))) == 5


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path()).collect() == []
