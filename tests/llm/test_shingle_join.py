"""The shingle join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from skein.llm.set_links import bits_apart, long_bitmaps
from skein.llm.shingle_join import similar_document_groups

SCHEMA = "doc_id bigint, text string, component int, n_shingles string"


def shingle_set(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, numerator, denominator):
    sets = {key: shingle_set(text, width) for key, text in rows}
    group = {key: key for key in sets}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and denominator * len(sets[a] & sets[b]) >= numerator * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {key: (len(sets[key]), root(key)) for key in sets}


def made_up_texts(seed):
    """Random texts with chains of edited copies, a shared passage, and odd rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "X"]
    passage = draw.choices(vocabulary, k=50)
    texts = []
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.choice([1, 2, 5, 12, 40, 120, 700]))
        if draw.random() < .4:
            words += passage
        for _ in range(draw.randint(1, 7)):
            texts.append(" ".join(words))
            for _ in range(draw.randint(0, 1 + len(words) // 60)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            if draw.random() < .3:
                words = words[draw.randint(0, len(words) // 25):]
    texts += [None, "", " \n ", "only", "ONLY", "two words", texts[0].upper()]
    draw.shuffle(texts)
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("width, numerator, seed", [(3, 90, 1), (5, 80, 2)])
def test_matches_all_pairs(spark, width, numerator, seed):
    rows = made_up_texts(seed)
    table = spark.createDataFrame([(k, t, 0, "x") for k, t in rows], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component)
           for r in similar_document_groups(table, width, numerator).collect()}
    assert got == expected(rows, width, numerator, 100)


def test_odd_keys_and_no_rows(spark):
    table = spark.createDataFrame([(5, "a b c d", 0, ""), (5, "a b c d", 0, ""), (None, "a b c d", 0, ""),
                                   (9, "a b c d", 0, "")], SCHEMA)
    got = sorted((r.doc_id or 0, r.component or 0) for r in similar_document_groups(table).collect())
    assert got == [(0, 0), (5, 5), (5, 5), (9, 5)]
    assert similar_document_groups(table.limit(0)).collect() == []


def test_long_bitmaps_bound_the_difference():
    draw = np.random.default_rng(3)
    pool = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [np.unique(draw.choice(pool, size)) for size in (0, 1, 40, 700, 1000, 1100, 2900)]
    bitmaps = long_bitmaps(np.concatenate(sets), np.cumsum([0, *map(len, sets)])).to_pylist()
    for one, a in zip(sets, bitmaps):
        for two, b in zip(sets, bitmaps):
            assert bits_apart(a, b) <= len(np.setxor1d(one, two))
    close = np.r_[pool[:1000], pool[1500:1600]]
    a, b = long_bitmaps(np.r_[pool[:1000], close], np.array([0, 1000, 2100])).to_pylist()
    assert 80 <= bits_apart(a, b) <= 100
