"""Fingerprints: exact updates, and edited texts against a direct computation."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from skein.llm.fingerprints import compare_with_edits, fingerprints

DRAW = random.Random(6)
LINES = [" ".join(DRAW.choices([f"w{i}" for i in range(500)] + ["É"], k=DRAW.randint(1, 30))) for _ in range(40)]


def test_paragraphs_add_up_in_any_order():
    whole = fingerprints(pa.array(["\n".join(LINES), "\n".join(LINES[::-1]) + "\n", "\n".join(LINES[:-1]), "", None]))
    parts = fingerprints(pa.array([LINES[-1]]))
    assert whole.texts()[0] == whole.texts()[1] != whole.texts()[2]
    assert whole.texts()[3] == whole.texts()[4]
    shorter = type(whole)(whole.exact[2:3], whole.signs[2:3])
    assert shorter.plus(parts).texts() == whole.texts()[:1]
    assert type(whole)(whole.exact[:1], whole.signs[:1]).minus(parts).texts() == shorter.texts()


def test_edits_match_a_direct_computation(spark):
    texts = ["\n".join(DRAW.choices(LINES, k=DRAW.randint(3, 12))) for _ in range(70)] + [None, "", "é", "abcd", "x" * 50000]
    rows = list(zip(DRAW.sample(range(-50, 5000), len(texts)), texts))
    table = spark.createDataFrame([(k, t, 0, "x") for k, t in rows],
                                  "doc_id bigint, text string, part int, body string").repartition(4)
    got = {r.doc_id: r for r in compare_with_edits(table).collect()}
    ordered = sorted(rows)
    assert len(got) == len(rows)
    for (key, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert got[key].n_chars == len(text)
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[key].fingerprint, got[key].edited_fingerprint) == tuple(fingerprints(pa.array([text, edited])).texts())
    long = [r for r in got.values() if 200 < r.n_chars < 50000]
    assert np.mean([r.near_edited > r.near_next + .1 for r in long]) > .95


def test_repeated_keys_one_row_and_none(spark):
    table = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_chars) for r in compare_with_edits(table).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert [r.near_next for r in compare_with_edits(table.limit(1)).collect()] == [1.0]
    assert compare_with_edits(table.limit(0)).collect() == []


def test_likeness_of_long_repetitive_texts():
    line = "one two three four five six seven eight nine ten\n"
    for words in (50_000, 200_000):
        whole = fingerprints(pa.array([line * (words // 10)]))
        edited = fingerprints(pa.array([line * (words * 3 // 40) + "other words stand here now\n" * (words // 20)]))
        short = fingerprints(pa.array([line * 300])), fingerprints(pa.array([line * 225 + "other words stand here now\n" * 150]))
        assert abs(whole.likeness(edited)[0] - short[0].likeness(short[1])[0]) < 0.01


def test_texts_with_a_regular_pattern_differ():
    """Thue-Morse strings, which collide under polynomial hashes modulo powers of two."""
    for size in (1024, 4096):
        one = "".join("ab"[i.bit_count() % 2] for i in range(size))
        two = one.translate(str.maketrans("ab", "ba"))
        both = [fingerprints(pa.array([text])) for text in (one, two)]
        assert both[0].texts() != both[1].texts() and both[0].likeness(both[1])[0] < 1
        assert both[0].likeness(both[0])[0] == 1
