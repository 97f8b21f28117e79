"""Repeated byte strings against a direct count of all windows."""

import random
from collections import Counter

from skein.llm.suffixes import remove_repeated_strings


def expected(rows, window):
    texts = {key: (text or "").encode() for key, text in rows}
    counts = Counter(t[i:i + window] for t in texts.values() for i in range(len(t) - window + 1))
    out = {}
    for key, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if counts[t[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[key] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


def made_up_texts(seed, letters):
    """Random strings that share passages in several ways, and odd rows."""
    draw = random.Random(seed)
    passages = ["".join(draw.choices(letters, k=draw.randint(20, 400))) for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(draw.randint(0, 4)):
            one = draw.choice(passages)
            cut = draw.randint(0, len(one) // 2)
            parts.append(one[cut:] if draw.random() < .5 else "".join(draw.choices(letters, k=draw.randint(1, 90))))
        text = "".join(parts)
        if text and draw.random() < .4:
            at = draw.randrange(len(text))
            text = text[:at] + "#" + text[at + draw.randint(0, 2):]
        texts.append(text)
    texts += [None, "", "a" * 700, "ab" * 300, texts[3], texts[4]]
    draw.shuffle(texts)
    return [(i * 5, text) for i, text in enumerate(texts)]


def test_matches_a_direct_count(spark):
    for seed, window, letters in ((1, 200, "abcdefghé ü"), (2, 40, "ab"), (3, 24, "abcé")):
        rows = made_up_texts(seed, letters)
        table = spark.createDataFrame([(k, t, 1, "x") for k, t in rows],
                                      "doc_id bigint, text string, doc int, reach string").repartition(4)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
               for r in remove_repeated_strings(table, window).collect()}
        want = expected(rows, window)
        assert {k: (got[k][:3], want[k][:3]) for k in want if got[k] != want[k]} == {}


def test_many_surroundings_of_one_passage_are_counted_without_sorting(spark):
    rows = made_up_texts(4, "abcé")
    passage = "".join(random.Random(5).choices("abcdefgh", k=60))
    rows += [(1000 + i, "".join(random.Random(i).choices("abcd", k=50)) + passage + str(i) * 30) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    want = expected(rows, 40)
    for most in (0, 20):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
               for r in remove_repeated_strings(table, 40, most_sorted=most).collect()}
        assert {k: (got[k][:3], want[k][:3]) for k in want if got[k] != want[k]} == {}


def test_odd_keys_and_no_rows(spark):
    text = "".join(random.Random(1).choices("abcdef", k=300))
    table = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_strings(table).collect()) == [(0, 0), (1, 300), (1, 300)]
    assert remove_repeated_strings(table.limit(0)).collect() == []
