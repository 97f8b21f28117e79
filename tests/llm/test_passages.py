"""Repeated word passages against a direct scan of all windows."""

import random

from skein.llm.passages import remove_repeated_passages

SCHEMA = "doc_id bigint, text string, doc string, body int"


def expected(rows, window):
    seen, out = set(), {}
    for key, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        out[key] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def made_up_texts(seed):
    """Random words with shared passages, edited copies, and odd rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", " x", "Ünder"]
    passages = [[draw.choice(vocabulary) for _ in range(draw.randint(15, 60))] for _ in range(6)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(draw.randint(0, 4)):
            words += draw.choice(passages) if draw.random() < .5 else draw.choices(vocabulary, k=draw.randint(1, 40))
        if words and draw.random() < .4:
            words[draw.randrange(len(words))] = "edited"
        texts.append(draw.choice([" ", "\n", "  \t"]).join(words))
    texts += [None, "", " \n", "a " * 300, "a b " * 50, texts[3], texts[3]]
    draw.shuffle(texts)
    return [(i * 7, text) for i, text in enumerate(texts)]


def test_matches_a_direct_scan(spark):
    for seed, window in ((1, 20), (2, 20), (3, 6)):
        rows = made_up_texts(seed)
        table = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], SCHEMA).repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
               for r in remove_repeated_passages(table, window).collect()}
        assert got == expected(rows, window)


def test_shared_and_missing_keys_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    table = spark.createDataFrame([(1, text, None, None), (1, text, None, None), (None, text, None, None),
                                   (2, text, None, None)], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(table).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert remove_repeated_passages(table.limit(0)).collect() == []
