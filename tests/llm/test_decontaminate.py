"""Benchmark items in documents against a direct comparison."""

import random

from skein.llm.decontaminate import find_benchmark_items


def grams(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def test_matches_a_direct_comparison(spark):
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(80)]
    items = [(i, " ".join(draw.choices(vocabulary, k=k))) for i, k in enumerate((1, 3, 5, 6, 12, 30, 60, 60))]
    items += [(90, None), (91, " "), (None, "w1 w2"), (5, items[5][1])]
    docs = [(100, None), (101, ""), (None, items[6][1])]
    for key in range(60):
        words = draw.choices(vocabulary, k=draw.choice([0, 8, 300]))
        held = (draw.choice(items[:8])[1]).upper().split()
        for _ in range(draw.randint(0, 2)):
            held[draw.randrange(len(held))] = "changed"
        docs.append((key, " ".join(words + held) + "\n" + " ".join(words[:5])))
    expected = set()
    for key, text in docs:
        for number, item in items:
            width = min(5, len((item or "").split()))
            if key is not None and number is not None and width:
                wanted = grams(item, width)
                held = len(wanted & grams(text, width))
                if held * 100 >= 80 * len(wanted):
                    expected.add((key, number, len(wanted), held))
    table = spark.createDataFrame([(k, t, 1, "x") for k, t in docs], "doc_id bigint, text string, item_id int, hash string")
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, doc_id int")
    got = {(r.doc_id, r.item_id, r.n_shingles, r.n_found) for r in find_benchmark_items(table, bench).collect()}
    assert got == expected and len(got) > 20
    assert find_benchmark_items(table.limit(0), bench).collect() == []
    assert find_benchmark_items(table, bench.limit(0)).collect() == []
