"""Approximate statistics stay within their error bounds on small corpora and graphs."""

from __future__ import annotations

import collections
import random

from skein.operators import sketches as sk
from skein.plans import sketches as S

from .tables import line_rows, write_table


def _corpus(rng):
    vocab = [f"w{i}" for i in range(300)]
    weights = [1.0 / (i + 1) for i in range(300)]
    return [" ".join(rng.choices(vocab, weights, k=rng.randint(1, 12))) for _ in range(1500)]


def test_frequent_items_never_overestimate(spark):
    rng = random.Random(3)
    items = [rng.choice("aaaaabbbcd") + str(rng.randint(0, 40)) for _ in range(5000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    m = 20
    est = {r.item: r["count"] for r in sk.frequent_items(df, m).collect()}
    true = collections.Counter(items)
    slack = len(items) / (m + 1)
    for item, n in true.items():
        assert est.get(item, 0) <= n
        assert est.get(item, 0) >= n - slack


def test_top_terms_and_distinct(spark, scratch):
    rng = random.Random(11)
    lines = _corpus(rng)
    folder = write_table(spark, scratch, "corpus_lines", line_rows(lines))
    counts = collections.Counter(t for line in lines for t in set(line.split()))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = [(r.term, r.est_line_count) for r in S.approx_top_terms(spark, folder).collect()]
    assert got == ranked[:20]
    distinct = S.approx_distinct_terms(spark, folder).first().distinct_terms
    assert abs(distinct - len(counts)) <= 0.05 * len(counts)


def test_quantiles_and_heavy_hitters(spark, scratch):
    rng = random.Random(5)
    words = ["a" * rng.randint(1, 9) for _ in range(3000)]
    lines = [" ".join(words[i:i + 10]) for i in range(0, len(words), 10)]
    folder = write_table(spark, scratch, "corpus_lines", line_rows(lines))
    row = S.approx_word_length_quantiles(spark, folder).first()
    lengths = sorted(len(w) for w in words)
    n = len(lengths)
    assert row.word_count == n
    for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
        lo = sum(1 for x in lengths if x < value) + 1
        hi = sum(1 for x in lengths if x <= value)
        assert lo - (0.01 * n + 1) <= q * n <= hi + 0.01 * n + 1
    links = [f"{rng.randint(100, 5000)} {1 if rng.random() < 0.3 else rng.randint(2, 40000)}" for _ in range(4000)]
    lfolder = write_table(spark, f"{scratch}/links", "link_lines", line_rows(links))
    got = {r.node: r.est_in_degree for r in S.approx_in_degree_heavy_hitters(spark, lfolder, 0.01, 0.001).collect()}
    degree = collections.Counter(int(x.split()[1]) for x in links)
    total = len(links)
    assert {v for v, d in degree.items() if d >= 0.01 * total} <= set(got)
    assert all(degree[v] >= 0.009 * total for v in got)
    assert all(abs(est - degree[v]) <= 0.001 * total for v, est in got.items())
