"""Near duplicates by signatures, against a comparison of all pairs."""

import numpy as np
import pytest

from skein.llm.signature_join import CHUNKS, signature_keys, signatures, near_duplicate_groups

from .test_shingle_join import SCHEMA, expected, made_up_texts


@pytest.mark.parametrize("seed", [5])
def test_matches_all_pairs(spark, seed):
    rows = made_up_texts(seed)
    table = spark.createDataFrame([(k, t, 0, "x") for k, t in rows], SCHEMA).repartition(3)
    got = near_duplicate_groups(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component) for r in got} == expected(rows, 5, 85, 100)
    assert all(r.kept == (r.doc_id == r.component) for r in got)


def test_signatures_closer_than_the_bound_share_a_key():
    draw = np.random.default_rng(2)
    pool = np.unique(draw.integers(1, 1 << 63, 4000, dtype=np.uint64))
    close = missed = 0
    for size in (1, 3, 20, 200, 2000):
        for changed in (0, .02, .08, .2, .4):
            one = np.sort(draw.choice(pool, size, replace=False))
            two = np.unique(np.r_[one[draw.random(size) >= changed], draw.choice(pool, int(size * changed) + 1)])
            hashes, edges = np.r_[one, two], np.array([0, len(one), len(one) + len(two)])
            found = signatures(hashes, edges)
            rows, keys = signature_keys(hashes, edges)
            if (found[0] != found[1]).sum() < 2 * CHUNKS:
                close += 1
                missed += not set(keys[rows == 0].tolist()) & set(keys[rows == 1].tolist())
    assert close >= 10 and missed == 0


def test_odd_rows(spark):
    table = spark.createDataFrame([(5, "a b c", 0, ""), (5, "a b c", 0, ""), (None, "a b c", 0, ""), (7, "", 0, ""),
                                   (9, "A b c", 0, "")], SCHEMA)
    got = sorted((r.doc_id or 0, r.component or 0, bool(r.kept)) for r in near_duplicate_groups(table).collect())
    assert got == [(0, 0, False), (5, 5, True), (5, 5, True), (7, 7, True), (9, 5, False)]
    assert near_duplicate_groups(table.limit(0)).collect() == []
