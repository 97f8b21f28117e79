"""Connected components against a union-find over the same edges."""

import random

from skein.operators.components import connected_components


def expected(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_matches_union_find(spark):
    draw = random.Random(5)
    chain = list(range(100, 220))
    draw.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(draw.randrange(90), draw.randrange(90)) for _ in range(50)]
    edges += [(300, i) for i in range(301, 340)] + [(7, 7), (500, 500), (None, 3), (4, None), (100, chain[5])]
    table = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(table).collect()}
    assert got == expected(edges)
    assert connected_components(table.limit(0)).collect() == []
