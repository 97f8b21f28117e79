"""PageRank against a direct solution of its equations."""

import numpy as np
import pytest

from skein.operators.pagerank import pagerank


def solved(rows, damping=0.85):
    nodes = sorted({node for row in rows for node in row})
    place = {node: i for i, node in enumerate(nodes)}
    passed = np.zeros((len(nodes), len(nodes)))
    for src, dst in rows:
        passed[place[dst], place[src]] += 1
    out = passed.sum(axis=0)
    passed[:, out == 0], out[out == 0] = 1, len(nodes)
    matrix = np.eye(len(nodes)) - damping * passed / out
    return dict(zip(nodes, np.linalg.solve(matrix, np.full(len(nodes), (1 - damping) / len(nodes)))))


@pytest.mark.parametrize("rows", [
    [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (2, 9), (7, 8)],
    [(i, i % 7) for i in range(40)] + [(i, (i * i + 3) % 40) for i in range(0, 40, 3)],
    [(5, 5)],
])
def test_equals_the_solution(spark, rows):
    table = spark.createDataFrame([*rows, (None, 1), (1, None)], "src long, dst long")
    got = {r.node: r.pagerank for r in pagerank(table).collect()}
    assert got == pytest.approx(solved(rows), rel=1e-7)
    assert sum(got.values()) == pytest.approx(1, abs=1e-12)


def test_no_links(spark):
    assert pagerank(spark.createDataFrame([], "src long, dst long")).collect() == []
