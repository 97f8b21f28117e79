"""Graph jobs on small hand-made feeds, including brute-force route checks."""

from __future__ import annotations

import heapq
import itertools
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skein.operators import paths as sp
from skein.plans import graphs as G

from .tables import edge_lines, line_rows, write_table

SAMPLE = [(0, 1, 10), (0, 2, 5), (1, 2, 2), (1, 3, 1), (2, 1, 3), (2, 3, 9), (2, 4, 2), (3, 4, 4),
          (4, 0, 7), (4, 3, 6)]


def _edges_dir(spark, scratch, edges, extra=()):
    return write_table(spark, scratch, "edge_lines", line_rows(edge_lines(edges) + list(extra)))


def _routes(df):
    return {r.node: (r.dist, r.hops, r.route) for r in df.collect()}


def test_sample_routes(spark, scratch):
    folder = _edges_dir(spark, scratch, SAMPLE)
    got = _routes(G.shortest_route_report(spark, folder, source=0))
    assert got == {0: (0.0, 0, "0"), 1: (8.0, 2, "0->2->1"), 2: (5.0, 1, "0->2"),
                   3: (9.0, 3, "0->2->1->3"), 4: (7.0, 2, "0->2->4")}


TIES = [(0, 2, 1), (0, 10, 1), (2, 3, 1), (10, 3, 1), (0, 4, 2), (2, 4, 1), (0, 5, 9), (0, 5, 7),
        (3, 5, 1), (3, 3, 0), (7, 0, 1)]


def test_ties_and_odd_edges(spark, scratch):
    # Malformed lines are skipped: too few fields, a non-numeric node, a bad weight.
    bad = ["1 2", "9 x3 4 1.0", "9 3 4 NaN", "9 3 4 inf", "   ", "9,3,4,1"]
    folder = _edges_dir(spark, scratch, TIES, bad)
    got = _routes(G.shortest_route_report(spark, folder, source=0))
    assert got == {0: (0.0, 0, "0"), 2: (1.0, 1, "0->2"), 3: (2.0, 2, "0->2->3"),
                   4: (2.0, 1, "0->4"), 5: (3.0, 3, "0->2->3->5"), 10: (1.0, 1, "0->10")}


def test_source_without_edges_and_negative_weight(spark, scratch):
    folder = _edges_dir(spark, scratch, TIES)
    assert _routes(G.shortest_route_report(spark, folder, source=5)) == {5: (0.0, 0, "5")}
    neg = _edges_dir(spark, f"{scratch}/neg", [(0, 1, -1)])
    assert _routes(G.shortest_route_report(spark, neg, source=0))[1] == (-1.0, 1, "0->1")


def test_negative_cycle_fails_and_is_reported(spark, scratch):
    folder = _edges_dir(spark, scratch, [(0, 1, 1), (1, 0, -3), (1, 2, 1), (5, 6, 1)])
    with pytest.raises(sp.NegativeCycleError):
        G.shortest_route_report(spark, folder, source=0).collect()
    got = {r.node for r in G.negative_cycle_nodes(spark, folder, source=0).collect()}
    assert got == {0, 1, 2}
    clean = _edges_dir(spark, f"{scratch}/clean", SAMPLE)
    assert G.negative_cycle_nodes(spark, clean, source=0).count() == 0


def test_hop_limit_and_reverse_search(spark, scratch):
    folder = _edges_dir(spark, scratch, SAMPLE)
    limited = _routes(G.hop_limited_shortest_paths(spark, folder, source=0, h=1))
    assert limited == {0: (0.0, 0, "0"), 1: (10.0, 1, "0->1"), 2: (5.0, 1, "0->2")}
    to_three = _routes(G.distances_to_target(spark, folder, target=3))
    assert to_three[0] == (9.0, 3, "0->2->1->3")
    assert to_three[4] == (6.0, 1, "4->3")


def test_tree_budget_unreachable_and_hubs(spark, scratch):
    folder = _edges_dir(spark, scratch, SAMPLE + [(8, 9, 1)])
    tree = {r.node: r.parent for r in G.shortest_path_tree(spark, folder, source=0).collect()}
    assert tree == {1: 2, 2: 0, 3: 1, 4: 2}
    within = {r.node for r in G.nodes_within_distance(spark, folder, source=0, budget=7.0).collect()}
    assert within == {0, 2, 4}
    assert {r.node for r in G.unreachable_nodes(spark, folder, source=0).collect()} == {8, 9}
    hubs = {(r.source, r.target): r.dist for r in
            G.hub_distance_matrix(spark, folder, hubs=(0, 3)).collect()}
    assert hubs == {(0, 3): 9.0, (3, 0): 11.0}


def test_resume_after_round_limit(spark, scratch):
    folder = _edges_dir(spark, scratch, SAMPLE)
    state = f"{scratch}/state"
    with pytest.raises(sp.NoConvergenceError):
        G.shortest_route_report(spark, folder, source=0, state_dir=state, max_rounds=2).collect()
    resumed = _routes(G.shortest_route_report(spark, folder, source=0, state_dir=state))
    assert resumed == _routes(G.shortest_route_report(spark, folder, source=0))


def test_state_belongs_to_one_input(spark, scratch):
    state = f"{scratch}/state"
    folder = _edges_dir(spark, f"{scratch}/a", SAMPLE)
    for source in (0, 2):
        got = _routes(G.shortest_route_report(spark, folder, source=source, state_dir=state))
        assert got == _routes(G.shortest_route_report(spark, folder, source=source))
    loop = _edges_dir(spark, f"{scratch}/b", [(0, 1, 1), (1, 2, -5), (2, 1, 1)])
    for _ in range(2):
        with pytest.raises(sp.NegativeCycleError):
            G.shortest_route_report(spark, loop, source=0, state_dir=state).collect()


def _links_dir(spark, scratch, pairs, extra=()):
    lines = [f"{s} {d}" for s, d in pairs] + list(extra)
    return write_table(spark, scratch, "link_lines", line_rows(lines))


def test_reversal_keeps_repeats_and_self_loops(spark, scratch):
    folder = _links_dir(spark, scratch, [(10, 2), (1, 2), (1, 2), (2, 10), (3, 3), (9, 2)],
                        ["node7 1", "5", "18446744073709551616 1", "007\t\t2 extra"])
    got = {r.node: list(r.sources) for r in G.in_neighbor_report(spark, folder).collect()}
    assert got == {2: [1, 1, 7, 9, 10], 3: [3], 10: [2]}
    once = G.reversed_edges(spark, folder)
    twice = once.selectExpr("line_id", "dst AS src", "src AS dst")
    original = G.links_of(spark, folder).select("line_id", "src", "dst")
    assert sorted(twice.collect()) == sorted(original.collect())


def test_degrees_reciprocals_and_summary(spark, scratch):
    folder = _links_dir(spark, scratch, [(1, 2), (2, 1), (2, 1), (3, 3), (1, 3)])
    deg = {r.node: (r.in_degree, r.out_degree) for r in G.node_degrees(spark, folder).collect()}
    assert deg == {1: (2, 2), 2: (1, 2), 3: (2, 1)}
    rec = [tuple(r) for r in G.reciprocal_links(spark, folder).collect()]
    assert rec == [(1, 2, 1, 2)]
    summary = G.link_graph_summary(spark, folder).first()
    assert tuple(summary) == (3, 5, 4, 1, 2)
    bfs = {r.node: r.hops for r in G.bfs_hop_distances(spark, folder, source=3).collect()}
    assert bfs == {3: 0}


def _best_routes(edges, source):
    """Least (dist, hops, path) over simple paths, by exhaustive search."""
    nodes = {source} | {s for s, _, _ in edges} | {d for _, d, _ in edges}
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    best = {}
    heap = [(0.0, 0, (source,))]
    while heap:
        dist, hops, path = heapq.heappop(heap)
        node = path[-1]
        if node in best:
            continue
        best[node] = (dist, hops, "->".join(map(str, path)))
        for d, w in adj.get(node, []):
            if d not in best:
                heapq.heappush(heap, (dist + w, hops + 1, path + (d,)))
    assert nodes
    return best


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), min_size=1,
                max_size=14))
def test_routes_match_exhaustive_search(spark, edges):
    import tempfile
    folder = tempfile.mkdtemp(prefix="skein-prop-")
    write_table(spark, folder, "edge_lines", line_rows(edge_lines([(s, d, float(w)) for s, d, w in edges])))
    got = _routes(G.shortest_route_report(spark, folder, source=0))
    expected = _best_routes([(s, d, float(w)) for s, d, w in edges], 0)
    assert got.keys() == expected.keys()
    for node, (dist, hops, route) in got.items():
        assert math.isclose(dist, expected[node][0])
        assert (hops, route) == expected[node][1:]
        steps = list(map(int, route.split("->")))
        weights = {}
        for s, d, w in edges:
            weights.setdefault((s, d), []).append(w)
        assert math.isclose(sum(min(weights[(a, b)]) for a, b in itertools.pairwise(steps)), dist)


def test_routes_between_hubs_leave_out_far_nodes(spark, scratch):
    # Hub 4 cannot be reached, and hub 5 leads nowhere.
    near = [(1, 10, 1.0), (10, 2, 2.0), (2, 11, 1.5), (11, 3, -0.5), (3, 1, 4.0), (1, 3, 9.0), (4, 10, 1.0), (2, 5, 3.0)]
    far = [(h, 100 + i, 50.0 + i) for h in (1, 2, 3) for i in range(30)] + [(100 + i, 1, 60.0) for i in range(30)]
    edges = spark.createDataFrame(near + far, "src bigint, dst bigint, weight double")
    hubs = [1, 2, 3, 4, 5]
    whole = sp.shortest_routes(edges, hubs, f"{scratch}/whole").where(F.col("node").isin(hubs))
    found = sp.routes_between(edges, hubs, f"{scratch}/hubs")
    assert sorted(map(tuple, found.select("source", "node", "dist", "hops").collect())) == sorted(
        map(tuple, whole.select("source", "node", "dist", "hops").collect()))
    kept = spark.read.parquet(f"{scratch}/hubs/between/routes")
    assert kept.where("node >= 100").isEmpty()
