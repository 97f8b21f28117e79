"""Plan shapes: no Python in the hot paths, no all-pairs joins, no one-task sorts."""

from __future__ import annotations

import pytest

from skein.plans import corpus as C
from skein.plans import graphs as G
from skein.plans.reports import REPORTS
from skein.sources.feeds import parse_sets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [C.word_length_report, C.line_term_frequency, C.file_text_profile,
                                 G.in_neighbor_report, G.node_degrees])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_top_k_without_full_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(C.top_terms_report(spark, sf0001))
    assert "WindowGroupLimit" in _plan(C.top_terms_per_file(spark, sf0001))


def test_graph_summary_has_no_join(spark, sf0001):
    plan = _plan(G.link_graph_summary(spark, sf0001))
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Join" not in plan


def test_lines_are_not_shuffled_to_look_for_copies_that_change_nothing(spark):
    sets = spark.createDataFrame([(1, "a", 1, "7 x y"), (1, "a", 1, "7 x y"), (2, "a", 2, "8"), (3, "a", 3, "9 x"), (4, "a", 4, "9 y")],
                                 "line_id bigint, file_name string, line_no bigint, line string")
    good = parse_sets(sets).good
    assert sorted((r.set_id, list(r.tokens), r.size) for r in good.collect()) == [(7, ["x", "y"], 2), (8, [], 0)]
    assert _plan(parse_sets(sets).good).count("Exchange") == 1
    assert "Exchange hashpartitioning(line_id" not in _plan(REPORTS["letter_avg"](sets))
    assert "Exchange hashpartitioning(line_id" not in _plan(REPORTS["in_neighbors"](sets))
