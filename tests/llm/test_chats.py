"""Linked tool calls; conversations and calls are made up for the tests."""

import json

from skein.llm.chats import call_depths, format_chats

TOOLS = {"search": {"query": "string", "limit": "integer"}, "now": {}}
CALLS = "conv_id bigint, turn bigint, call_id string, name string, arguments string, after string, output string"


def test_links_orders_and_validates(spark):
    messages = spark.createDataFrame([(1, 0, "user", 'say "é"'), (1, 1, "assistant", None), (None, None, None, None)],
                                     "conv_id bigint, turn bigint, role string, text string")
    good = '{"query": "x",  "limit": 3}'
    calls = spark.createDataFrame([
        (1, 1, "b", "search", good, "c", ""), (1, 1, "b", "search", good, "c", ""), (1, 1, "c", "now", "{}", None, ""),
        (1, 1, "d", "search", '{"query": 5, "limit": 3}', None, ""), (1, 1, "e", "search", "not json", "zz", ""),
        (1, 1, "f", "now", "{}", "g", ""), (1, 1, "g", "now", "{}", "f", ""), (1, 1, "h", "other", "{}", None, ""),
        (1, 1, "i", "now", "{}", None, ""), (1, 1, None, "now", "{}", None, ""), (1, 1, "j", None, None, None, "")], CALLS)
    results = spark.createDataFrame([(1, c, f"out {c}") for c in "bcdefghj"] + [(1, "c", "out c"), (2, "x", "lost")],
                                    "conv_id bigint, call_id string, output string")
    rows = sorted((r for r in format_chats(messages, calls, results, TOOLS).collect() if r.conv_id), key=lambda r: r[:4])
    assert rows[0].line == '{"content":"say \\"é\\"","role":"user"}'
    lines = {r.part: r.line for r in rows if r.part}
    assert lines["b/call"] == '{"arguments":{"limit":3,"query":"x"},"id":"b","name":"search"}'
    assert lines["b/result"] == '{"content":"out b","role":"tool","tool_call_id":"b"}'
    assert all(json.dumps(json.loads(x), sort_keys=True, separators=(",", ":"), ensure_ascii=False) == x for x in lines.values())
    order = [r.part for r in rows]
    assert order.index("c/result") < order.index("b/call")
    problems = {r.part[0]: r.problem for r in rows if r.part}
    assert problems == {"b": None, "c": None, "d": "arguments", "e": "arguments", "f": "cycle", "g": "cycle",
                        "h": "arguments", "i": "no result", "j": "arguments"}
    assert format_chats(messages.limit(0), calls.limit(0), results.limit(0), TOOLS).collect() == []


def test_long_chains(spark):
    rows = [(1, 1, str(i), "now", "{}", str(i - 1) if i else None, "") for i in range(100)]
    depths = {r.call_id: r.depth for r in call_depths(spark.createDataFrame(rows, CALLS)).collect()}
    assert depths == {str(i): i for i in range(100)}
