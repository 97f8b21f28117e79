"""The tree of conversation beginnings against one built turn by turn."""

import hashlib
import random

from skein.llm import conversation_tree as tree_module
from skein.llm.conversation_tree import NODE, conversation_tree, list_digests

SCHEMA = "conv_id bigint, turn int, role string, text string, node_a string, depth int"


def expected(conversations):
    """``{turns: (smallest, parent's smallest, members, children, leaves, saved, digest)}``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    out = {}
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [one for one in below if not any(len(o) == len(one) + 1 and o[:-1] == one for o in below)]
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == node)
        out[node] = (min(convs), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(one) == len(node) + 1 for one in below), len(leaves),
                     sum((len(members[one]) - 1) * len(one[-1][1]) for one in below if one),
                     hashlib.sha256(ends.encode()).hexdigest())
    return out


def made_up_conversations(seed):
    """Invented chats that often begin alike, some equal and one very long."""
    draw = random.Random(seed)
    said = [("user", "hé"), ("assistant", "yes"), ("", ""), ("user", ""), ("assistant", "a longer answer")]
    chats = {3 * k - 40: tuple(draw.choices(said, k=draw.randint(0, 6))) for k in range(80)}
    chats[1000] = tuple(draw.choices(said, k=70))
    chats[1001] = chats[1000][:50]
    chats[100_000] = chats[1000]
    return chats


def compare(spark, chats):
    rows = [(c, turn if turn else None, role or None, text or None, "x", 9)
            for c, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    tree = conversation_tree(turns, spark.createDataFrame([(c, 0) for c in chats], "conv_id bigint, depth int"))
    digests = {(r.node_a, r.node_b): r.ends_sha256 for r in list_digests(tree.ends).collect()}
    nothing = hashlib.sha256().hexdigest()
    found = [(chats[r.conv_id][:r.depth], (r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                                           r.saved_chars, digests.get((r.node_a, r.node_b), nothing)))
             for r in tree.nodes.collect()]
    assert len(found) == len(dict(found))
    assert dict(found) == expected(chats)


def test_matches_a_tree_built_by_turns(spark):
    compare(spark, made_up_conversations(1))


def test_long_conversations_are_taken_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(tree_module, "BLOCK", 8)
    compare(spark, made_up_conversations(2))


def test_ties_repeated_rows_and_null_keys(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b"),
            (2, 0, "user", "a"), (None, 0, "user", "a")]
    tree = conversation_tree(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    nodes = sorted((r.depth, r.conv_id, r.n_convs) for r in tree.nodes.collect())
    assert nodes == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2)]
    assert {(r.conv_id, r[NODE[0]]) for r in tree.ends.collect()} == {(c, tree.ends.first()[1]) for c in (1, 2)}


def test_no_conversations(spark):
    tree = conversation_tree(spark.createDataFrame([], SCHEMA))
    assert tree.nodes.collect() == [] and list_digests(tree.ends).collect() == []
