"""The tree of all conversation beginnings, for sharing work between conversations.

Identical conversations collapse into one weighted sequence first, so a group
of copies costs as much as one of them.  Each distinct sequence then adds its
weight to the nodes on its path.  A sequence that is also a proper beginning of
another one is no leaf.

A node is known by the combined hashes of its turns, each bound to its place.
These are running totals along a conversation; they are taken in blocks of
turns, so that not even a conversation of any length is one task's work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.ranking import global_row_number
from skein.session import materialize

# Turns, or numbers of conversations, that are handled as one group.
BLOCK = 1 << 14
NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]


class ConversationTree(NamedTuple):
    """``nodes`` as described at :func:`conversation_tree`, and the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
                      order: str = "turn", role: str = "role", text: str = "text") -> ConversationTree:
    """Arrange conversations by the turns that they have in common from the start.

    A conversation's turns stand in ascending ``order``, null first; where that
    is equal, a hash of role and text decides.  Repeated rows are separate
    turns.  A null role or text counts as empty.  ``conversations`` may name
    further keys, which have no turns.  Rows with a null key are left out, and
    other columns are ignored.  Keys have to be integers.

    ``nodes`` has one row for each distinct beginning, the empty one included:

    * ``node_a, node_b``: the node's name; ``parent_a, parent_b``: its parent's,
      null for the root.
    * ``conv_id``: the smallest conversation with this beginning, whose first
      ``depth`` turns are the node's turns; ``parent_conv_id`` likewise.
    * ``n_convs``: how many conversations have it; ``n_children``; ``n_leaves``:
      nodes without children at or below this one.
    * ``saved_chars``: characters that need not be read again if every node at
      or below this one is read once, not once for each conversation.

    ``ends`` has ``conv_id, node_a, node_b``.  No conversations give no nodes.
    """
    said = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("conv"), F.col(order).alias("turn"), F.length(_filled(text)).cast("bigint").alias("chars"),
        F.sha2(F.concat(F.length(_filled(role)).cast("string"), F.lit(":"), _filled(role), _filled(text)), 256).alias("said"))
    paths = materialize(_paths(said), "paths")

    ends = paths.where("depth = length").select("conv", *NODE, "depth", F.col("before") + F.col("chars"))
    if conversations is not None:
        silent = (conversations.select(F.col(key).cast("bigint").alias("conv")).where("conv is not null").distinct()
                  .join(ends, "conv", "left_anti"))
        ends = ends.union(silent.selectExpr("conv", "0L", "0L", "0L", "0L"))
    ends = materialize(ends.toDF("conv", *NODE, "depth", "total"), "ends")
    sequences = ends.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count("*").alias("weight"),
                                        F.max("depth").alias("length"), F.max("total").alias("total"))

    steps = paths.join(sequences.select("conv", "weight", "total"), "conv").select(
        "conv", *NODE, *PARENT, "depth", "length", "before", "weight", "total")
    root = sequences.selectExpr("conv", "0L", "0L", "null", "null", "0L", "length", "0L", "weight", "total")
    steps = materialize(steps.union(root), "steps")
    leaves = sequences.join(steps.where("depth < length").select(*NODE).distinct(), NODE, "left_anti")
    steps = steps.join(leaves.select("conv", F.lit(1).alias("leaf")), "conv", "left")
    nodes = materialize(steps.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.max("depth").alias("depth"), F.max("before").alias("before"),
        *(F.max(name).alias(name) for name in PARENT), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("read")), "nodes")

    # Each node belongs to its smallest conversation, which so owns the end of
    # its path from some turn on.  The text of all nodes at or below one is what
    # the sequences through it own there.
    owned = nodes.groupBy("conv").agg(F.min("before").alias("from"))
    text_below = steps.join(owned, "conv").groupBy(*NODE).agg(F.sum(F.col("total") - F.col("from")).alias("below"))
    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    parents = nodes.select(*(F.col(name).alias(to) for name, to in zip(NODE, PARENT)), F.col("conv").alias("parent_conv_id"))
    once = F.col("below") + F.col("from") - F.col("before")
    counted = (nodes.join(text_below, NODE).join(owned, "conv").join(children, NODE, "left").join(parents, PARENT, "left")
               .select(*NODE, *PARENT, F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                       F.coalesce("n_children", F.lit(0).cast("bigint")).alias("n_children"), "n_leaves",
                       (F.col("read") - once).alias("saved_chars")))
    return ConversationTree(counted, ends.select(F.col("conv").alias("conv_id"), *NODE))


def _filled(name: str) -> F.Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _paths(said: DataFrame) -> DataFrame:
    """Every turn with its place, the names of the nodes that it leads to and from, and the characters before it."""
    rows = global_row_number(said, ["conv", F.col("turn").asc_nulls_first(), "said"], "row")
    bounds = rows.groupBy("conv").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    rows = rows.join(bounds, "conv").select(
        "conv", "chars", "said", (F.col("row") - F.col("first") + 1).alias("depth"),
        (F.col("last") - F.col("first") + 1).alias("length"))
    rows = rows.select("conv", "chars", "depth", "length", F.expr(f"depth div {BLOCK}").alias("block"),
                       *(F.xxhash64(F.lit(lane), "depth", "said").alias(f"turn_{lane}") for lane in "ab"))
    running = Window.partitionBy("conv", "block").orderBy("depth")
    rows = rows.withColumns({"upto": F.sum("chars").over(running),
                             **{f"path_{lane}": F.bit_xor(f"turn_{lane}").over(running) for lane in "ab"}})
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.where(f"length >= {BLOCK}").groupBy("conv", "block")
              .agg(F.sum("chars").alias("chars"), *(F.bit_xor(f"turn_{lane}").alias(f"turn_{lane}") for lane in "ab"))
              .select("conv", "block", F.sum("chars").over(earlier).alias("skipped"),
                      *(F.bit_xor(f"turn_{lane}").over(earlier).alias(f"start_{lane}") for lane in "ab")))
    zero = F.lit(0).cast("bigint")
    node = {lane: F.col(f"path_{lane}").bitwiseXOR(F.coalesce(f"start_{lane}", zero)) for lane in "ab"}
    return rows.join(blocks, ["conv", "block"], "left").select(
        "conv", "depth", "length", "chars", (F.col("upto") + F.coalesce("skipped", zero) - F.col("chars")).alias("before"),
        *(node[lane].alias(f"node_{lane}") for lane in "ab"),
        *(node[lane].bitwiseXOR(F.col(f"turn_{lane}")).alias(f"parent_{lane}") for lane in "ab"))


def list_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of its conversations' ascending decimal numbers, joined by commas.

    Returns ``node_a, node_b, ends_sha256`` for the nodes in ``ends``.  Numbers
    are joined in blocks, and a task takes these in one by one, so a node may
    have any number of conversations.
    """
    blocks = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / F.lit(BLOCK)).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("numbers")))
    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "numbers")
    return ordered.mapInArrow(_digest, "node_a bigint, node_b bigint, ends_sha256 string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, None

    def table(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[], [], []]
        types = [pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*NODE, "ends_sha256"])

    for batch in batches:
        done = []
        for a, b, numbers in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == node:
                state.update(b",")
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256()
            state.update(numbers.encode())
        yield table(done)
    if node:
        yield table([(*node, state.hexdigest())])
