"""Chat transcripts with linked tool calls, as lines of canonical JSON.

Calls and results arrive apart and are joined by identifier.  A call may use
the result of another one, so calls of a turn are put in an order in which
every call follows the one that it uses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import materialize

# Types that a tool's schema may ask for, and how they appear in a JSON value.
TYPES = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN"}


def call_depths(calls: DataFrame) -> DataFrame:
    """Add ``depth``, how many calls each one builds on, to ``conv_id, call_id, after``.

    ``after`` names the call of the same conversation whose result is used;
    null or unknown names count as none.  Calls on a cycle, or behind one, have
    a null depth.  Every round doubles the distance looked back, so a chain of
    n calls takes about log2 n rounds.
    """
    ids = calls.select("conv_id", "call_id").distinct()
    known = ids.withColumnRenamed("call_id", "after")
    steps = (calls.groupBy("conv_id", "call_id").agg(F.min("after").alias("after"))
             .join(known.withColumn("there", F.lit(1)), ["conv_id", "after"], "left")
             .select("conv_id", "call_id", F.when(F.col("there") == 1, F.col("after")).alias("after"))
             .withColumn("depth", F.when(F.col("after").isNull(), 0).otherwise(1).cast("bigint")))
    steps = materialize(steps, "depths")
    most, reach = steps.count(), 1
    while reach <= 2 * most and not steps.where("after is not null").isEmpty():
        back = steps.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("before"),
                            F.col("depth").alias("more"))
        steps = materialize(steps.join(back, ["conv_id", "after"], "left").select(
            "conv_id", "call_id", F.col("before").alias("after"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "depths")
        reach *= 2
    return steps.select("conv_id", "call_id", F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def _valid(tools: Mapping[str, Mapping[str, str]]) -> Column:
    """Whether ``arguments`` has exactly the fields and types that the called tool asks for."""
    given = F.try_parse_json("arguments")
    right = F.lit(False)
    for tool, fields in tools.items():
        keys = F.array_sort(F.json_object_keys("arguments"))
        fits = keys == F.array(*map(F.lit, sorted(fields))) if fields else F.size(keys) == 0
        for field, kind in fields.items():
            fits &= F.schema_of_variant(F.try_variant_get(given, f"$['{field}']", "variant")) == TYPES[kind]
        right = F.when(F.col("name") == tool, fits).otherwise(right)
    return F.coalesce(given.isNotNull() & right, F.lit(False))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame,
                 tools: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One line of canonical JSON for every message, tool call and tool result.

    ``messages`` has ``conv_id, turn, role, text``; ``calls`` has ``conv_id,
    turn, call_id, name, arguments, after`` and ``results`` has ``conv_id,
    call_id, output``.  ``tools`` gives each tool's fields and their types.

    Returns ``conv_id, turn, step, part, line, problem``.  Sorted by these, a
    conversation's lines are in order: the message, then its calls with their
    results, each call after the one that it uses.  Canonical lines have sorted
    keys and no spare white space.  ``problem`` tells what is wrong with a call:
    ``arguments``, ``cycle`` or ``no result``.  Repeated calls or results count
    once, with the smallest content; results without a call, and calls without
    an id or a conversation, are left out.  Null texts are written as empty.
    """
    said = messages.select("conv_id", "turn", F.lit(-1).cast("bigint").alias("step"), F.lit("").alias("part"),
                           F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"),
                                              F.coalesce("role", F.lit("")).alias("role"))).alias("line"),
                           F.lit(None).cast("string").alias("problem"))
    calls = calls.where("conv_id is not null and call_id is not null")
    fields = ("turn", "name", "arguments", "after")
    once = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct(*fields)).alias("call")).select("conv_id", "call_id", "call.*")
    outputs = results.groupBy("conv_id", "call_id").agg(F.min(F.coalesce("output", F.lit(""))).alias("output"))
    linked = (once.join(call_depths(once), ["conv_id", "call_id"]).join(outputs, ["conv_id", "call_id"], "left")
              .withColumn("problem", F.when(~_valid(tools), "arguments").when(F.col("depth").isNull(), "cycle")
                          .when(F.col("output").isNull(), "no result")))
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.lit("null"))
    name = F.to_json(F.struct(F.col("call_id").alias("id"), F.coalesce("name", F.lit("")).alias("name")))
    call_line = F.concat(F.lit('{"arguments":'), arguments, F.lit(","), F.substring(name, 2, 1 << 30))
    result_line = F.to_json(F.struct(F.col("output").alias("content"), F.lit("tool").alias("role"),
                                     F.col("call_id").alias("tool_call_id")))
    step = F.coalesce("depth", F.lit((1 << 63) - 1))
    lines = F.array(F.struct(F.concat("call_id", F.lit("/call")).alias("part"), call_line.alias("line")),
                    F.struct(F.concat("call_id", F.lit("/result")).alias("part"), result_line.alias("line")))
    used = linked.select("conv_id", "turn", step.alias("step"), "problem", "output", F.explode(lines).alias("one"))
    return said.union(used.where("output is not null or one.part like '%/call'")
                      .select("conv_id", "turn", "step", "one.part", "one.line", "problem"))
