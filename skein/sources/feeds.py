"""Parsers for the edge, link and set feeds, with quarantine of malformed lines.

Each feed line is split on runs of space, tab, VT, FF, CR or LF.  Blank lines
are skipped silently; other lines are either good (typed) or bad (sent to a
quarantine table with ``line_id, file_name, line_no, line``).

* edge lines:  ``edge_id src dst weight [more...]`` - src/dst 64-bit integers,
  weight a finite decimal number.
* link lines:  ``src dst [more...]``.
* set lines:   ``id tok tok ...`` - tokens are exact strings; an id whose
  lines give different token sets is a conflict and all its lines are bad.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.numbers import parse_finite_double, parse_int64
from skein.functions.text import FIELD_SEPARATORS
from skein.sources.lines import distinct_lines

FEED_COLUMNS = ("line_id", "file_name", "line_no", "line")
QUARANTINE_COLUMNS = FEED_COLUMNS


@dataclass
class Parsed:
    """Good rows and quarantined lines of one feed."""

    good: DataFrame
    bad: DataFrame


# Characters that separate feed fields (for trimming both ends of a line).
SEPARATOR_CHARS = " \t\u000b\f\r\n"


def feed_fields(line) -> "F.Column":
    """Fields of a feed line: trimmed of separators, split on separator runs."""
    trimmed = F.btrim(F.col(line) if isinstance(line, str) else line, F.lit(SEPARATOR_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, FIELD_SEPARATORS, -1))


def _parse_once(raw: DataFrame, parsed: dict, once: bool) -> DataFrame:
    """Distinct feed lines with ``blank`` and the ``parsed`` columns evaluated once per line.

    The parsed values travel through a one-element ``explode``: a filter on
    them then stays above the generator instead of being pushed into the
    scan with every field expression copied into each condition.  With
    ``once`` the lines are taken as they are, without looking for redeliveries.
    """
    lines = (raw.select(*FEED_COLUMNS) if once else distinct_lines(raw, FEED_COLUMNS)).withColumn("fields", feed_fields("line"))
    values = F.struct(*[col.alias(name) for name, col in parsed.items()],
                      (F.size("fields") == 0).alias("blank"),
                      F.size("fields").alias("n_fields"))
    return (lines.select(*FEED_COLUMNS, F.explode(F.array(values)).alias("_p"))
            .select(*FEED_COLUMNS, "_p.*"))


def classify_edge_lines(raw: DataFrame, once: bool = False) -> DataFrame:
    """Every distinct edge line with ``blank``, ``good`` and parsed ``src, dst, weight``."""
    df = _parse_once(raw, {"src": parse_int64(F.get("fields", 1)),
                           "dst": parse_int64(F.get("fields", 2)),
                           "weight": parse_finite_double(F.get("fields", 3))}, once)
    good = (F.col("n_fields") >= 4) & F.col("src").isNotNull() & F.col("dst").isNotNull() \
        & F.col("weight").isNotNull()
    return df.withColumn("good", ~F.col("blank") & good).drop("n_fields")


def classify_link_lines(raw: DataFrame, once: bool = False) -> DataFrame:
    """Every distinct link line with ``blank``, ``good`` and parsed ``src, dst``."""
    df = _parse_once(raw, {"src": parse_int64(F.get("fields", 0)),
                           "dst": parse_int64(F.get("fields", 1))}, once)
    good = (F.col("n_fields") >= 2) & F.col("src").isNotNull() & F.col("dst").isNotNull()
    return df.withColumn("good", ~F.col("blank") & good).drop("n_fields")


def classify_set_lines(raw: DataFrame, once: bool = False) -> DataFrame:
    """Every distinct set line with ``blank``, ``id_ok``, ``set_id`` and ``tokens``.

    ``tokens`` are the line's distinct tokens sorted in code-point order, so two
    lines describe the same set exactly when their ``tokens`` are equal.
    """
    tokens = F.array_sort(F.array_distinct(
        F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(0)))))
    df = _parse_once(raw, {"set_id": parse_int64(F.get("fields", 0)),
                           "tokens": F.when(F.size("fields") > 0, tokens)}, once)
    return df.withColumn("id_ok", ~F.col("blank") & F.col("set_id").isNotNull()).drop("n_fields")


def parse_edges(raw: DataFrame, once: bool = False) -> Parsed:
    """Typed edges ``line_id, file_name, line_no, src, dst, weight`` and quarantine.

    ``once`` says that ``raw`` has no redeliveries, which saves a shuffle.
    """
    df = classify_edge_lines(raw, once)
    good = df.where("good").select("line_id", "file_name", "line_no", "src", "dst", "weight")
    bad = df.where(~F.col("blank") & ~F.col("good")).select(*QUARANTINE_COLUMNS)
    return Parsed(good, bad)


def parse_links(raw: DataFrame, once: bool = False) -> Parsed:
    """Typed links ``line_id, file_name, line_no, src, dst`` and quarantine; ``once`` as for edges."""
    df = classify_link_lines(raw, once)
    good = df.where("good").select("line_id", "file_name", "line_no", "src", "dst")
    bad = df.where(~F.col("blank") & ~F.col("good")).select(*QUARANTINE_COLUMNS)
    return Parsed(good, bad)


def set_id_summary(classified: DataFrame) -> DataFrame:
    """Per record id with a good id: ``set_id, lo, hi`` (least and greatest tokens, joined by spaces).

    An id is consistent exactly when ``lo == hi``.  The check is a partial
    aggregation, so an id with many lines never gathers its lines in one row.
    Joined tokens take half the room of arrays in the shuffle.
    """
    return (classified.where("id_ok").select("set_id", F.array_join("tokens", " ").alias("joined")).groupBy("set_id")
            .agg(F.min("joined").alias("lo"), F.max("joined").alias("hi")))


def set_line_status(raw: DataFrame) -> DataFrame:
    """Set lines with a good id, marked ``conflict`` when their id's lines disagree."""
    classified = classify_set_lines(raw)
    summary = set_id_summary(classified).select(
        "set_id", (F.col("lo") != F.col("hi")).alias("conflict"))
    return classified.where("id_ok").join(summary, "set_id")


def parse_sets(raw: DataFrame) -> Parsed:
    """One typed set per kept record id, ``set_id, tokens, size``, and quarantine.

    Bad lines are non-blank lines with a malformed id and every line of an id
    whose lines give different token sets.
    """
    classified = classify_set_lines(raw)
    # Copies of a line change no summary, so they need not be removed first.
    summary = set_id_summary(classify_set_lines(raw, once=True))
    tokens = F.when(F.col("lo") == "", F.array().cast("array<string>")).otherwise(F.split("lo", " "))
    good = summary.where(F.col("lo") == F.col("hi")).select("set_id", tokens.alias("tokens")).withColumn("size", F.size("tokens"))
    conflicting = summary.where(F.col("lo") != F.col("hi")).select("set_id")
    malformed = classified.where(~F.col("blank") & ~F.col("id_ok")).select(*QUARANTINE_COLUMNS)
    conflict_lines = (classified.where("id_ok").join(conflicting, "set_id", "left_semi")
                      .select(*QUARANTINE_COLUMNS))
    return Parsed(good, malformed.unionByName(conflict_lines))


def set_members(sets: DataFrame) -> DataFrame:
    """Flatten typed sets to one ``(set_id, token, n)`` row per distinct token, with the set's size ``n``."""
    return sets.select("set_id", F.explode("tokens").alias("token"), F.size("tokens").cast("bigint").alias("n"))
