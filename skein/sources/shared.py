"""Inputs derived from the shared warehouse tables (documents, orders, line items)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.text import pieces_b


def order_graph_edges(lineitem: DataFrame, orders: DataFrame, weighted: bool = True) -> DataFrame:
    """Edges from parts to the customers who ordered them.

    Line items with ``l_linenumber = 1`` are joined to their order; each joined
    row is an edge ``src = l_partkey, dst = o_custkey`` (repeats are parallel
    edges).  With ``weighted`` the weight is ``l_quantity`` and edges without a
    finite weight are dropped.  The filter and the column pruning reach the
    parquet scans.
    """
    items = lineitem.where(F.col("l_linenumber") == 1).select(
        "l_orderkey", F.col("l_partkey").cast("bigint").alias("src"),
        F.col("l_quantity").cast("double").alias("weight"))
    heads = orders.select("o_orderkey", F.col("o_custkey").cast("bigint").alias("dst"))
    edges = items.join(heads, items.l_orderkey == heads.o_orderkey).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    if not weighted:
        return edges.select("src", "dst")
    finite = F.col("weight").isNotNull() & ~F.isnan("weight") & (F.abs("weight") < F.lit(float("inf")))
    return edges.where(finite).select("src", "dst", "weight")


def order_baskets(lineitem: DataFrame) -> DataFrame:
    """Basket members: ``set_id, token``, the order key and part key of each line.

    A part that stands on several lines of an order is repeated; null part keys
    are skipped, so an order without parts has no members (an empty set, which
    matches nothing).
    """
    return lineitem.where(F.col("l_partkey").isNotNull()).select(
        F.col("l_orderkey").cast("bigint").alias("set_id"), F.col("l_partkey").cast("bigint").alias("token"))


def document_shingles(documents: DataFrame, width: int = 3) -> DataFrame:
    """The shingle set of each document: ``set_id, tokens`` with its distinct word ``width``-grams.

    Words come from tokenizer B over the whole text, in order; a shingle is
    ``width`` consecutive words joined by one space.  Documents with fewer
    words have an empty set, and those without text no row.
    """
    docs = documents.where("text is not null").select(F.col("doc_id").cast("bigint").alias("set_id"), pieces_b("text").alias("w"))
    words = ", ".join(["x", *(f"w[i + {k}]" for k in range(1, width))])
    grams = F.expr(f"transform(slice(w, 1, greatest(size(w) - {width - 1}, 0)), (x, i) -> concat_ws(' ', {words}))")
    return docs.select("set_id", F.array_distinct(grams).alias("tokens"))
