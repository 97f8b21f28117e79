"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), merged
  across tasks by Spark's partial aggregation.
* Quantiles use KLL sketches (``kll_sketch_agg_bigint``) per group.
* Heavy hitters use Misra-Gries summaries: every task keeps at most ``m``
  counters for its partition (a pandas batch loop inside ``mapInPandas``),
  so the shuffle carries at most ``m`` rows per task whatever the number of
  distinct items.  Summed summaries underestimate each count by at most
  ``N / (m + 1)`` (Misra and Gries 1982; Agarwal et al., "Mergeable
  Summaries", 2012).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import BROADCAST_MAX_ROWS


def approx_distinct(df: DataFrame, col: str, lg_config_k: int = 14) -> DataFrame:
    """One row ``distinct_<col>`` estimating the number of distinct values of ``col``.

    ``lg_config_k = 14`` gives a relative standard error of about 0.8%.
    """
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k))
                  .cast("double").alias(f"distinct_{col}"))


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float],
                     k: int = 2000) -> DataFrame:
    """Per group: exact count ``n`` and KLL estimates of the named quantiles of ``value``.

    With ``k = 2000`` the normalised rank error stays near 0.1-0.2%.
    """
    sk = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                               F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), k).alias("_s"))
    cols = [F.kll_sketch_get_quantile_bigint("_s", F.lit(float(q))).cast("int").alias(name)
            for name, q in quantiles.items()]
    return sk.select(group, "n", *cols)


def value_summaries(df: DataFrame, group: str, value: str, k: int = 2000) -> DataFrame:
    """One KLL sketch of the integer ``value`` per group, for keeping: ``group, summary``."""
    return df.groupBy(group).agg(F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), k).alias("summary"))


def merged_quantiles(new: DataFrame, stored: DataFrame, group: str, quantiles: dict[str, float], k: int = 2000) -> DataFrame:
    """Merge the summaries of the groups in ``new`` with the ``stored`` ones of these groups.

    Returns ``group, n``, the named quantiles and the merged ``summary``.
    """
    both = new.select(group, "summary").union(stored.join(new.select(group), group, "left_semi").select(group, "summary"))
    merged = both.groupBy(group).agg(F.kll_merge_agg_bigint("summary", k).alias("summary"))
    return merged.select(group, F.kll_sketch_get_n_bigint("summary").alias("n"),
                         *(F.kll_sketch_get_quantile_bigint("summary", F.lit(q)).cast("int").alias(name)
                           for name, q in quantiles.items()), "summary")


def _misra_gries(m: int):
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            if pdf.empty:
                continue
            counts = counts.add(pdf["item"].value_counts(), fill_value=0)
            if len(counts) > m:
                cut = counts.nlargest(m + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        if len(counts):
            yield pd.DataFrame({"item": counts.index, "count": counts.values.astype("int64")})
    return summarise


def frequent_items(items: DataFrame, m: int) -> DataFrame:
    """Misra-Gries estimate ``item, count`` from one-column rows ``item``.

    Each partition keeps at most ``m`` counters; summaries are summed across
    partitions.  Every estimate is at most the true count and at least the
    true count minus ``N / (m + 1)``; any item with a count above that bound
    is present.
    """
    schema = f"item {items.schema['item'].dataType.simpleString()}, count bigint"
    per_task = items.select("item").mapInPandas(_misra_gries(m), schema)
    return per_task.groupBy("item").agg(F.sum("count").cast("bigint").alias("count"))


def heavy_hitters(items: DataFrame, phi: float, eps: float) -> DataFrame:
    """Items holding at least a ``phi`` share of all rows, with estimated counts.

    Returns ``item, est_count``: every item with count >= phi*N, none below
    (phi - eps)*N, and each estimate within eps*N, using ``1/eps`` counters
    per task.
    """
    if not (0 < eps < phi <= 1):
        raise ValueError("need 0 < eps < phi <= 1")
    m = math.ceil(1.0 / eps)
    n = items.count()
    summary = frequent_items(items, m)
    return summary.where(F.col("count") >= F.lit((phi - eps) * n)).select(
        "item", F.col("count").alias("est_count"))


def approx_top_items(items: DataFrame, k: int, m: int = 20_000) -> DataFrame:
    """The ``k`` most frequent items with their counts, found via a bounded summary.

    A Misra-Gries pass (``m`` counters per task) selects the candidates: every
    item whose estimate is within the summary's error bound of the k-th
    largest estimate.  Only those candidates are then counted exactly, with
    a broadcast filter whose size was counted first.  Returns ``item,
    count`` ordered by count descending then item, at most ``k`` rows.
    """
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")
    total = items.count()
    slack = total / (m + 1)
    summary = frequent_items(items, m)
    ranked = summary.orderBy(F.col("count").desc(), F.col("item")).limit(max(k, 1))
    kth = ranked.agg(F.min("count")).first()[0] or 0
    candidates = summary.where(F.col("count") >= F.lit(kth - slack)).select("item")
    n_cand = candidates.count()
    side = F.broadcast(candidates) if n_cand <= BROADCAST_MAX_ROWS else candidates
    exact = items.join(side, "item", "left_semi").groupBy("item").agg(F.count(F.lit(1)).alias("count"))
    return exact.orderBy(F.col("count").desc(), F.col("item")).limit(k)
