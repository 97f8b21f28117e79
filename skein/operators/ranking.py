"""Ordering operators: global row numbers, top-k and top-k per group.

None of these sorts a whole table in one task:

* ``global_row_number`` range-partitions the rows, numbers them within each
  partition, and adds the row counts of all earlier partitions (a table with
  one row per partition).
* ``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its best k and
  only k rows per task reach the final merge.
* ``top_k_per_group`` filters ``row_number() <= k``, which Spark turns into a
  partial ``WindowGroupLimit`` before the shuffle, so a group with a huge
  number of rows sends only k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _sort_cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_row_number(df: DataFrame, order: Sequence, out_col: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Append ``out_col``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (ties broken by the last keys), otherwise
    tied rows get an arbitrary but distinct numbering.  The range-partitioned,
    sorted rows are checkpointed once so that counting and numbering see the
    same partitions even if a task is retried.
    """
    spark = df.sparkSession
    cols = _sort_cols(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    ranged = cut_lineage(ranged.withColumn("_rid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pid", F.shiftright("_rid", 33)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)))
    # One row per non-empty partition: at most num_partitions rows.
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        out_col, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_idx") + 1)
    return numbered.drop("_rid", "_pid", "_idx", "_before")


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank_col``.

    ``k = 0`` gives no rows; a negative ``k`` is refused.
    """
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")
    cols = _sort_cols(order)
    if k == 0:
        return df.limit(0).withColumn(rank_col, F.lit(0))
    best = df.orderBy(*cols).limit(k)
    # k rows only: numbering them in one partition is cheap.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """For each group the first ``k`` rows in ``order``, with a 1-based ``rank_col``."""
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")
    w = Window.partitionBy(*group).orderBy(*_sort_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
