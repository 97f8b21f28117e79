"""Keyed result tables kept as plain parquet folders.

Two small, idempotent patterns cover the jobs that maintain results over time:

* ``LetterSummaryStore`` keeps one letter summary per loaded batch in a folder of
  its own; merging a batch again replaces it instead of counting it twice.
  Totals are the sum over batches.
* ``UpsertLog`` records keyed rows per micro-batch (one partition per batch
  id, overwritten on replay).  The current table is the latest version of
  each key; a ``deleted`` flag retracts a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class LetterSummaryStore:
    """Stored letter summaries (``letter, total_length, word_count``) keyed by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def merge(self, batch: str, stats: DataFrame) -> None:
        """Add the summary of the lines that ``batch`` names, in place of what the store has for that name."""
        stats.select("letter", "total_length", "word_count").write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def totals(self) -> DataFrame:
        stored = self.spark.read.parquet(self.path)
        return stored.groupBy("letter").agg(
            F.sum("total_length").cast("bigint").alias("total_length"),
            F.sum("word_count").cast("bigint").alias("word_count"))


class UpsertLog:
    """A keyed table written as one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def write(self, batch_id: int, rows: DataFrame, deleted: bool | None = None) -> None:
        """Record ``rows`` as the versions of their keys in ``batch_id`` (replay-safe)."""
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", F.lit(bool(deleted)))
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def exists(self) -> bool:
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def current(self, schema: str | None = None, before: int | None = None,
                only: DataFrame | None = None) -> DataFrame:
        """Latest non-deleted version of every key (empty when nothing was written).

        With ``before`` only batches with a smaller id count, which is what a
        replayed batch must see.  With ``only`` (a DataFrame of key columns)
        the log is narrowed to those keys before versions are compared.
        """
        if not self.exists():
            if schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], schema)
        log = self.spark.read.parquet(self.path)
        if before is not None:
            log = log.where(F.col("batch_id") < F.lit(int(before)))
        if only is not None:
            log = log.join(only.distinct(), list(only.columns), "left_semi")
        latest = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        newest = log.withColumn("_v", F.row_number().over(latest)).where("_v = 1")
        return newest.where(~F.col("deleted")).drop("_v", "deleted", "batch_id")
