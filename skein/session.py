"""Session helpers: shared folders for checkpoints and job state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row count up to which a side of a join may be broadcast.  Every call site
# that broadcasts first counts the side (or knows its size from an earlier
# count) and falls back to a shuffle join above this bound.
BROADCAST_MAX_ROWS = 2_000_000


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    Jobs write round state, lineage cuts and stream checkpoints below it.  The
    cluster names this folder; the library never picks a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whichever store it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared root when the context has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """``side`` marked for broadcast if its rows, which are counted, allow that.

    For narrow tables, such as ids; with more rows the join shuffles.
    """
    return F.broadcast(side) if side.count() <= BROADCAST_MAX_ROWS else side


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a plan is reused many times or grows across iterations; a
    reliable checkpoint survives executor loss, unlike a local one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Without a cached copy, writing the checkpoint would compute the plan a
    # second time.
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def materialize(df: DataFrame, prefix: str = "stage") -> DataFrame:
    """Write ``df`` as parquet to a fresh folder below the shared root and read it back.

    Cuts lineage like ``cut_lineage`` but with columnar files, which are much
    faster to write and read than serialized rows; use ``cut_lineage`` where
    the output partitioning must be kept.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, prefix)
    df.write.parquet(path)
    return spark.read.parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to ``path``, replacing what is there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitioned_copy(df: DataFrame, key: str, prefix: str = "partitioned") -> DataFrame:
    """``df`` written once to the shared folder, hash-partitioned on ``key`` and cached.

    Iterative jobs join the result against a small side every round: the
    cache keeps its partitioning (so a large side shuffles alone), and if an
    executor is lost its blocks are rebuilt from the written files, not from
    the original plan.  Call ``unpersist()`` when done.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    copy = materialize(df, prefix).repartition(parts, key).persist()
    copy.count()
    return copy


def table_path(tables_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
