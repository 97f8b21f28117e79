"""Per-round logs for iterative graph jobs.

An iterative job (breadth-first search, shortest paths) writes what changed in
each round to ``<log_dir>/round=NNNNNN`` as parquet.  That written table cuts
the plan's lineage every round, survives executor loss, and lets a stopped
run resume from its last finished round: a round counts as finished once its
folder has Spark's ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession


class RoundLog:
    def __init__(self, spark: SparkSession, log_dir: str, schema: str | None = None):
        self.spark = spark
        self.dir = log_dir.rstrip("/")
        self.schema = schema

    def _reader(self):
        reader = self.spark.read
        return reader.schema(self.schema) if self.schema else reader

    def _path(self, r: int) -> str:
        return f"{self.dir}/round={r:06d}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def write(self, r: int, df: DataFrame, **metrics) -> DataFrame | tuple[DataFrame, dict]:
        """Write round ``r`` (replacing an unfinished attempt) and return it as read back.

        Keyword ``metrics`` (name -> aggregate column) are observed while the
        round is written, so counts come back without a second job; the call
        then returns ``(frame, values)``.
        """
        path = self._path(r)
        if metrics:
            obs = Observation(f"round-{r}")
            df = df.observe(obs, *[col.alias(name) for name, col in metrics.items()])
            df.write.mode("overwrite").parquet(path)
            return self._reader().parquet(path), obs.get
        df.write.mode("overwrite").parquet(path)
        return self._reader().parquet(path)

    def read(self, r: int) -> DataFrame:
        return self._reader().parquet(self._path(r))

    def finished_rounds(self) -> list[int]:
        """Rounds whose folder carries the ``_SUCCESS`` marker, ascending."""
        fs, root = self._fs(self.dir)
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("round="):
                marker = self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    done.append(int(name.split("=", 1)[1]))
        return sorted(done)

    def last_finished(self) -> int | None:
        rounds = self.finished_rounds()
        # Rounds are written in order; a gap means a later round is stale.
        last = None
        for expected, r in enumerate(rounds):
            if r != expected:
                break
            last = r
        return last

    def read_all(self, upto: int | None = None) -> DataFrame:
        """All rounds up to ``upto`` (inclusive), as one DataFrame."""
        last = self.last_finished() if upto is None else upto
        paths = [self._path(r) for r in range(0, (last if last is not None else -1) + 1)]
        if not paths:
            raise FileNotFoundError(f"no finished round in {self.dir}")
        return self._reader().parquet(*paths)
