"""Shared pieces of the streaming jobs.

Each streaming job reads a folder of arriving parquet files of delivered lines
(``line_id, file_name, line_no, line, loaded_at``), keeps its progress in a
checkpoint folder and writes its results below an output folder.  Results
that are updated over time are kept as ``UpsertLog`` tables, written per
micro-batch with ``foreachBatch`` and overwritten on replay, so a restart
from the checkpoint neither loses nor double-counts a line.

For large states configure the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``); the jobs do not change
session settings themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skein.session import fresh_folder, is_folder

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, loaded_at timestamp"


@dataclass
class StreamSource:
    """Where a stream reads from: a folder, optionally narrowed by a file glob.

    If the folder has a folder of exactly that name, as a table of many part
    files is, the stream reads the files in there.
    """

    folder: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema: str = LINE_SCHEMA) -> DataFrame:
        reader, folder, glob = spark.readStream.schema(schema), self.folder, self.file_glob
        if glob and is_folder(spark, f"{folder}/{glob}"):
            folder, glob = f"{folder}/{glob}", None
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(folder)


def table_source(tables_dir: str, table: str, source: StreamSource | None) -> StreamSource:
    """The given source, or the table's own file inside ``tables_dir``."""
    return source or StreamSource(tables_dir, f"{table}.parquet")


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_folder(spark, f"stream-{name}")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (resuming from ``checkpoint``)."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
