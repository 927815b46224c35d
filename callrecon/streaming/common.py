"""Stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.operators.keys import latest_per_key
from callrecon.sources import schemas
from callrecon.sources.publish import committed_versions

BATCH, CHANGES, TABLES = "batch_id", "changes", "tables"
#: Batches of changes that are merged into a new table at a time.
BATCHES_TOGETHER = 10


def stream_table(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of its files, with the declared schema.

    The table may be a folder of Parquet files (new files are picked up as
    they land) or a single file.
    """
    path = os.path.join(folder, f"{table}.parquet")
    reader = spark.readStream.schema(schemas.SOURCES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs_dir = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(fs_dir).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def batch_writer(target: str, key: list[str], together: int = BATCHES_TOGETHER):
    """foreachBatch function that keeps the newest row per ``key`` in ``target``.

    Each micro-batch is written as changes.  Every ``together``-th one also merges
    the changes since the last table into a new table, so that readers and later
    batches never go back further than that.  A replayed batch overwrites its own
    folders, so the output is exactly once even when a batch runs again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(target, CHANGES, f"{BATCH}={batch_id}"))
        if (batch_id + 1) % together == 0:
            merged = current_rows(batch.sparkSession, target, key, before_table=batch_id)
            merged.write.mode("overwrite").parquet(os.path.join(target, TABLES, f"{BATCH}={batch_id}"))

    return write


def run_to_completion(query_builder, checkpoint: str):
    """Start a streaming query that processes everything available, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def current_rows(spark: SparkSession, target: str, key: list[str], before_table: int | None = None) -> DataFrame:
    """The newest row per key: the last table (before ``before_table``) and the changes since."""

    def batches(part: str) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in committed_versions(spark, os.path.join(target, part)))

    tables = [n for n in batches(TABLES) if before_table is None or n < before_table]
    since = [n for n in batches(CHANGES) if not tables or n > tables[-1]]
    read = [(TABLES, n) for n in tables[-1:]] + [(CHANGES, n) for n in since]
    if not read:
        raise FileNotFoundError(f"no batch under {target}")
    rows = [spark.read.parquet(os.path.join(target, part, f"{BATCH}={n}")).withColumn(BATCH, F.lit(n)) for part, n in read]
    return latest_per_key(reduce(DataFrame.unionByName, rows), key, [F.desc(BATCH)]).drop(BATCH)
