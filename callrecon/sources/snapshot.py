"""Copying the run's source tables whole into the lake as fixed inputs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.sources.publish import publish, read_version


def snapshot_tables(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    tables: Iterable[str],
    target_root: str,
    key: str,
) -> DataFrame:
    """Publish each table whole under ``target_root/<table>``; one row per table with its row count.

    ``read`` returns a table with its declared schema (from Parquet, or from
    JDBC split by id range).  The counts are taken from the written
    snapshots, so they prove what was stored.
    """
    counts = []
    for t in tables:
        written = publish(read(t), os.path.join(target_root, t), key)
        counts.append(read_version(spark, written).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
