"""Global ordering with consecutive positions, without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one
task.  Instead the rows are range-partitioned by the sort order, sorted
within each partition and checkpointed (so the sampled range boundaries are
fixed); per-partition counts then give each partition its starting offset.
Only the per-partition counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callrecon.sources.lake import reliable_checkpoint


def numbered_in_order(df: DataFrame, order_by: Sequence[Column], position: str = "position") -> DataFrame:
    """``df`` in ``order_by`` order with a 1-based, gap-free ``position`` column.

    ``order_by`` must be a total order (end with a unique key) for the
    positions to be deterministic.  The result's partitions are in order, so
    reading it back partition by partition yields the sorted rows.
    """
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    staged = reliable_checkpoint(
        ranged.select("*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid"))
    )
    counts = {r["__pid"]: r["cnt"] for r in staged.groupBy("__pid").agg(F.count(F.lit(1)).alias("cnt")).collect()}
    offsets, total = {}, 0
    for pid in sorted(counts):
        offsets[pid] = total
        total += counts[pid]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else None
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    start = F.element_at(offset_map, F.col("__pid")) if offset_map is not None else F.lit(0)
    pos = (start + local + 1).cast("bigint")
    return staged.select(*df.columns, pos.alias(position))


def running_within(df: DataFrame, key: str, order_by: Sequence[str], total: str, last: str) -> DataFrame:
    """``df`` with what each row's key held before it: ``total_before`` and ``last_before``.

    These are the sum of column ``total`` and the value of ``last`` (which must not
    fall along the order) over the earlier rows of the key; 0 and NULL on its first
    row.  ``order_by`` must be a total order within a key.

    A key's rows may lie in several pieces of a global sort, each summed by a task
    of its own; one row per piece carries the sums on.  So a key with most of the
    rows is no task's burden.
    """
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    staged = reliable_checkpoint(df.repartitionByRange(n, key, *order_by).withColumn("__piece", F.spark_partition_id()))
    sums = staged.groupBy(key, "__piece").agg(F.sum(total).alias("t"), F.max(last).alias("l"))
    pieces = Window.partitionBy(key).orderBy("__piece")
    earlier = pieces.rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        F.col(key).alias("__key"), F.col("__piece").alias("__at"), F.sum("t").over(earlier).alias("__t"), F.lag("l").over(pieces).alias("__l")
    ).where(F.col("__t").isNotNull())
    own = Window.partitionBy(key, "__piece").orderBy(*order_by)
    rows = staged.select(
        "*", F.sum(total).over(own.rowsBetween(Window.unboundedPreceding, -1)).alias("__own"), F.lag(last).over(own).alias("__last")
    )
    joined = rows.join(carried, (F.col(key) == F.col("__key")) & (F.col("__piece") == F.col("__at")), "left")
    before = F.coalesce("__own", F.lit(0)) + F.coalesce("__t", F.lit(0))
    return joined.select(*df.columns, before.alias("total_before"), F.coalesce("__last", "__l").alias("last_before"))
