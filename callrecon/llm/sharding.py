"""Assign documents to shards of near-equal bytes through fixed virtual slots.

A hash puts each document into one of a few thousand slots for good.  A small
versioned map says which shard each slot belongs to.  Rebalancing edits the
map: it moves as few slots as even out the bytes, so most documents stay where
they are, and older versions remain readable.

Only sizes per slot reach the driver, one row per slot however large the data.

Defined results: a null text is empty; a document's size is its UTF-8 bytes
plus one; repeated rows are
spread over the slots; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callrecon.sources.lake import reliable_checkpoint

SLOTS = 4096
#: Repeats of one row that are numbered in one array.
REPEATS_AT_ONCE = 4096
MAP_SCHEMA = "virtual_slot int, shard int"


def virtual_slot(document: Column, repeat: Column, slots: int = SLOTS) -> Column:
    """The slot of a document by the hash of its key and text; each further ``repeat`` of it has a slot of its own."""
    return F.pmod(F.when(repeat == 0, document).otherwise(F.xxhash64(document, repeat)), F.lit(slots)).cast("int")


def sized(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """The key, ``size``, ``text_crc32`` and ``virtual_slot`` of each document."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        key, (F.octet_length(content) + 1).cast("bigint").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(key, text).alias("__document"),
    )
    # Repeats are counted, not gathered, and numbered from 0.
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__rows"))
    last = F.col("__rows") - 1
    parts = counted.withColumn("__first", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(REPEATS_AT_ONCE).cast("bigint"))))
    numbered = parts.withColumn("__repeat", F.explode(F.sequence("__first", F.least(last, F.col("__first") + (REPEATS_AT_ONCE - 1)))))
    return numbered.select(key, "size", "text_crc32", virtual_slot(F.col("__document"), F.col("__repeat"), slots).alias("virtual_slot"))


def balanced_map(sizes: dict[int, int], shards: int, previous: dict[int, int] | None = None, slots: int = SLOTS) -> dict[int, int]:
    """Slot to shard, bytes near equal.

    Without a previous map the largest slots are dealt first, each to the
    emptiest shard.  Otherwise slots leave shards that are gone, and then the
    fullest shard for the emptiest one, as long as that evens them out.
    """
    assigned = {s: shard for s, shard in (previous or {}).items() if shard < shards}
    filled = [0] * shards
    for s, shard in assigned.items():
        filled[shard] += sizes.get(s, 0)
    emptiest = [(filled[shard], shard) for shard in range(shards)]
    heapify(emptiest)
    for s in sorted(set(range(slots)) - assigned.keys(), key=lambda s: (-sizes.get(s, 0), s)):
        size, shard = emptiest[0]
        assigned[s] = shard
        filled[shard] = size + sizes.get(s, 0)
        heapreplace(emptiest, (filled[shard], shard))
    while True:
        full, empty = max(range(shards), key=filled.__getitem__), min(range(shards), key=filled.__getitem__)
        gap = filled[full] - filled[empty]
        movable = [s for s, shard in assigned.items() if shard == full and 0 < sizes.get(s, 0) < gap]
        if not movable:
            return assigned
        s = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        assigned[s] = empty
        filled[full] -= sizes[s]
        filled[empty] += sizes[s]


def save_map(spark: SparkSession, folder: str, version: int, slot_map: dict[int, int]) -> None:
    """Write one version of the map; an existing version is an error, never overwritten."""
    rows = spark.createDataFrame(sorted(slot_map.items()), MAP_SCHEMA)
    rows.coalesce(1).write.mode("error").parquet(os.path.join(folder, f"version={version}"))


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(os.path.join(folder, f"version={version}"))


def sharded(docs: DataFrame, shards: int, folder: str, version: int = 1, key: str = "doc_id") -> DataFrame:
    """``sized`` documents with their ``shard`` and ``slot``, the place there, gapless from 0.

    The map is written to ``folder`` as ``version``; it starts from the version before, if that is above 0.
    """
    spark = docs.sparkSession
    rows = reliable_checkpoint(sized(docs, key))
    by_slot = {r["virtual_slot"]: r for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    previous = {r["virtual_slot"]: r["shard"] for r in load_map(spark, folder, version - 1).collect()} if version > 1 else None
    slot_map = balanced_map({s: r["size"] for s, r in by_slot.items()}, shards, previous)
    save_map(spark, folder, version, slot_map)
    # Where each slot's documents begin inside its shard.
    begins, filled = [], [0] * shards
    for s in sorted(by_slot):
        begins.append((s, slot_map[s], filled[slot_map[s]]))
        filled[slot_map[s]] += by_slot[s]["rows"]
    places = spark.createDataFrame(begins, "virtual_slot int, shard int, begin long")
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, "text_crc32", "size")) - 1
    # One row per slot at most, so broadcasting it is safe at any size of the data.
    return rows.withColumn("inside", inside).join(F.broadcast(places), "virtual_slot").select(
        key, "size", "text_crc32", "virtual_slot", "shard", (F.col("begin") + F.col("inside")).alias("slot")
    )
