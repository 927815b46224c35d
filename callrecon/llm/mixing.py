"""Mix sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order.  A document's virtual
finish time is the number of its source's words up to and including it,
divided by the source's target; a source that may repeat queues again behind
itself.  All queues are merged in order of virtual time and the merged queue
is cut where the total budget is spent, so every source has then sent close
to its target.

No queue is ever sorted in one task: running sums are taken over thousands of
hash ranges per source, and the merged queue is cut by totals per range of
virtual time, ever finer ones, before the few rows around the cut are sorted.

Defined results: a null text has no words; a null source is a source of its
own, ordered last; documents without words are never taken; repeated rows
queue once each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callrecon.llm.words import word_count
from callrecon.sources.lake import reliable_checkpoint

WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and how often a text may occur in it.
BUDGET_SHARE = 1.5
REPEATS = 2
RANGE_BITS = 12
#: Rows of the merged queue that are sorted in one task to find where the budget ends.
SORTED_AT_ONCE = 50_000


def target_sizes(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = BUDGET_SHARE, repeats: int = REPEATS) -> DataFrame:
    """(source, source_size, target) from one (source, source_size) row per source.

    Sources in order take the weights in turn.  No target exceeds ``repeats``
    times its source; what a source cannot take goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    most = F.col("source_size") * F.lit(repeats)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)).withColumn("most", most)
    # From the source that fills up first: the level its successors share once it and all before it are full.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        / F.sum("weight").over(onward),
    ).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # Past the first source that does not fill up, levels only fall.
    shared = F.max(F.when(~F.col("full"), F.col("level")))
    return levels.withColumn("shared", shared.over(everything)).select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("shared") * F.col("weight")).alias("target"),
    )


def queue_place(key: str = "doc_id", text: str = "text") -> Column:
    """A document's place in its source's shuffled queue, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text), F.lit("mix")), 1)


def mixed(docs: DataFrame, share: float = BUDGET_SHARE, repeats: int = REPEATS, weights: Sequence[float] = WEIGHTS, key: str = "doc_id") -> DataFrame:
    """One row per document: the key, ``size`` in words, its ``source``,
    ``source_size``, ``target``, ``place`` in the source's queue, ``copies``
    the mix takes, ``taken`` words (copies times size) and the
    ``virtual_finish`` time of the first copy.
    """
    rows = reliable_checkpoint(
        docs.select(F.col(key), "source", word_count(F.col("text")).alias("size"), queue_place(key).alias("place"))
    ).withColumn("range", F.shiftright("place", 63 - RANGE_BITS))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = target_sizes(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, repeats)
    starts = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "range_size")
    s = starts.select(F.col("source").alias("of"), F.col("range").alias("in_range"), "start", "source_size", "target")
    so_far = Window.partitionBy("source", "range").orderBy("place", key).rowsBetween(Window.unboundedPreceding, 0)
    queued = reliable_checkpoint(
        rows.join(s, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
        .withColumn("sent", F.col("start") + F.sum("size").over(so_far))
        .drop("of", "in_range", "range", "start")
    )
    finish = [(F.lit(n) * F.col("source_size") + F.col("sent")) / F.nullif(F.col("target"), F.lit(0.0)) for n in range(repeats)]
    cut = _cut(queued.select("size", F.explode(F.array(*finish)).alias("finish")).where("size > 0"), share, repeats)
    copies = sum((F.coalesce(f <= F.lit(cut), F.lit(False)).cast("int") for f in finish), F.lit(0))
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return queued.select(
        key, "size", "source", "source_size", "target", "place",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"), finish[0].alias("virtual_finish"),
    )


def _cut(queue: DataFrame, share: float, repeats: int) -> float:
    """The virtual time up to which the merged queue's words fit the budget.

    Words are summed per range of virtual time, then again inside the range
    where the budget runs out, until few enough rows are left there to sort.
    """
    totals = [F.sum("size").alias("words"), F.min("finish").alias("first"), F.max("finish").alias("last"), F.count("*").alias("rows")]
    at = queue.agg(*totals).first()
    budget, spent, fits = (at["words"] or 0) * share / repeats, 0, -1.0
    while at["rows"] > SORTED_AT_ONCE and at["first"] < at["last"]:
        inside = queue.where(F.col("finish").between(at["first"], at["last"]))
        time_range = F.floor((F.col("finish") - at["first"]) / (at["last"] - at["first"]) * (1 << RANGE_BITS))
        for at in inside.groupBy(time_range.alias("time_range")).agg(*totals).orderBy("time_range").collect():
            if spent + at["words"] > budget:
                break
            spent, fits = spent + at["words"], at["last"]
        else:
            return fits
    last = (
        queue.where(F.col("finish").between(at["first"], at["last"]))
        .groupBy("finish")
        .agg(F.sum("size").alias("words"))
        .withColumn("spent", F.lit(spent) + F.sum("words").over(Window.orderBy("finish")))
        .where(F.col("spent") <= budget)
        .agg(F.max("finish"))
        .first()[0]
    )
    return fits if last is None else last


def mixed_rows(docs: DataFrame, share: float = BUDGET_SHARE, repeats: int = REPEATS, weights: Sequence[float] = WEIGHTS, key: str = "doc_id") -> DataFrame:
    """The documents of the mix, whole and with all their columns, each as often as the mix takes it.

    Within a source the mix takes the front of the queue, so one last place per
    source and copy describes it; texts are filtered where they are read.
    """
    taken = mixed(docs, share, repeats, weights, key)
    last = [F.max(F.when(F.col("copies") > n, F.col("place"))).alias(f"last_{n}") for n in range(repeats)]
    ends = taken.groupBy(F.col("source").alias("mix_source")).agg(F.struct(*last).alias("mix_last"))
    fits = [F.coalesce(queue_place(key) <= F.col(f"mix_last.last_{n}"), F.lit(False)).cast("int") for n in range(repeats)]
    copies = F.when(word_count(F.col("text")) > 0, sum(fits, F.lit(0))).otherwise(0)
    chosen = docs.join(ends, docs["source"].eqNullSafe(F.col("mix_source"))).withColumn("mix_copies", copies)
    return chosen.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies")))).select(*[docs[c] for c in docs.columns])
