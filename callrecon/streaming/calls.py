"""Streaming call de-duplication and the streaming latest-call report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.config import REPORTING, RunConfig
from callrecon.functions.text import digits_only, split_name
from callrecon.operators.keys import latest_per_key
from callrecon.plans.calls import REPORT_COLUMNS, recent_calls, sales_verifications
from callrecon.sources.lake import reliable_checkpoint
from callrecon.sources.tables import read_table
from callrecon.streaming.common import batch_writer, current_rows, run_to_completion, stream_table


def dedup_calls(calls: DataFrame) -> DataFrame:
    """Drop re-synced copies: the first row of each call id passes, later copies do not.

    The state keeps every id seen, so an id is never emitted twice, across
    restarts too.
    """
    return calls.dropDuplicates(["id"])


def run_calls_dedup(spark: SparkSession, folder: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> str:
    """De-duplicate the call stream into a Parquet table at ``target``."""
    calls = stream_table(spark, folder, "calls_report_accumulated", max_files_per_trigger)
    writer = dedup_calls(calls).writeStream.format("parquet").option("path", target).outputMode("append")
    run_to_completion(writer, checkpoint)
    return target


# Ordering of candidate pairs: newest call update (NULL only when no
# other), then call id, then verification id.
def _pair_order():
    return F.struct(
        F.col("updated_at").isNotNull().alias("has_update"),
        F.col("updated_at").alias("updated_at"),
        F.col("id").alias("id"),
        F.col("verification_id").alias("verification_id"),
    )


def latest_call_updates(calls: DataFrame, verifications: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Streaming aggregation: per cleaned phone, the best (call, verification) pair so far.

    Calls are joined to the static verifications cut to the highest id per
    raw phone (within one raw phone that verification always wins the
    tie-break); the state keeps one row per cleaned phone.
    """
    best_ver = latest_per_key(
        sales_verifications(verifications, cfg).filter(F.col("main_contact").isNotNull()), "main_contact", [F.desc("id")]
    )
    # Stored once, instead of found again for every batch.
    best_ver = reliable_checkpoint(best_ver)
    c = recent_calls(calls, cfg).filter(F.col("phone").isNotNull()).alias("c")
    p = best_ver.alias("p")
    pairs = c.join(p, F.col("c.phone") == F.col("p.main_contact"), "inner")
    first, last = split_name(F.col("c.name"))
    own = {
        "id": F.col("c.id"),
        "main_contact": digits_only(F.col("c.phone")),
        "updated_at": F.col("c.updated_at"),
        "first_name": first,
        "last_name": last,
    }
    cols = [own[n].alias(n) if n in own else F.col(f"p.{n}").alias(n) for n in REPORT_COLUMNS]
    rows = pairs.select(*cols, F.lit(cfg.call_label).alias("source_callsheet"), F.col("p.id").alias("verification_id"))
    value_cols = [c for c in rows.columns if c != "main_contact"]
    best = rows.groupBy("main_contact").agg(F.max_by(F.struct(*value_cols), _pair_order()).alias("__best"))
    return best.select("main_contact", *[F.col("__best")[c].alias(c) for c in value_cols])


def run_latest_call_report(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    cfg: RunConfig = REPORTING,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the latest-call report current from the call stream; returns the report."""
    calls = stream_table(spark, folder, "calls_report_accumulated", max_files_per_trigger)
    updates = latest_call_updates(calls, read_table(spark, folder, "sales_verification"), cfg)
    writer = updates.writeStream.outputMode("update").foreachBatch(batch_writer(target, ["main_contact"]))
    run_to_completion(writer, checkpoint)
    return current_rows(spark, target, ["main_contact"]).select(*REPORT_COLUMNS, "source_callsheet", "verification_id")


def stream_folders(root: str) -> tuple[str, str]:
    """(output, checkpoint) folders of one streaming job."""
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")
