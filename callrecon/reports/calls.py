"""Reports over the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.config import REPORTING
from callrecon.functions.text import digits_only, split_name
from callrecon.operators.order import running_within
from callrecon.plans import calls as plan
from callrecon.sources.tables import Sources, read_table


def calls_matched_to_verifications(spark: SparkSession, folder: str) -> DataFrame:
    """Every recent call paired with each sales verification on the raw phone text."""
    return plan.calls_matched(
        read_table(spark, folder, "calls_report_accumulated"), read_table(spark, folder, "sales_verification"), REPORTING
    )


def latest_call_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latest call per cleaned phone since the cutoff, with the verification's fields."""
    return plan.latest_call_report(
        read_table(spark, folder, "calls_report_accumulated"), read_table(spark, folder, "sales_verification"), REPORTING
    )


def verification_and_call_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales verification rows followed by latest call rows, by column name."""
    src = Sources.from_folder(spark, folder)
    return plan.verification_and_call_rows(src.calls, src.verifications, REPORTING)


def caller_name_split(spark: SparkSession, folder: str) -> DataFrame:
    """Caller names split into first and last name at the first space."""
    calls = read_table(spark, folder, "calls_report_accumulated")
    first, last = split_name("name")
    return calls.select("id", "name", first.alias("first_name"), last.alias("last_name"))


def calls_per_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Call volume and time range per cleaned phone (copies of a call count once)."""
    calls = read_table(spark, folder, "calls_report_accumulated")
    return calls.groupBy(digits_only("phone").alias("phone")).agg(
        F.count_distinct("id").alias("calls"),
        F.min("created_at").alias("first_created_at"),
        F.max("updated_at").alias("last_updated_at"),
    )


def daily_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct calls and distinct non-empty called phones per calendar day."""
    calls = read_table(spark, folder, "calls_report_accumulated")
    digits = digits_only("phone")
    return calls.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_distinct("id").alias("calls"),
        F.count_distinct(F.when(digits != "", digits)).alias("phones"),
    )


def late_call_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Calls updated more than seven days after creation."""
    calls = read_table(spark, folder, "calls_report_accumulated")
    late = calls.filter(F.col("updated_at") > F.col("created_at") + F.expr("INTERVAL 7 DAYS"))
    lag = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at")) / F.lit(86_400_000_000.0)
    return late.dropDuplicates(["id"]).select("id", "created_at", "updated_at", lag.alias("lag_days"))


def unmatched_calls_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Recent calls the raw-text match misses but a digits-only match would find."""
    calls = plan.recent_calls(read_table(spark, folder, "calls_report_accumulated"), REPORTING)
    ver = plan.sales_verifications(read_table(spark, folder, "sales_verification"), REPORTING)
    raw = ver.select(F.col("main_contact").alias("__raw")).filter(F.col("__raw").isNotNull()).distinct()
    digit_keys = ver.select(digits_only("main_contact").alias("__d")).filter(F.col("__d") != "").distinct()
    c = calls.select(F.col("id").alias("call_id"), "phone").dropDuplicates(["call_id"])
    missed = c.join(raw, c["phone"] == raw["__raw"], "left_anti").withColumn("digits", digits_only("phone"))
    missed = missed.filter(F.col("digits") != "")
    return missed.join(digit_keys, missed["digits"] == digit_keys["__d"], "left_semi").select("call_id", "phone", "digits")


def call_attempts_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales verification's recorded call attempts beside the calls that the log holds for it.

    A call belongs to its phone's latest verification up to then.  Numbering a
    phone's verifications along its timeline tells which one that is, so calls
    are never paired with verifications.
    """
    rows = plan.sales_verification_rows(read_table(spark, folder, "sales_verification"), REPORTING).select(
        F.col("id").alias("verification_id"),
        F.col("main_contact").alias("phone"),
        "cx_agent",
        F.col("call_attempts").cast("bigint").alias("recorded_attempts"),
        "created_at",
    )
    calls = read_table(spark, folder, "calls_report_accumulated").dropDuplicates(["id"])
    # A call at the very moment of a verification belongs to it, so it comes after it.
    events = rows.select("phone", F.col("created_at").alias("at"), F.lit(0).alias("is_call"), F.col("verification_id").alias("id")).union(
        calls.select(digits_only("phone"), "created_at", F.lit(1), "id")
    )
    events = events.where(F.col("phone") != "").withColumn("opens", 1 - F.col("is_call"))
    placed = running_within(events, "phone", ["at", "is_call", "id"], total="opens", last="at")
    called = F.when(F.col("is_call") == 1, F.col("at"))
    logged = (
        placed.groupBy("phone", (F.col("total_before") + F.col("opens")).alias("turn"))
        .agg(
            F.max(F.when(F.col("is_call") == 0, F.col("id"))).alias("verification_id"),
            F.count(called).alias("calls"),
            F.min(called).alias("first_call_at"),
            F.max(called).alias("last_call_at"),
        )
        .where(F.col("verification_id").isNotNull())
        .drop("phone", "turn")
    )
    out = rows.join(logged, "verification_id", "left").withColumn("logged_calls", F.coalesce("calls", F.lit(0)).cast("bigint"))
    difference = (F.col("logged_calls") - F.col("recorded_attempts")).alias("difference")
    return out.select("verification_id", "phone", "cx_agent", "recorded_attempts", "logged_calls", difference, "first_call_at", "last_call_at")
