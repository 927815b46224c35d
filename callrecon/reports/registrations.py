"""Reports over product registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.config import REPORTING, RunConfig
from callrecon.functions.text import digits_only, normalize_status, recorded_serial, sheet_serial
from callrecon.operators.columns import in_enough_tasks
from callrecon.operators.order import running_within
from callrecon.operators.reshape import flatten_checklist
from callrecon.operators.similar import one_edit_apart
from callrecon.plans.calls import sales_verifications
from callrecon.plans.sheet import registration_per_phone
from callrecon.sources.lake import reliable_checkpoint
from callrecon.sources.tables import read_table


def registration_lookup_per_phone(spark: SparkSession, folder: str) -> DataFrame:
    """One registration per raw phone: the highest id's survey id, serial and team leader."""
    return registration_per_phone(read_table(spark, folder, "registrations_surveys"))


def registration_serial_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw phones whose registrations hold two or more different serials."""
    r = read_table(spark, folder, "registrations_surveys").filter(F.col("main_contact").isNotNull())
    g = r.groupBy(F.col("main_contact").alias("phone")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct("sn_mod").alias("distinct_serials"),
        F.max_by("sn_mod", "id").alias("latest_serial"),
    )
    return g.filter(F.col("distinct_serials") >= 2)


def serial_shared_across_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned registered serials claimed by two or more cleaned phones."""
    r = read_table(spark, folder, "registrations_surveys").select(
        F.upper(recorded_serial("sn_mod")).alias("serial"), digits_only("main_contact").alias("phone")
    )
    r = r.filter((F.col("serial") != "") & (F.col("phone") != ""))
    g = r.groupBy("serial").agg(F.count_distinct("phone").alias("phones"), F.count(F.lit(1)).alias("registrations"))
    return g.filter(F.col("phones") >= 2)


def noted_serials(verifications: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """(verification_id, serial): each serial that the agent noted in a sales verification's checklist."""
    rows = in_enough_tasks(sales_verifications(verifications, cfg).select("id", "metadata"))
    flat = flatten_checklist(rows, "metadata", ["serial_number"])
    cleaned = sheet_serial("checklist_serial_number_updated_to", cfg.blocked_serial_keywords)
    return flat.select(F.col("id").alias("verification_id"), F.explode(F.split(cleaned, " ")).alias("serial")).distinct()


def serial_typo_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Noted serials that match no registration but miss a registered serial by one character."""
    shortest = REPORTING.min_serial_length
    registered = read_table(spark, folder, "registrations_surveys").select(F.upper(recorded_serial("sn_mod")).alias("serial"))
    registered = registered.where(F.length("serial") >= shortest).distinct()
    noted = reliable_checkpoint(noted_serials(read_table(spark, folder, "sales_verification")).where(F.length("serial") >= shortest))
    unknown = noted.select("serial").distinct().join(registered, "serial", "left_anti")
    pairs = one_edit_apart(unknown, registered).toDF("serial", "registered_serial")
    return noted.join(pairs, "serial").select("verification_id", "serial", "registered_serial")


def registration_verification_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered sale with its verifications and the calls to its phone since.

    Calls since a registration are the phone's calls less those before it, which a
    running total over both gives without pairing them.
    """
    registrations = read_table(spark, folder, "registrations_surveys").select(
        F.col("id").alias("registration_id"), digits_only("main_contact").alias("phone"), F.col("created_at").alias("registered_at")
    )
    calls = read_table(spark, folder, "calls_report_accumulated").select("id", digits_only("phone").alias("phone"), "created_at")
    calls = calls.where(F.col("phone") != "").dropDuplicates(["id"])
    known = registrations.where(F.col("phone") != "")
    # A call at the very moment of the registration counts, so it comes after it.
    events = known.select("phone", F.col("registered_at").alias("at"), F.lit(0).alias("is_call"), F.col("registration_id").alias("id")).union(
        calls.select("phone", "created_at", F.lit(1), "id")
    )
    before = running_within(events, "phone", ["at", "is_call", "id"], total="is_call", last="at").where("is_call = 0")
    per_phone = calls.groupBy("phone").agg(F.count(F.lit(1)).alias("all_calls"), F.max("created_at").alias("last_call"))
    since = before.join(per_phone, "phone").select(
        F.col("id").alias("registration_id"), (F.col("all_calls") - F.col("total_before")).alias("calls"), F.col("last_call")
    )
    order = F.struct(F.col("updated_at").isNotNull(), "updated_at", "id")
    verified = (
        sales_verifications(read_table(spark, folder, "sales_verification"), REPORTING)
        .groupBy(F.col("survey_id").alias("registration_id"))
        .agg(
            F.count(F.lit(1)).alias("verifications"),
            F.min("created_at").alias("first_verification_at"),
            F.max_by(F.struct(normalize_status("recent_disposition", REPORTING.status_recodes).alias("status")), order)["status"].alias("latest_status"),
        )
    )
    out = registrations.join(verified, "registration_id", "left").join(since, "registration_id", "left")
    called = F.coalesce("calls", F.lit(0))
    return out.select(
        "registration_id",
        "phone",
        "registered_at",
        F.coalesce("verifications", F.lit(0)).alias("verifications"),
        "first_verification_at",
        "latest_status",
        called.alias("calls"),
        F.when(called > 0, F.col("last_call")).alias("last_call_at"),
    )
