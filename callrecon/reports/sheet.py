"""Reports over the legacy call sheet, the verification detail and the master call sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.config import REPORTING, SHEET_COLUMNS
from callrecon.functions.dates import to_day
from callrecon.functions.numbers import default_missing, to_int
from callrecon.functions.text import normalize_status, recorded_serial, sheet_serial
from callrecon.operators.changes import changed_rows
from callrecon.operators.columns import to_text
from callrecon.operators.validate import match_flag, max_length, valid_format_flag
from callrecon.plans import detail as detail_plan
from callrecon.plans import sheet as plan
from callrecon.plans.run import sources_fingerprint
from callrecon.sources import publish as pub
from callrecon.sources.lake import reliable_checkpoint, run_folder
from callrecon.sources.tables import Sources, read_history, read_table

# Where the report of changes cuts: records created from here on are new since the version compared with.
PREVIOUS_RUN = "2025-07-01 00:00:00"


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_history(spark, folder)


def history_call_sheet_load(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy call sheet's 15 reporting columns as text; a missing column is an error."""
    return _history(spark, folder)


def history_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy sheet rows occurring more than once, with their number of copies."""
    h = _history(spark, folder)
    return h.groupBy(*SHEET_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def history_date_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct legacy date text with the calendar date it writes."""
    h = _history(spark, folder)
    raw = h.select(F.col("call_max_date").alias("raw_date")).unionByName(h.select(F.col("start_date").alias("raw_date"))).distinct()
    return raw.select("raw_date", to_day("raw_date", REPORTING.date_formats).alias("date"))


def call_attempts_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct attempt text as an integer and as the sheet's zero-defaulted text."""
    raw = _history(spark, folder).select(F.col("call_attempts").alias("raw_attempts")).distinct()
    return raw.select(
        "raw_attempts",
        to_int("raw_attempts").alias("attempts"),
        default_missing("raw_attempts", REPORTING.missing_attempt_tokens).alias("attempts_text"),
    )


def call_status_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct call outcome text (sheet and verifications) normalized."""
    h = _history(spark, folder).select(F.col("call_status").alias("raw_status"))
    v = read_table(spark, folder, "sales_verification").select(F.col("recent_disposition").alias("raw_status"))
    raw = h.unionByName(v).distinct()
    return raw.select("raw_status", normalize_status("raw_status", REPORTING.status_recodes).alias("call_status"))


def recorded_serial_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct recorded serial (sheet and verifications) with its suffix cut."""
    h = _history(spark, folder).select(F.col("sn_mode").alias("raw_serial"))
    v = read_table(spark, folder, "sales_verification").select(F.col("sn_mod").alias("raw_serial"))
    raw = h.unionByName(v).distinct()
    return raw.select("raw_serial", recorded_serial("raw_serial").alias("sn_mode"))


def serial_number_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct call-centre serial text as cleaned serial tokens."""
    raw = _history(spark, folder).select(F.col("sn_cc").alias("raw_sn_cc")).distinct()
    return raw.select("raw_sn_cc", sheet_serial("raw_sn_cc", REPORTING.blocked_serial_keywords).alias("sn_cc"))


def _cleaned_history_serials(spark: SparkSession, folder: str) -> DataFrame:
    h = _history(spark, folder)
    return h.select(
        recorded_serial("sn_mode").alias("sn_mode"), sheet_serial("sn_cc", REPORTING.blocked_serial_keywords).alias("sn_cc")
    )


def longest_recorded_serial(spark: SparkSession, folder: str) -> DataFrame:
    """The longest cleaned recorded serial of the legacy sheet."""
    s = _cleaned_history_serials(spark, folder)
    return s.agg(F.max(F.length("sn_mode")).cast("int").alias("max_length"))


def serial_match_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Match and validity flags of every legacy sheet row."""
    s = _cleaned_history_serials(spark, folder)
    longest = max_length(s, "sn_mode")
    return s.select(
        "sn_mode",
        "sn_cc",
        match_flag("sn_mode", "sn_cc").alias("sn_match"),
        valid_format_flag("sn_cc", REPORTING.min_serial_length, longest).alias("valid_sn_cc"),
    )


def verification_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The verification detail table: one row per customer phone."""
    return detail_plan.verification_detail(Sources.from_folder(spark, folder), REPORTING)


def verification_detail_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the detail of all records changes in the detail of those created before ``PREVIOUS_RUN``.

    Both versions read the same stored checklists, so documents are parsed once.
    """
    sources = Sources.from_folder(spark, folder)
    shape = detail_plan.detail_shape(sources, REPORTING)
    known = F.col("created_at") < F.lit(PREVIOUS_RUN).cast("timestamp_ntz")
    earlier = sources.replace(verifications=sources.verifications.where(known), calls=sources.calls.where(known))
    old, new = (detail_plan.verification_detail(s, REPORTING, shape) for s in (earlier, sources))
    return changed_rows(old, new, "phone")


def verification_detail_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """The verification detail with every column rendered as text."""
    return to_text(verification_detail(spark, folder))


def detail_as_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Verification detail rows conformed to the sheet's 15 text columns."""
    return plan.detail_as_sheet_rows(verification_detail(spark, folder), REPORTING)


def master_call_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The master call sheet over the sources, stamped with the reporting run date."""
    src = Sources.from_folder(spark, folder)
    # The sheet reads the detail twice (longest serial, then the rows), so it
    # is materialized once in shared storage instead of being rebuilt.
    detail = reliable_checkpoint(detail_plan.verification_detail(src, REPORTING))
    return plan.master_call_sheet(src.history, detail, src.registrations, REPORTING)


def master_call_sheet_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """The master call sheet published as an all-text table, read back from the lake.

    Each source folder has one such table; publishing replaces it whole, and
    readers see the previous one until the new one is complete.
    """
    target = run_folder(spark, "master_call_sheet_text_table", key=folder)
    key = pub.version_key(sources_fingerprint(spark, folder), REPORTING)
    path = pub.published(spark, target, key) or pub.publish_text_table(master_call_sheet(spark, folder), target, key)
    return pub.read_version(spark, path)


def master_call_sheet_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The master call sheet exported as headerless tab-separated files; returns their lines."""
    path = run_folder(spark, "master_call_sheet_tsv_export")
    sheet = master_call_sheet(spark, folder)
    pub.write_delimited(sheet, path)
    return pub.read_lines(spark, path, sheet.columns)


def verification_detail_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The verification detail exported as headerless tab-separated files; returns their lines."""
    path = run_folder(spark, "verification_detail_tsv_export")
    detail = verification_detail(spark, folder)
    pub.write_delimited(detail, path)
    return pub.read_lines(spark, path, detail.columns)


def _rates(sheet: DataFrame, key: str) -> DataFrame:
    g = sheet.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sn_match")).alias("matches"),
        F.count_if(F.col("valid_sn_cc")).alias("valid"),
    )
    return g.withColumn("match_rate", F.col("matches") / F.col("rows"))


def serial_match_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sheet rows whose serial matches, and rows with a valid serial, per country."""
    return _rates(master_call_sheet(spark, folder), "country")


def serial_match_rate_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sheet rows whose serial matches, and rows with a valid serial, per call agent."""
    return _rates(master_call_sheet(spark, folder), "call_agent")


def call_status_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows per (call agent, call status)."""
    return master_call_sheet(spark, folder).groupBy("call_agent", "call_status").agg(F.count(F.lit(1)).alias("rows"))


def sheet_phones_without_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows and distinct phones without a registration, per source sheet."""
    s = master_call_sheet(spark, folder).filter(F.col("survey_id").isNull())
    return s.groupBy("source_callsheet").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("phone").alias("phones"))


def fuel_use_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows per (standard country, household cooking fuel)."""
    d = verification_detail(spark, folder)
    return d.groupBy("country", F.col(REPORTING.fuel_column).alias("fuel")).agg(F.count(F.lit(1)).alias("phones"))


def sheet_rows_appended(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy sheet rows followed by conformed detail rows, before any cleaning."""
    from callrecon.operators.sets import append_conformed
    from callrecon.sources.schemas import HISTORY

    src = Sources.from_folder(spark, folder)
    conformed = plan.detail_as_sheet_rows(detail_plan.verification_detail(src, REPORTING), REPORTING)
    return append_conformed([src.history, conformed], HISTORY)
