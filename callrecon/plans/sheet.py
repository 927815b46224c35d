"""The master call sheet: legacy sheet rows plus the current detail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callrecon.config import REPORTING, SHEET_COLUMNS, RunConfig
from callrecon.functions.dates import parse_ts, to_day
from callrecon.functions.numbers import default_missing
from callrecon.functions.text import (
    digits_only,
    full_name,
    normalize_status,
    recorded_serial,
    sheet_serial,
)
from callrecon.operators.columns import require_columns, stamp
from callrecon.operators.keys import fill_from_lookup, last_per_key, lookup
from callrecon.operators.validate import match_flag, max_length, valid_format_flag

SHEET_OUTPUT_COLUMNS = SHEET_COLUMNS + ("sn_match", "valid_sn_cc", "process_date", "survey_id")

# Column the published sheet is laid out by: rows from the history and rows
# from the detail land in separate folders, so a refresh that replaces the
# latter reads only the former, whatever their source label says.
ORIGIN, FROM_HISTORY, FROM_DETAIL = "row_origin", "history", "detail"


def sheet_schema(with_origin: bool = False):
    """Schema of the master call sheet, for reading a published copy back."""
    from pyspark.sql import types as T

    types = {"sn_match": T.BooleanType(), "valid_sn_cc": T.BooleanType(), "process_date": T.DateType(),
             "call_max_date": T.DateType(), "start_date": T.DateType(), "survey_id": T.LongType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in (*SHEET_OUTPUT_COLUMNS, *[ORIGIN] * with_origin)])


def _timestamp_text(c: str):
    return F.substring_index(F.col(c).cast("string"), ".", 1)


def detail_as_sheet_rows(detail: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Detail rows conformed to the sheet's 15 text columns."""
    sources = {
        "sn_mode": "sn_mod",
        "call_status": "recent_disposition",
        "sn_cc": "checklist_serial_number_updated_to",
        "cc_phone": "checklist_phone_updated_to",
        "cc_name": "checklist_customer_name_updated_to",
        "cc_alternative_phone": "checklist_alternative_phone_number_updated_to",
        "call_max_date": "last_call_time",
        "start_date": "start",
        "call_agent": "cx_agent",
        "call_attempts": "call_attempts",
        "primary_fuel": cfg.fuel_column,
        "country": "country",
        "source_callsheet": "source_callsheet",
        "phone": "phone",
    }
    require_columns(detail, ["first_name", "last_name", *sources.values()])
    cols = {"name": full_name("first_name", "last_name")}
    for dst, src in sources.items():
        if dst in ("call_max_date", "start_date"):
            cols[dst] = _timestamp_text(src)
        else:
            cols[dst] = F.col(src).cast("string")
    return detail.select([cols[c].alias(c) for c in SHEET_COLUMNS])


def registration_per_phone(registrations: DataFrame) -> DataFrame:
    """One registration per raw phone: survey id, serial and team leader of the highest id."""
    regs = registrations.filter(F.col("main_contact").isNotNull()).select(
        F.col("main_contact").alias("phone"), F.col("id").alias("survey_id"), "sn_mod", "team_leader"
    )
    return last_per_key(regs, "phone", ["survey_id", "sn_mod", "team_leader"], "survey_id")


def cleaned_sheet_rows(rows: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Statuses, serials and phone cleaned; start_date parsed (still a timestamp)."""
    return rows.select(
        F.col("name"),
        digits_only("phone").alias("phone"),
        recorded_serial("sn_mode").alias("sn_mode"),
        normalize_status("call_status", cfg.status_recodes).alias("call_status"),
        sheet_serial("sn_cc", cfg.blocked_serial_keywords).alias("sn_cc"),
        "cc_phone",
        "cc_name",
        "cc_alternative_phone",
        "call_max_date",
        parse_ts("start_date", cfg.date_formats).alias("start_date"),
        "call_agent",
        "call_attempts",
        "primary_fuel",
        "country",
        "source_callsheet",
        *[c for c in rows.columns if c == ORIGIN],
    )


def flag_rows(cleaned: DataFrame, longest_serial: int | None, cfg: RunConfig = REPORTING) -> DataFrame:
    """Add sn_match, valid_sn_cc and process_date."""
    flagged = cleaned.select(
        "*",
        match_flag("sn_mode", "sn_cc").alias("sn_match"),
        valid_format_flag("sn_cc", cfg.min_serial_length, longest_serial).alias("valid_sn_cc"),
    )
    return stamp(flagged, cfg.run_date)


def finish_sheet(flagged: DataFrame, registrations: DataFrame, cfg: RunConfig = REPORTING, backfill_serial: bool = False) -> DataFrame:
    """Distinct rows, registration survey id, dates and zero-defaulted attempts.

    With an origin column, a row of both origins counts as history.
    """
    origin = [c for c in flagged.columns if c == ORIGIN]
    values = [c for c in flagged.columns if c != ORIGIN]
    distinct = flagged.groupBy(*values).agg(F.max(ORIGIN).alias(ORIGIN)) if origin else flagged.dropDuplicates()
    regs = registration_per_phone(registrations)
    with_id = lookup(distinct, regs, ("phone", "phone"), "survey_id")
    if backfill_serial:
        with_id = fill_from_lookup(with_id, regs, ("phone", "phone"), "sn_mode", "sn_mod", blank_is_missing=True)
    out = with_id.select(
        *[
            to_day("call_max_date", cfg.date_formats).alias(c)
            if c == "call_max_date"
            else F.col(c).cast("date").alias(c)
            if c in ("start_date", "process_date")
            else default_missing("call_attempts", cfg.missing_attempt_tokens).alias(c)
            if c == "call_attempts"
            else F.col(c)
            for c in (*SHEET_OUTPUT_COLUMNS, *origin)
        ]
    )
    return out


def master_call_sheet(
    history: DataFrame,
    detail: DataFrame,
    registrations: DataFrame,
    cfg: RunConfig = REPORTING,
    backfill_serial: bool = False,
    with_origin: bool = False,
) -> DataFrame:
    """The second reporting table.

    History rows and conformed detail rows are appended; statuses, serials
    and phones cleaned; sn_match and valid_sn_cc flagged (the longest
    recorded serial over the whole union bounds valid length, found by one
    aggregate job); rows equal in all 18 columns collapse (start_date
    parsed, call_max_date and call_attempts still raw, so equal final rows
    may remain); the registration survey id is looked up by phone; dates
    are truncated and missing attempts become '0'.  ``with_origin`` adds the
    column that a published sheet is laid out by.
    """
    old, new = history.select(*SHEET_COLUMNS), detail_as_sheet_rows(detail, cfg)
    if with_origin:
        old, new = old.withColumn(ORIGIN, F.lit(FROM_HISTORY)), new.withColumn(ORIGIN, F.lit(FROM_DETAIL))
    union = old.unionByName(new)
    cleaned = cleaned_sheet_rows(union, cfg)
    longest = max_length(cleaned.select("sn_mode"), "sn_mode")
    return finish_sheet(flag_rows(cleaned, longest, cfg), registrations, cfg, backfill_serial)


def refresh_master_call_sheet(
    previous: DataFrame,
    detail: DataFrame,
    registrations: DataFrame,
    cfg: RunConfig = REPORTING,
) -> DataFrame:
    """Refresh a published sheet: keep its history rows, rebuild the detail-derived rows.

    Rows that came from the detail are dropped and rebuilt from the current
    one.  The kept history rows are already cleaned and
    de-duplicated; only what depends on the whole table or the run is
    recomputed for them: valid_sn_cc (the longest serial may have changed),
    process_date (this run's date) and survey_id (registrations may have
    changed).  The result equals a full rebuild over the same history.
    """
    kept = previous.filter(F.col(ORIGIN) == FROM_HISTORY)
    fresh = cleaned_sheet_rows(detail_as_sheet_rows(detail, cfg), cfg)
    lengths = kept.select(F.length("sn_mode").alias("n")).unionByName(fresh.select(F.length("sn_mode").alias("n")))
    longest = lengths.agg(F.max("n")).first()[0]
    new_rows = finish_sheet(flag_rows(fresh, longest, cfg), registrations, cfg)
    run_date = cfg.run_date
    process_date = (F.lit(run_date) if run_date is not None else F.current_date()).cast("date")
    regs = registration_per_phone(registrations)
    kept = lookup(kept.drop("survey_id"), regs, ("phone", "phone"), "survey_id")
    kept = kept.withColumn("valid_sn_cc", valid_format_flag("sn_cc", cfg.min_serial_length, longest)).withColumn(
        "process_date", process_date
    )
    new_rows = new_rows.withColumn(ORIGIN, F.lit(FROM_DETAIL))
    return kept.select(*SHEET_OUTPUT_COLUMNS, ORIGIN).unionByName(new_rows.select(*SHEET_OUTPUT_COLUMNS, ORIGIN))
