"""Declared schemas of the source tables.

Sources are read with these schemas instead of inferring them, so a changed
upstream type fails loudly at the scan instead of deep inside a job.
Timestamps are wall-clock values without a time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _TS, _D, _B = T.LongType(), T.StringType(), T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CALLS = _schema(("id", _L), ("name", _S), ("phone", _S), ("created_at", _TS), ("updated_at", _TS))

SALES_VERIFICATION = _schema(
    ("id", _L),
    ("main_contact", _S),
    ("verification_type", _S),
    ("survey_id", _L),
    ("country", _S),
    ("start", _TS),
    ("activator_label", _S),
    ("activator_id", _S),
    ("survey_region", _S),
    ("survey_channel", _S),
    ("sn_mod", _S),
    ("product_name", _S),
    ("first_name", _S),
    ("alternative_phone_label", _S),
    ("residence_level1", _S),
    ("residence_level2", _S),
    ("residence_level3", _S),
    ("preferred_language_to_be_called", _S),
    ("submission_time", _TS),
    ("territory_sales_manager", _S),
    ("team_leader", _S),
    ("processing_date", _D),
    ("created_at", _TS),
    ("call_attempts", _L),
    ("notes", _S),
    ("is_verified", _B),
    ("last_name", _S),
    ("cx_agent", _S),
    ("follow_up_agent", _S),
    ("preferred_time_to_be_called", _S),
    ("preferred_time_to_be_called_cx", _S),
    ("status", _S),
    ("last_call_time", _TS),
    ("recent_disposition", _S),
    ("priority", _S),
    ("biomass_prospect_delivery_date", _D),
    ("metadata", _S),
    ("updated_at", _TS),
)

CONTACTS = _schema(("id", _L), ("first_name", _S), ("last_name", _S), ("phone", _S), ("created_at", _TS))

SURVEYS = _schema(("id", _L), ("title", _S), ("country", _S), ("status", _S), ("created_at", _TS))

SURVEY_QUESTIONS = _schema(("id", _L), ("survey_id", _L), ("question", _S), ("topic", _S), ("status", _S))

SURVEY_RESPONSES = _schema(
    ("id", _L), ("survey_question_id", _L), ("contact_id", _L), ("answer", _S), ("created_at", _TS)
)

REGISTRATIONS = _schema(("id", _L), ("main_contact", _S), ("sn_mod", _S), ("team_leader", _S), ("created_at", _TS))

HISTORY = _schema(
    *[
        (n, _S)
        for n in (
            "name",
            "phone",
            "sn_mode",
            "call_status",
            "sn_cc",
            "cc_phone",
            "cc_name",
            "cc_alternative_phone",
            "call_max_date",
            "start_date",
            "call_agent",
            "call_attempts",
            "primary_fuel",
            "country",
            "source_callsheet",
        )
    ]
)

# Table name -> declared schema, for every source the run reads.
SOURCES = {
    "calls_report_accumulated": CALLS,
    "sales_verification": SALES_VERIFICATION,
    "contacts": CONTACTS,
    "surveys": SURVEYS,
    "survey_questions": SURVEY_QUESTIONS,
    "survey_responses": SURVEY_RESPONSES,
    "registrations_surveys": REGISTRATIONS,
    "historical_call_sheet": HISTORY,
}

# Columns that identify a row of each operational table (used to split
# parallel reads by id range).
ID_COLUMNS = {
    "calls_report_accumulated": "id",
    "sales_verification": "id",
    "contacts": "id",
    "surveys": "id",
    "survey_questions": "id",
    "survey_responses": "id",
    "registrations_surveys": "id",
}
