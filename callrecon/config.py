"""Run parameters shared by every pipeline.

Every constant the jobs depend on lives here so a run can be reproduced or
re-targeted without touching code: the cutoff for recent records, which
verification type counts, which survey questions feed the answer table, the
country vocabulary, the serial keywords that mark placeholder entries and the
run date stamped on the master call sheet.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Whole-value recodes applied to the raw country text before it is trimmed
# and upper-cased (so they are case-sensitive).
COUNTRY_RECODES = {
    "Democratic Republic of Congo": "DRC",
    "COD": "DRC",
    "MDG": "MADAGASCAR",
}

# Standard country vocabulary: trimmed upper-case spelling -> standard name.
# Anything not listed maps to NULL.
COUNTRY_VOCABULARY = {
    "KEN": "KENYA",
    "KENYA": "KENYA",
    "DRC": "DRC",
    "MOZ": "MOZAMBIQUE",
    "MOZAMBIQUE": "MOZAMBIQUE",
    "MWI": "MALAWI",
    "MALAWI": "MALAWI",
    "NGA": "NIGERIA",
    "NIGERIA": "NIGERIA",
    "TANZANIA": "TANZANIA",
    "ZAMBIA": "ZAMBIA",
    "MADAGASCAR": "MADAGASCAR",
}

# Call outcome recodes applied after upper-casing and trimming.
STATUS_RECODES = {"VERIFIED": "FULLY VERIFIED"}

# A call-centre serial containing any of these words is a test or placeholder
# entry and is blanked.
BLOCKED_SERIAL_KEYWORDS = ("TEST", "FULLY VERIFIED", "DISTRITO", "NANDI", "SABON", "INCHWARA")

# Texts that stand for a missing call attempt count in the legacy sheet.
MISSING_ATTEMPT_TOKENS = ("<NA>", "nan", "None")

# Checklist items every detail row carries, in reporting order.
REQUIRED_CHECKLIST_ITEMS = ("serial_number", "phone", "customer_name", "alternative_phone_number")

# Optional checklist items known from the verification form, in form order;
# they get columns only when some document holds them.  Unknown item names
# found in documents follow in sorted order.
KNOWN_OPTIONAL_CHECKLIST_ITEMS = ("product_model", "delivery_location", "payment_plan")

# The fifteen reporting columns of the master call sheet, in order.
SHEET_COLUMNS = (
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


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one reconciliation run."""

    # Calls and contacts count only when created strictly after this instant.
    cutoff: str = "2025-01-01 00:00:00"
    # The verification type the reports keep (exact, case-sensitive).
    verification_type: str = "SALES_VERIFICATION"
    # Provenance labels written into source_callsheet.
    call_label: str = "call_disposition"
    verification_label: str = "sales_verification"
    # Survey questions feeding the wide answer table.
    question_id_range: tuple[int, int] = (59, 77)
    extra_question_ids: tuple[int, ...] = (92,)
    survey_ids: tuple[int, ...] = (8, 9)
    # The answer column that becomes primary_fuel on the call sheet.
    fuel_column: str = "what_fuel_do_you_use_most_in_your_household_to_cook_"
    country_recodes: dict = field(default_factory=lambda: dict(COUNTRY_RECODES))
    country_vocabulary: dict = field(default_factory=lambda: dict(COUNTRY_VOCABULARY))
    status_recodes: dict = field(default_factory=lambda: dict(STATUS_RECODES))
    blocked_serial_keywords: tuple[str, ...] = BLOCKED_SERIAL_KEYWORDS
    missing_attempt_tokens: tuple[str, ...] = MISSING_ATTEMPT_TOKENS
    required_checklist_items: tuple[str, ...] = REQUIRED_CHECKLIST_ITEMS
    known_optional_checklist_items: tuple[str, ...] = KNOWN_OPTIONAL_CHECKLIST_ITEMS
    # Shortest valid call-centre serial; the longest is the longest recorded serial.
    min_serial_length: int = 5
    # Extra date layouts accepted for legacy sheet dates besides ISO.
    date_formats: tuple[str, ...] = ("M/d/yyyy",)
    # Date stamped as process_date; None means the current date.
    run_date: dt.date | None = None
    # When a phone answers one question text more than once: "latest" keeps
    # the highest response id, "error" stops the run.
    on_duplicate_answer: str = "latest"

    def with_run_date(self, run_date: dt.date | str | None) -> "RunConfig":
        """Copy of this config stamped with ``run_date``."""
        if isinstance(run_date, str):
            run_date = dt.date.fromisoformat(run_date)
        return RunConfig(**{**self.__dict__, "run_date": run_date})


# Run date used by the registered reports so their output is reproducible.
REPORT_RUN_DATE = dt.date(2030, 1, 1)

DEFAULT = RunConfig()
REPORTING = DEFAULT.with_run_date(REPORT_RUN_DATE)
