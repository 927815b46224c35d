"""The verification detail: one row per customer phone.

Built from sales verification rows plus the latest call per phone: the most
recent record per phone wins, the customer's survey answers and the
agent's checklist are attached as columns, placeholder and list-literal
cells are cleaned, the country is standardized and missing team leaders are
filled from the registration the survey id points to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callrecon.config import REPORTING, RunConfig
from callrecon.functions.text import clean_answer_sql, standard_country, strip_leading_plus
from callrecon.operators.columns import map_string_columns_sql
from callrecon.operators.keys import fill_from_lookup, latest_per_key
from callrecon.operators.reshape import ITEMS, checklist_names, checklist_values, stored_items
from callrecon.plans.calls import REPORT_COLUMNS, latest_call_report, sales_verification_rows, sales_verifications
from callrecon.plans.surveys import answer_columns, survey_answers_wide
from callrecon.sources.tables import Sources

RECORD = "__record"

# Columns that decide which record wins, that a call row supplies itself, or that the
# lookup of team leaders needs.  The others are attached to the winning rows.
_DECIDED_FIRST = ("id", "updated_at", "first_name", "last_name", "source_callsheet", "survey_id", "team_leader")
_RECORD_COLUMNS = tuple(c for c in REPORT_COLUMNS if c not in ("main_contact", "metadata"))


def _record_key() -> Column:
    """What tells verifications apart; as one value it also matches where a part is NULL."""
    return F.struct("id", "main_contact", "created_at")


@dataclass(frozen=True)
class DetailShape:
    """What versions of a detail table share.

    These are its data-dependent columns, the stored checklist items that they come
    from, and the verification columns that winning records get attached.
    """

    answer_columns: list
    checklist_names: list
    checklist_items: DataFrame
    records: DataFrame


def detail_shape(sources: Sources, cfg: RunConfig = REPORTING) -> DetailShape:
    """Parse and store the checklists, and find their item names and the question columns."""
    verifications = sales_verifications(sources.verifications, cfg).withColumn(RECORD, _record_key())
    items = stored_items(verifications, "metadata", key=RECORD)
    names = checklist_names(items, cfg.required_checklist_items, cfg.known_optional_checklist_items)
    attached = [c for c in _RECORD_COLUMNS if c not in _DECIDED_FIRST]
    records = latest_per_key(verifications.select(RECORD, "updated_at", *attached), RECORD, [F.desc_nulls_last("updated_at")])
    return DetailShape(answer_columns(sources.questions, cfg), names, items, records.drop("updated_at"))


def verification_detail(sources: Sources, cfg: RunConfig = REPORTING, shape: DetailShape | None = None) -> DataFrame:
    """The first reporting table, one row per phone.

    Columns: ``phone`` (digits) and the record's own columns in call-report
    order (``id`` … ``biomass_prospect_delivery_date``, the checklist
    document removed), ``source_callsheet``, one text column per selected
    survey question (in question order), then ``checklist_<item>_verified_status``
    and ``checklist_<item>_updated_to`` per checklist item.  ``id`` is the
    call id on call rows and the verification id on verification rows.

    Which record wins is settled on the few columns that decide it.  Only then is the
    rest of the record attached, so that its many columns are shuffled once, however
    large the tables are that the joins look up.  The checklist documents take no part:
    they are parsed where they are read, and the winning rows look their items up.
    Ties on updated_at go to call rows, then the higher id, then the
    higher verification id.
    """
    shape = shape or detail_shape(sources, cfg)
    # In place of its document, each row carries the key of the verification that it came from.
    keyed = sources.verifications.withColumn("metadata", _record_key())
    svr = sales_verification_rows(keyed, cfg)
    calls = latest_call_report(sources.calls, keyed, cfg)
    rows = svr.unionByName(calls, allowMissingColumns=True).withColumnRenamed("metadata", RECORD)
    rows = rows.withColumnRenamed("main_contact", "phone").withColumn("phone", strip_leading_plus("phone"))
    order = [
        F.desc_nulls_last("updated_at"),
        F.asc("source_callsheet"),
        F.desc("id"),
        F.desc(F.coalesce(F.col("verification_id"), F.col("id"))),
    ]
    latest = latest_per_key(rows.select("phone", *_DECIDED_FIRST, "verification_id", RECORD), "phone", order).drop("verification_id")
    latest = map_string_columns_sql(latest, clean_answer_sql, skip=("phone", "source_callsheet"))
    registrations = sources.registrations.select("id", "team_leader")
    latest = fill_from_lookup(latest, registrations, ("survey_id", "id"), "team_leader", "team_leader")
    answers = survey_answers_wide(sources.contacts, sources.questions, sources.responses, cfg, shape.answer_columns)
    answer_names = [c for c in answers.columns if c != "phone"]
    clash = sorted(set(answer_names) & {*_RECORD_COLUMNS, "source_callsheet"})
    if clash:
        raise ValueError(f"answer columns clash with detail columns: {clash}")
    joined = latest.join(answers, "phone", "left").join(shape.records, RECORD).join(shape.checklist_items, RECORD, "left")
    ordered = joined.select("phone", *_RECORD_COLUMNS, "source_callsheet", *[F.col(f"`{c}`") for c in answer_names], ITEMS)
    flat = checklist_values(ordered, shape.checklist_names)
    cleaned = map_string_columns_sql(flat, clean_answer_sql, skip=("phone", *_DECIDED_FIRST))
    return cleaned.withColumn("country", standard_country("country", cfg.country_recodes, cfg.country_vocabulary))
