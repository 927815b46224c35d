"""The two reporting tables on a small worked example."""

from __future__ import annotations

import datetime as dt

import pytest

from callrecon.config import REPORTING
from callrecon.plans import detail as detail_plan
from callrecon.plans import sheet as sheet_plan
from callrecon.sources import schemas
from callrecon.sources.tables import Sources

FUEL = "What fuel do you use most in your household to cook ?"
T = dt.datetime


def frame(spark, schema, rows):
    """DataFrame of ``rows`` (dicts) under ``schema``; unlisted columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def example(spark):
    # Invented records for the test.
    metadata = '{"verification": [{"name": "serial_number", "verified": false, "update_to": "SN: ab12345"}]}'
    verifications = frame(
        spark,
        schemas.SALES_VERIFICATION,
        [
            dict(id=1, main_contact="+254701", verification_type="SALES_VERIFICATION", first_name="Ann", last_name="Old",
                 updated_at=T(2025, 2, 1), created_at=T(2025, 2, 1), survey_id=10, country="KEN", sn_mod="AB12345-KE",
                 recent_disposition="verified", call_attempts=2, metadata=metadata),
            dict(id=2, main_contact="254702", verification_type="SALES_VERIFICATION", first_name="Ben", last_name="Oko",
                 updated_at=T(2025, 2, 1), created_at=T(2025, 2, 1), survey_id=11, country="TZA", team_leader="Lee"),
        ],
    )
    calls = frame(
        spark,
        schemas.CALLS,
        [
            dict(id=7, name="Ann Wanjiru", phone="+254701", created_at=T(2025, 2, 1), updated_at=T(2025, 3, 1)),
            dict(id=8, name="Ben X", phone="+254702", created_at=T(2025, 2, 1), updated_at=T(2025, 3, 1)),
        ],
    )
    contacts = frame(spark, schemas.CONTACTS, [dict(id=1, phone="+254701", created_at=T(2025, 2, 1))])
    questions = frame(
        spark,
        schemas.SURVEY_QUESTIONS,
        [
            dict(id=59, survey_id=8, question="Question no. 59?", status="active"),
            dict(id=92, survey_id=8, question=FUEL, status="active"),
            dict(id=78, survey_id=8, question="Question no. 78?", status="active"),
        ],
    )
    responses = frame(
        spark,
        schemas.SURVEY_RESPONSES,
        [dict(id=1, survey_question_id=92, contact_id=1, answer="['Charcoal']", created_at=T(2025, 2, 2))],
    )
    registrations = frame(
        spark, schemas.REGISTRATIONS, [dict(id=10, main_contact="254701", sn_mod="AB12345", team_leader="Sam", created_at=T(2024, 1, 1))]
    )
    legacy = dict(name="Cy", phone="+254 703", sn_mode="ZX99999", sn_cc="test", call_status="no answer", country="ken",
                  source_callsheet="history")
    history = frame(spark, schemas.HISTORY, [legacy, legacy])
    surveys = frame(spark, schemas.SURVEYS, [])
    return Sources(calls, verifications, contacts, surveys, questions, responses, registrations, history)


def test_detail(example):
    rows = {r.phone: r for r in detail_plan.verification_detail(example, REPORTING).collect()}
    assert set(rows) == {"254701", "254702"}
    ann, ben = rows["254701"], rows["254702"]
    assert (ann.id, ann.source_callsheet, ann.team_leader, ann.first_name, ann.last_name) == (7, "call_disposition", "Sam", "Ann", "Wanjiru")
    assert ann.country == "KENYA" and ann.what_fuel_do_you_use_most_in_your_household_to_cook_ == "Charcoal"
    assert ann.checklist_serial_number_updated_to == "SN: ab12345" and ann.checklist_serial_number_verified_status == "False"
    assert ann.checklist_phone_updated_to is None
    assert (ben.id, ben.source_callsheet, ben.team_leader, ben.country) == (2, "sales_verification", "Lee", None)


def test_master_call_sheet(example):
    detail = detail_plan.verification_detail(example, REPORTING)
    sheet = sheet_plan.master_call_sheet(example.history, detail, example.registrations, REPORTING)
    assert sheet.columns == list(sheet_plan.SHEET_OUTPUT_COLUMNS)
    cols = ["name", "phone", "sn_mode", "call_status", "sn_cc", "call_attempts", "primary_fuel", "country",
            "source_callsheet", "sn_match", "valid_sn_cc", "survey_id"]
    got = sorted(tuple(r[c] for c in cols) for r in sheet.collect())
    assert got == sorted(
        [
            ("Cy", "254703", "ZX99999", "NO ANSWER", "", "0", None, "ken", "history", False, False, None),
            ("Ann Wanjiru", "254701", "AB12345", "FULLY VERIFIED", "AB12345", "2", "Charcoal", "KENYA", "call_disposition", True, True, 10),
            ("Ben Oko", "254702", "", "", "", "0", None, None, "sales_verification", True, False, None),
        ]
    )
    assert {r.process_date for r in sheet.collect()} == {dt.date(2030, 1, 1)}


def test_required_detail_column_is_checked(example, spark):
    from callrecon.operators.columns import MissingColumnError

    detail = detail_plan.verification_detail(example, REPORTING).drop("cx_agent")
    with pytest.raises(MissingColumnError):
        sheet_plan.detail_as_sheet_rows(detail, REPORTING)
