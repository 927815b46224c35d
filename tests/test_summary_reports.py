"""Reports that sum up or export the reporting tables, against plain Python; answer texts are made up for the tests."""

from __future__ import annotations

import ast
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from callrecon.config import REPORTING, SHEET_COLUMNS
from callrecon.functions.text import answer_options
from callrecon.reports import sheet, verifications
from tests.test_reporting_tables import country, digits, load, python_detail, python_sheet


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(request.param)
    return path


@pytest.fixture(scope="module")
def detail_rows(folder):
    return python_detail(folder)


def tuples(df):
    return Counter(tuple(r) for r in df.collect())


def test_sheet_summaries(spark, folder, detail_rows, monkeypatch):
    # The four summaries read one stored sheet; the sheet itself has tests of its own.
    stored = sheet.master_call_sheet(spark, folder).cache()
    monkeypatch.setattr(sheet, "master_call_sheet", lambda *_: stored)
    rows = python_sheet(folder, detail_rows)
    for report, key in ((sheet.serial_match_rate_by_country, "country"), (sheet.serial_match_rate_by_agent, "call_agent")):
        groups = defaultdict(list)
        for r in rows:
            groups[r[key]].append(r)
        expected = set()
        for value, own in groups.items():
            matches = sum(r["sn_match"] for r in own)
            expected.add((value, len(own), matches, sum(r["valid_sn_cc"] for r in own), matches / len(own)))
        assert tuples(report(spark, folder)) == Counter(expected)
    by_status = Counter((r["call_agent"], r["call_status"]) for r in rows)
    assert tuples(sheet.call_status_by_agent(spark, folder)) == Counter((*k, n) for k, n in by_status.items())
    open_rows = [r for r in rows if r["survey_id"] is None]
    sources = {r["source_callsheet"] for r in open_rows}
    own = {s: [r["phone"] for r in open_rows if r["source_callsheet"] == s] for s in sources}
    assert tuples(sheet.sheet_phones_without_registration(spark, folder)) == Counter((s, len(p), len(set(p))) for s, p in own.items())


def as_text(value):
    return None if value is None else str(value)


def as_field(text):
    if text is None:
        return "\\N"
    return '"' + text.replace('"', '""') + '"' if text == "" or set(text) & set('\t"\n\r') else text


def test_detail_summary_text_and_export(spark, folder, detail_rows, monkeypatch):
    stored = sheet.verification_detail(spark, folder).cache()
    monkeypatch.setattr(sheet, "verification_detail", lambda *_: stored)
    fuels = Counter((d["country"], d.get(REPORTING.fuel_column)) for d in detail_rows.values())
    assert tuples(sheet.fuel_use_by_country(spark, folder)) == Counter((*k, n) for k, n in fuels.items())
    texts = Counter(tuple(as_text(d[c]) for c in stored.columns) for d in detail_rows.values())
    assert tuples(sheet.verification_detail_text_table(spark, folder)) == texts
    lines = Counter("\t".join(map(as_field, row)) for row in texts.elements())
    assert Counter(r.line for r in sheet.verification_detail_tsv_export(spark, folder).collect()) == lines
    # Appended to the legacy sheet, each detail row has the sheet's columns.
    appended = sheet.sheet_rows_appended(spark, folder)
    assert tuple(appended.columns) == tuple(SHEET_COLUMNS)
    legacy = Counter(tuple(h[c] for c in SHEET_COLUMNS) for h in load(folder, "historical_call_sheet"))
    found = tuples(appended)
    assert not legacy - found
    at = [SHEET_COLUMNS.index(c) for c in ("phone", "sn_mode", "country", "source_callsheet")]
    added = Counter(tuple(row[i] for i in at) for row in (found - legacy).elements())
    assert added == Counter((d["phone"], d["sn_mod"], d["country"], d["source_callsheet"]) for d in detail_rows.values())


def test_sheet_export(spark, folder, monkeypatch):
    stored = sheet.master_call_sheet(spark, folder).cache()
    monkeypatch.setattr(sheet, "master_call_sheet", lambda *_: stored)
    expected = Counter("\t".join(as_field(as_text(v)) for v in row) for row in stored.collect())
    assert Counter(r.line for r in sheet.master_call_sheet_tsv_export(spark, folder).collect()) == expected


def test_estimates_lie_near_exact_values(spark, folder):
    rows = [v for v in load(folder, "sales_verification") if v["verification_type"] == "SALES_VERIFICATION"]
    phones, attempts = defaultdict(list), defaultdict(list)
    for v in rows:
        phones[country(v["country"])].append(digits(v["main_contact"]))
        if v["call_attempts"] is not None:
            attempts[v["cx_agent"]].append(v["call_attempts"])
    estimates = {r.country: r for r in verifications.approx_distinct_phones_by_country(spark, folder).collect()}
    assert {c: r.rows for c, r in estimates.items()} == {c: len(p) for c, p in phones.items()}
    for c, own in phones.items():
        exact = len(set(own) - {""})
        assert abs(estimates[c].phones_estimate - exact) <= 0.05 * exact
    medians = {r.cx_agent: r for r in verifications.approx_call_attempts_median_by_agent(spark, folder).collect()}
    assert {a: r.rows for a, r in medians.items()} == {a: len(n) for a, n in attempts.items()}
    for a, own in attempts.items():
        value, slack = medians[a].median_attempts, 0.01 * len(own) + 1
        below, until = sum(n < value for n in own), sum(n <= value for n in own)
        assert value in own and below + 1 - slack <= len(own) / 2 <= until + slack


def test_phones_of_both_tables_under_one_name(spark, folder):
    expected = Counter(("contacts", c["id"], c["phone"]) for c in load(folder, "contacts"))
    expected += Counter(("sales_verification", v["id"], v["main_contact"]) for v in load(folder, "sales_verification"))
    assert tuples(verifications.phone_keyed_sources(spark, folder)) == expected


def test_answer_options(spark):
    lists = [["Wood", "Charcoal"], [], ["wood ", "Wood"], ["it's", "LPG"], ['a "b" it\'s', "back\\slash"], ["blank", ""], ["x, y", "['z']"], ["é É"] * 9000]
    texts = [str(x) for x in lists] + [" [ 'a' , \"B\" ] ", "['open", "[1, 2]", "Gas", " ", "blank", "Blank ", "", "['a' 'b']", "'a'", None]

    def options(text):
        try:
            read = ast.literal_eval((text or "").strip())
        except (SyntaxError, ValueError):
            read = None
        listed = isinstance(read, list) and all(isinstance(x, str) for x in read) and text != "['a' 'b']"
        return list(dict.fromkeys(o for x in (read if listed else [text or ""]) if (o := x.strip().lower()) not in ("", "blank")))

    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", F.coalesce(answer_options("t"), F.array()).alias("o"))
    assert {r.i: r.o for r in found.collect()} == {i: options(t) for i, t in enumerate(texts)}
