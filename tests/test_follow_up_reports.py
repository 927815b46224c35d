"""Serial typos, timelines, changes between versions and column profiles; all rows are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from callrecon.operators.changes import changed_rows
from callrecon.operators.order import running_within
from callrecon.operators.profile import column_profile
from callrecon.operators.similar import one_edit_apart
from callrecon.reports import registrations, runs, sheet
from callrecon.sources.tables import read_table
from tests.test_documents import python_flatten


def edits(text: str, alphabet: set[str]) -> set[str]:
    """Every text that one insertion, deletion or replacement gives."""
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {text}


def test_one_edit_apart_finds_what_trying_every_edit_finds(spark):
    r = random.Random(3)
    left, right = ({"".join(r.choice("AB1") for _ in range(r.randint(1, 7))) for _ in range(150)} for _ in range(2))
    left |= {"AABB", "X" * 300}
    right |= {"AAABB", "X" * 299, "X" * 301, "ABAB"}
    frames = [spark.createDataFrame([(t,) for t in (*texts, *list(texts)[:9], None, "")], "t string") for texts in (left, right)]
    found = [tuple(row) for row in one_edit_apart(*frames).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in left for b in edits(a, set("AB1X")) & right}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_serial_typo_candidates(spark, sample):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    if not os.path.isdir(folder):
        pytest.skip(f"no sample {sample}")
    from callrecon.functions.text import recorded_serial, sheet_serial

    notes = []
    for v in read_table(spark, folder, "sales_verification").where("verification_type = 'SALES_VERIFICATION'").select("id", "metadata").collect():
        notes.append((v.id, python_flatten(v.metadata).get("serial_number", (None, None))[1]))
    cleaned = spark.createDataFrame(notes, "id long, t string").select("id", sheet_serial("t", sheet.REPORTING.blocked_serial_keywords)).collect()
    known = {s.upper() for (s,) in read_table(spark, folder, "registrations_surveys").select(recorded_serial("sn_mod")).collect()}
    known = {s for s in known if len(s) >= 5}
    alphabet = set("".join(known))
    expected = {
        (i, s, near) for i, text in cleaned for s in text.split(" ") if len(s) >= 5 and s not in known for near in edits(s, alphabet) & known
    }
    found = [tuple(row) for row in registrations.serial_typo_candidates(spark, folder).collect()]
    assert sorted(found) == sorted(expected) and expected


def test_running_sums_of_a_phone_with_most_rows(spark):
    r = random.Random(4)
    rows = [(("hot", "a", "b", "c")[max(0, r.randint(-8, 3))], r.randint(0, 400), i, r.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "phone string, at int, id long, n int").repartition(5)
    expected, sums = {}, {}
    for phone, at, i, n in sorted(rows):
        total, last = sums.get(phone, (0, None))
        expected[i] = (total, last)
        sums[phone] = (total + n, at)
    found = running_within(df, "phone", ["at", "id"], total="n", last="at").collect()
    assert {row.id: (row.total_before, row.last_before) for row in found} == expected and len(found) == len(rows)


def test_changes_between_versions(spark):
    old = spark.createDataFrame([("1", "a", None, 5), ("2", "b", 1, None), ("3", "c", 1, None), ("5", None, None, None)], "phone string, name string, n int, gone int")
    new = spark.createDataFrame([("1", "A", None, "x"), ("2", "b", 1, None), ("4", "d", 2, "y"), ("5", None, None, None)], "phone string, name string, n long, `new one` string")
    found = {r.phone: (r.change, r.changed_columns) for r in changed_rows(old, new, "phone").collect()}
    assert found == {"1": ("changed", ["name", "new one", "gone"]), "3": ("removed", None), "4": ("added", None)}
    assert changed_rows(new, new, "phone").count() == 0


def test_verification_detail_changes(spark, small):
    found = {r.phone: r for r in sheet.verification_detail_changes(spark, small).collect()}
    phones = {r.phone for r in sheet.verification_detail(spark, small).select("phone").collect()}
    assert {p for p, r in found.items() if r.change != "removed"} <= phones and "added" in {r.change for r in found.values()}
    assert all((r.change == "changed") == bool(r.changed_columns) for r in found.values())


def test_column_profiles(spark, small):
    rows = [(1, " ", None, True), (2, "\u2003", None, True), (2, "a", None, None), (None, "A", None, False), (3, "", None, None)]
    schema = "id long, `a b` string, none string, flag boolean"
    found = {r.column_name: tuple(r)[1:] for r in column_profile(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"id": (5, 1, 0, 3), "a b": (5, 0, 3, 5), "none": (5, 5, 0, 0), "flag": (5, 2, 0, 2)}
    empty = column_profile(spark.createDataFrame([], schema)).collect()
    assert {tuple(r) for r in empty} == {(c, 0, 0, 0, 0) for c in ("id", "a b", "none", "flag")}
    for r in runs.source_column_profile(spark, small).where("table_name = 'contacts'").collect():
        values = [row[0] for row in read_table(spark, small, "contacts").select(r.column_name).collect()]
        assert (r.rows, r.nulls, r.distinct_values) == (len(values), values.count(None), len({*values} - {None}))
