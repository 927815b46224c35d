"""Checklist documents: parsing and flattening against a plain Python rendition."""

from __future__ import annotations

import ast
import json
import os

import pytest
from pyspark.sql import functions as F

from callrecon.functions import documents as D
from callrecon.operators import reshape as R
from callrecon.reports import checklists

NAMES = ["serial_number", "phone", "customer_name", "alternative_phone_number", "product_model", "delivery_location", "payment_plan"]


def python_parse(text):
    """The document as Python reads it, or a marker when unreadable."""
    if text is None or text == "":
        return _BAD
    try:
        return json.loads(text)
    except ValueError:
        pass
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return _BAD


_BAD = object()


def python_text(v):
    if v is None:
        return None
    if isinstance(v, list) and len(v) == 1 and isinstance(v[0], str):
        return v[0]
    if isinstance(v, (list, dict)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def python_flatten(text):
    doc = python_parse(text)
    items = doc.get("verification") if isinstance(doc, dict) else None
    if not isinstance(items, list) or not all(isinstance(i, dict) and {"name", "verified", "update_to"} <= i.keys() for i in items):
        return {}
    out = {}
    for it in items:
        u = it["update_to"]
        updated = python_text(u) if u else None
        out[it["name"]] = (python_text(it["verified"]), None if u == "blank" else updated)
    return out


# Documents written for the test; none comes from real records.
ODD_DOCUMENTS = [
    None,
    "",
    "   ",
    "{oops",
    "{'verification': [{'name': 'phone', 'verified': True, 'update_to': 'O\\'Neil'}]}",
    '{"verification": [{"name": "phone", "verified": true, "update_to": "O\'Neil"}]}',
    "{'verification': [{'name': 'phone', 'verified': None, 'update_to': 'x\\xa0y'}]}",
    "{'verification': [{'name': 'phone', 'verified': True, 'update_to': 'Note: True, None'}]}",
    "{'verification': [{'name': 'phone', 'verified': False}]}",
    "{'verification': 'not a list'}",
    "{'other': 1}",
    "{'verification': [{'name': 'phone', 'verified': True, 'update_to': 0}, {'name': 'phone', 'verified': False, 'update_to': ['AB1']}]}",
    "{'verification': [{'name': 'serial_number', 'verified': True, 'update_to': []}, {'name': 'phone', 'verified': True, 'update_to': {}}]}",
    "{'verification': [{'name': 'serial_number', 'verified': True, 'update_to': 'blank'}, {'name': 'phone', 'verified': True, 'update_to': False}]}",
    "{'verification': [{'name': 'serial_number', 'verified': True, 'update_to': 12}], 'form_version': 4}",
    "{'verification': []}",
    "{'verification': [{'name': 'phone', 'verified': True, 'update_to': 'a'}]}'",
    "[1, 2]",
    "{'verification': [{'name': 'phone', 'verified': True, 'update_to': 'x'}]} trailing",
]


def test_parsing_agrees_with_python_on_odd_documents(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(ODD_DOCUMENTS)], "id int, m string")
    got = {r.id: r.j for r in df.select("id", F.to_json(D.parse_document("m")).alias("j")).collect()}
    for i, d in enumerate(ODD_DOCUMENTS):
        exp = python_parse(d)
        assert (got[i] is None) == (exp is _BAD), d
        if exp is not _BAD:
            assert json.loads(got[i]) == exp, d


def test_flatten_agrees_with_python_on_odd_documents(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(ODD_DOCUMENTS)], "id int, m string")
    flat = {r["id"]: r for r in R.flatten_checklist(df, "m", ["phone", "serial_number"]).collect()}
    for i, d in enumerate(ODD_DOCUMENTS):
        exp = python_flatten(d)
        for n in ("phone", "serial_number"):
            assert (flat[i][f"checklist_{n}_verified_status"], flat[i][f"checklist_{n}_updated_to"]) == exp.get(n, (None, None)), d


@pytest.fixture(scope="module")
def documents(medium):
    import pyarrow.parquet as pq

    t = pq.read_table(os.path.join(medium, "sales_verification.parquet"), columns=["id", "metadata"])
    return dict(zip(t.column("id").to_pylist(), t.column("metadata").to_pylist()))


def test_document_parsing_report(spark, medium, documents):
    got = {r.id: r for r in checklists.metadata_document_parsing(spark, medium).collect()}
    assert len(got) == len(documents)
    for i, text in documents.items():
        doc = python_parse(text)
        items = doc.get("verification") if isinstance(doc, dict) else None
        assert got[i].parsed == (doc is not _BAD)
        assert got[i].verification_is_list == isinstance(items, list)
        assert got[i].item_count == (len(items) if isinstance(items, list) else None)


def test_checklist_flatten_report(spark, medium, documents):
    df = checklists.checklist_flatten(spark, medium)
    assert df.columns[:9] == ["id"] + [f"checklist_{n}_{p}" for n in NAMES[:4] for p in ("verified_status", "updated_to")]
    names = [c[len("checklist_"):-len("_verified_status")] for c in df.columns if c.endswith("_verified_status")]
    for r in df.collect():
        exp = python_flatten(documents[r.id])
        for n in names:
            assert (r[f"checklist_{n}_verified_status"], r[f"checklist_{n}_updated_to"]) == exp.get(n, (None, None))


def test_checklist_items_long_report(spark, medium, documents):
    got = sorted(tuple(r) for r in checklists.checklist_items_long(spark, medium).collect())
    exp = []
    for i, text in documents.items():
        doc = python_parse(text)
        items = doc.get("verification") if isinstance(doc, dict) else None
        if not isinstance(items, list):
            continue
        for pos, it in enumerate(items, 1):
            obj = isinstance(it, dict)
            name = it.get("name") if obj else None
            ver = it.get("verified") if obj else None
            upd = it.get("update_to") if obj else None
            exp.append(
                (
                    i,
                    pos,
                    name if isinstance(name, str) or name is None else json.dumps(name),
                    ver if isinstance(ver, bool) else None,
                    upd if isinstance(upd, str) or upd is None else json.dumps(upd, separators=(",", ":"), ensure_ascii=False),
                )
            )
    assert got == sorted(exp)


def test_quarantine_report(spark, medium, documents):
    got = {r.id: r.reason for r in checklists.metadata_quarantine(spark, medium).collect()}
    for i, text in documents.items():
        doc = python_parse(text)
        items = doc.get("verification") if isinstance(doc, dict) else None
        if text is None or text == "":
            exp = "empty"
        elif doc is _BAD:
            exp = "malformed"
        elif not isinstance(items, list):
            exp = "no_list"
        elif not python_flatten(text) and items:
            exp = "incomplete_item"
        else:
            exp = None
        assert got.get(i) == exp, text


def flattened(spark, update_to: str) -> str | None:
    """``updated_to`` of a one-item document with this correction as it is written."""
    doc = '{"verification": [{"name": "phone", "verified": true, "update_to": ' + update_to + "}]}"
    df = spark.createDataFrame([(1, doc)], "id long, metadata string")
    return R.flatten_checklist(df, "metadata", ["phone"]).first().checklist_phone_updated_to


def test_very_long_corrections_are_read(spark):
    assert flattened(spark, '["' + "x" * 1_000_000 + '"]') == "x" * 1_000_000


def test_corrections_read_as_written(spark):
    expected = {
        "1e20": "100000000000000000000", "1.5e-7": "0.00000015", "-2.5E3": "-2500.0", "12": "12", "7.25": "7.25", "0e5": None,
        r'"a\d"': r"a\d", r'"it\'s"': "it's", r"'it\'s \x41'": "it's A", r'"a\\d"': r"a\d", '["one"]': "one", '["one", "two"]': '["one","two"]', "[1]": "[1]",
    }
    assert {text: flattened(spark, text) for text in expected} == expected


def test_what_counts_as_a_document(spark):
    readable = ['{"a": 1, "a": 2}', '{"b": {"a": 1, "a": 2}}', "[True, None]", "7", "{'a': \"O'Neil\"}"]
    unreadable = ['{"a": NaN}', '{"a": "two\nlines"}', '{"a": 1', '{"a": 1, "a": 2', '{"a": 1} x', '{"a": 1, "a": 2} x', "", None, r'"\xZZ"']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(readable + unreadable)], "id long, t string")
    found = {r.id for r in df.where(D.parse_document("t").isNotNull()).collect()}
    assert found == set(range(len(readable)))


def test_a_repeated_key_keeps_its_last_value(spark):
    doc = '{"verification": [], "x": 1, "verification": [{"name": "phone", "verified": null, "update_to": "1", "update_to": "2"}]}'
    df = spark.createDataFrame([(1, doc)], "id long, metadata string")
    row = R.flatten_checklist(df, "metadata", ["phone"]).first()
    assert (row.checklist_phone_verified_status, row.checklist_phone_updated_to) == (None, "2")
