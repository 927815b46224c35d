"""Reports without reference SQL, against plain Python renditions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from callrecon.reports import checklists, surveys
from tests.test_documents import python_flatten, python_parse
from tests.test_reporting_tables import CUTOFF, column_name, digits, load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(request.param)
    return path


def test_checklist_item_names(spark, folder):
    expected = Counter()
    for v in load(folder, "sales_verification"):
        flat = python_flatten(v["metadata"])
        doc = python_parse(v["metadata"])
        items = doc.get("verification") if isinstance(doc, dict) else None
        usable = isinstance(items, list) and all(isinstance(i, dict) and {"name", "verified", "update_to"} <= i.keys() for i in items)
        if usable:
            for n in {i["name"] for i in items}:
                expected[n] += 1
        else:
            assert not flat
    got = {r.name: r.documents for r in checklists.checklist_item_names(spark, folder).collect()}
    assert got == dict(expected)


def test_checklist_verification_rates(spark, folder):
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for v in load(folder, "sales_verification"):
        for name, (status, updated) in python_flatten(v["metadata"]).items():
            e = expected[name]
            e[0] += status == "True"
            e[1] += status == "False"
            e[2] += status is None
            e[3] += updated is not None
    got = {r.name: [r.verified_true, r.verified_false, r.verified_null, r.updated] for r in checklists.checklist_verification_rates(spark, folder).collect()}
    assert got == dict(expected)


def test_survey_answers_wide(spark, folder):
    questions = {q["id"]: q["question"] for q in load(folder, "survey_questions")
                 if (59 <= q["id"] <= 77 or q["id"] == 92) and q["survey_id"] in (8, 9)}
    contacts = {c["id"]: c["phone"] for c in load(folder, "contacts") if c["created_at"] > CUTOFF}
    best = {}
    for r in load(folder, "survey_responses"):
        if r["survey_question_id"] in questions and r["contact_id"] in contacts:
            phone = contacts[r["contact_id"]]
            if phone is None:
                continue
            phone = phone[1:] if phone.startswith("+") else phone
            key = (phone, column_name(questions[r["survey_question_id"]]))
            if key not in best or r["id"] > best[key][0]:
                best[key] = (r["id"], r["answer"])
    order = list(dict.fromkeys(column_name(questions[i]) for i in sorted(questions)))
    df = surveys.survey_answers_wide(spark, folder)
    assert df.columns == ["phone"] + order
    got = {r.phone: r.asDict() for r in df.collect()}
    assert set(got) == {p for p, _ in best}
    for (phone, col), (_, answer) in best.items():
        assert got[phone][col] == answer
    filled = sum(v is not None for row in got.values() for k, v in row.items() if k != "phone")
    assert filled == sum(a is not None for _, a in best.values())


def test_phone_identity_clusters_hold_every_phone_of_every_verification(spark, folder):
    group: dict = {}
    for v in load(folder, "sales_verification"):
        main = digits(v["main_contact"])
        items = python_flatten(v["metadata"])
        others = [digits(items.get(name, (None, None))[1]) for name in ("phone", "alternative_phone_number")]
        for phone in filter(None, [main, *others]):
            group.setdefault(phone, {phone})
        for other in filter(None, others if main else []):
            joined = group[main] | group[other]
            group.update(dict.fromkeys(joined, joined))
    found = {r.phone: (r.cluster, r.size) for r in checklists.phone_identity_clusters(spark, folder).collect()}
    assert found == {phone: (min(own), len(own)) for phone, own in group.items()}

