"""The two reporting tables against a plain Python rendition of their rules.

The rendition processes rows one at a time in the most direct way (every
call paired with every verification, full sorts, dictionaries), so it
checks the Spark plans, which reach the same result by other routes.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from callrecon.config import REPORTING, SHEET_COLUMNS
from callrecon.plans import detail as detail_plan
from callrecon.plans import sheet as sheet_plan
from callrecon.sources.tables import Sources
from tests.test_documents import python_flatten

CUTOFF = dt.datetime(2025, 1, 1)
REQUIRED = ["serial_number", "phone", "customer_name", "alternative_phone_number"]


def load(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def digits(s):
    return "" if s is None else re.sub(r"\D", "", s)


def split(name):
    if name is None:
        return None, None
    parts = name.split(" ", 1)
    return parts[0], parts[1] if len(parts) > 1 else None


def column_name(text):
    name = re.sub(r"[^\w\s]", "", text.lower().replace(" ", "_"))
    name = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return re.sub(r"[^a-z0-9_]", "", name.lower())


def clean_cell(v):
    if not isinstance(v, str):
        return v
    if v == "blank":
        return None
    m = re.match(r"^\['(.*)'\]$", v)
    return m.group(1) if m else v


def country(v):
    if v is None:
        return None
    v = {"Democratic Republic of Congo": "DRC", "COD": "DRC", "MDG": "MADAGASCAR"}.get(v, v)
    return REPORTING.country_vocabulary.get(v.strip().upper())


def best(rows, key):
    out = {}
    for r in rows:
        k = r["phone"] if "phone" in r else r["main_contact"]
        if k not in out or key(r) > key(out[k]):
            out[k] = r
    return out


def ts_key(t):
    return (t is not None, t or dt.datetime.min)


def python_detail(folder):
    ver = [v for v in load(folder, "sales_verification") if v["verification_type"] == "SALES_VERIFICATION"]
    calls = [c for c in load(folder, "calls_report_accumulated") if c["created_at"] > CUTOFF]
    svr = [dict(v, main_contact=digits(v["main_contact"]), source_callsheet="sales_verification", verification_id=None) for v in ver]
    pairs = []
    for c in calls:
        for p in ver:
            if c["phone"] is not None and c["phone"] == p["main_contact"]:
                first, last = split(c["name"])
                pairs.append(dict(p, id=c["id"], main_contact=digits(c["phone"]), updated_at=c["updated_at"], first_name=first,
                                  last_name=last, source_callsheet="call_disposition", verification_id=p["id"]))
    latest_calls = best(pairs, lambda r: (ts_key(r["updated_at"]), r["id"], r["verification_id"]))
    rows = [dict(r, phone=r["main_contact"]) for r in svr + list(latest_calls.values())]
    latest = best(rows, lambda r: (ts_key(r["updated_at"]), r["source_callsheet"] == "call_disposition", r["id"],
                                   r["verification_id"] if r["verification_id"] is not None else r["id"]))
    questions = {q["id"]: column_name(q["question"]) for q in load(folder, "survey_questions")
                 if (59 <= q["id"] <= 77 or q["id"] == 92) and q["survey_id"] in (8, 9)}
    contacts = {c["id"]: c["phone"] for c in load(folder, "contacts") if c["created_at"] > CUTOFF}
    answers = {}
    for r in load(folder, "survey_responses"):
        if r["survey_question_id"] in questions and r["contact_id"] in contacts and contacts[r["contact_id"]] is not None:
            key = (re.sub(r"^\+", "", contacts[r["contact_id"]]), questions[r["survey_question_id"]])
            if key not in answers or r["id"] > answers[key][0]:
                answers[key] = (r["id"], r["answer"])
    leaders = {g["id"]: g["team_leader"] for g in load(folder, "registrations_surveys")}
    found = set()
    for v in ver:
        found |= set(python_flatten(v["metadata"]))
    names = REQUIRED + sorted(found - set(REQUIRED))
    out = {}
    for phone, r in latest.items():
        d = {k: v for k, v in r.items() if k not in ("metadata", "main_contact", "verification_id", "verification_type_raw")}
        for col in set(questions.values()):
            d[col] = answers.get((phone, col), (None, None))[1]
        flat = python_flatten(r["metadata"])
        for n in names:
            d[f"checklist_{n}_verified_status"], d[f"checklist_{n}_updated_to"] = flat.get(n, (None, None))
        d = {k: (v if k in ("phone", "source_callsheet") else clean_cell(v)) for k, v in d.items()}
        d["country"] = country(d["country"])
        if d["team_leader"] is None:
            d["team_leader"] = leaders.get(d["survey_id"])
        out[phone] = d
    return out


def clean_sn(v):
    if v is None:
        return ""
    v = v.strip().upper()
    if any(k in v for k in REPORTING.blocked_serial_keywords):
        return ""
    v = re.sub(r"[,&/]|AND", " ", v)
    v = re.sub(r"\bSN\b[: ]*", "", v)
    v = re.sub(r"[^A-Z0-9 ]", " ", v)
    return re.sub(r"\s+", " ", v).strip()


ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?$")
MDY = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$")


def parse_ts(v):
    if v is None:
        return None
    v = v.strip()
    m = ISO.match(v)
    try:
        if m:
            day = dt.date.fromisoformat(m.group(1))
            clock = (m.group(2) or "00:00:00").split(".")[0]
            hms = [int(x) for x in clock.split(":")] + [0]
            return dt.datetime(day.year, day.month, day.day, hms[0], hms[1], hms[2])
        m = MDY.match(v)
        if m:
            return dt.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return None


def python_sheet(folder, detail):
    rows = [dict(h) for h in load(folder, "historical_call_sheet")]
    fuel = REPORTING.fuel_column
    for d in detail.values():
        name = " ".join([(d["first_name"] or "").strip(), (d["last_name"] or "").strip()]).strip()
        fmt = lambda t: None if t is None else t.strftime("%Y-%m-%d %H:%M:%S")
        rows.append(dict(name=name, phone=d["phone"], sn_mode=d["sn_mod"], call_status=d["recent_disposition"],
                         sn_cc=d["checklist_serial_number_updated_to"], cc_phone=d["checklist_phone_updated_to"],
                         cc_name=d["checklist_customer_name_updated_to"],
                         cc_alternative_phone=d["checklist_alternative_phone_number_updated_to"],
                         call_max_date=fmt(d["last_call_time"]), start_date=fmt(d["start"]), call_agent=d["cx_agent"],
                         call_attempts=None if d["call_attempts"] is None else str(d["call_attempts"]),
                         primary_fuel=d.get(fuel), country=d["country"], source_callsheet=d["source_callsheet"]))
    for r in rows:
        r["phone"] = digits(r["phone"])
        s = (r["sn_mode"] or "").strip()
        r["sn_mode"] = s.split("-", 1)[0].strip() if "-" in s else s
        st = (r["call_status"].upper() if r["call_status"] is not None else "").strip()
        r["call_status"] = "FULLY VERIFIED" if st == "VERIFIED" else st
        r["sn_cc"] = clean_sn((r["sn_cc"] or "").strip().upper())
        r["start_date"] = parse_ts(r["start_date"])
    longest = max(len(r["sn_mode"]) for r in rows)
    for r in rows:
        r["sn_match"] = r["sn_mode"] == r["sn_cc"]
        r["valid_sn_cc"] = bool(re.fullmatch(r"[A-Z0-9]+", r["sn_cc"])) and 5 <= len(r["sn_cc"]) <= longest
        r["process_date"] = dt.date(2030, 1, 1)
    cols = list(SHEET_COLUMNS) + ["sn_match", "valid_sn_cc", "process_date"]
    distinct = list(dict.fromkeys(tuple(r[c] for c in cols) for r in rows))
    regs = {}
    for g in load(folder, "registrations_surveys"):
        if g["main_contact"] is not None and (g["main_contact"] not in regs or g["id"] > regs[g["main_contact"]]):
            regs[g["main_contact"]] = g["id"]
    out = []
    for t in distinct:
        r = dict(zip(cols, t))
        r["survey_id"] = regs.get(r["phone"])
        cmd = parse_ts(r["call_max_date"])
        r["call_max_date"] = cmd.date() if cmd else None
        r["start_date"] = r["start_date"].date() if r["start_date"] else None
        a = r["call_attempts"]
        r["call_attempts"] = "0" if a is None or a in ("<NA>", "nan", "None") else a
        out.append(r)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(request.param)
    return path


def test_tables_match_python_rendition(spark, folder):
    expected_detail = python_detail(folder)
    detail = detail_plan.verification_detail(Sources.from_folder(spark, folder), REPORTING)
    collected = detail.collect()
    got = {r.phone: r.asDict() for r in collected}
    assert len(collected) == len(got), "one detail row per phone"
    assert set(got) == set(expected_detail)
    for phone, exp in expected_detail.items():
        row = got[phone]
        assert set(row) == set(exp)
        for k in exp:
            assert row[k] == exp[k], (phone, k)
    src = Sources.from_folder(spark, folder)
    sheet = sheet_plan.master_call_sheet(src.history, detail, src.registrations, REPORTING)
    cols = sheet.columns

    def key(t):
        return tuple((x is None, str(x)) for x in t)

    got_rows = sorted((tuple(r[c] for c in cols) for r in sheet.collect()), key=key)
    exp_rows = sorted((tuple(r[c] for c in cols) for r in python_sheet(folder, expected_detail)), key=key)
    assert len(got_rows) == len(exp_rows)
    assert got_rows == exp_rows
