"""Each report with reference SQL returns what DuckDB computes from that SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from callrecon.reports import calls, checklists, phones, registrations, sheet, surveys, verifications
from callrecon.reports.sql import load_oracles
from tests.helpers import rows_of, spark_rows

MODULES = (calls, checklists, phones, registrations, sheet, surveys, verifications)
TABLES = (
    "calls_report_accumulated",
    "sales_verification",
    "contacts",
    "surveys",
    "survey_questions",
    "survey_responses",
    "registrations_surveys",
    "historical_call_sheet",
)


def report(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


# The regular sample and a copy holding nulls, repeated rows and repeated keys.
SAMPLES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no sample {request.param}")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(load_oracles()))
def test_report_matches_reference_sql(spark, sample, name):
    folder, con = sample
    sql = load_oracles()[name]
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    expected = rows_of([dict(zip(columns, r)) for r in cur.fetchall()], columns)
    actual = report(name)(spark, folder)
    assert columns == actual.columns
    assert spark_rows(actual) == expected
