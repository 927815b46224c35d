"""Physical plans: native expressions only, filters and pruning at the scans."""

from __future__ import annotations

import re

import pytest

from callrecon.reports import calls, checklists, sheet, surveys, verifications


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles_of(df, column: str) -> int:
    """How many shuffles of the plan carry ``column``."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    return len(re.findall(rf"^\(\d+\) Exchange\nInput \[\d+\]: .*\b{column}#", text, re.M))


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be broadcast, with all columns named."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "1000"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


REPORTS = [
    calls.latest_call_report,
    calls.calls_matched_to_verifications,
    surveys.survey_answers_wide,
    sheet.verification_detail,
    checklists.checklist_flatten,
    verifications.latest_verification_per_phone,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_and_no_single_partition_window(spark, small, report):
    plan = plan_of(report(spark, small))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for window in re.findall(r"Window \[.*", plan):
        assert not window.rstrip().endswith("[]]"), window


def test_detail_shuffles_whole_records_once(spark, small, large_tables):
    assert shuffles_of(sheet.verification_detail(spark, small), "notes") == 1


def test_compared_versions_share_the_shuffled_records(spark, small, large_tables):
    changes = sheet.verification_detail_changes(spark, small)
    assert shuffles_of(changes, "notes") == 2
    changes.collect()
    assert re.search(r"ReusedExchange \[.*\bnotes#", plan_of(changes))


def test_cutoff_filter_reaches_the_scan(spark, small):
    plan = plan_of(surveys.contacts_since_cutoff(spark, small))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(created_at,2025-01-01T00:00\)", plan)


def test_call_report_prunes_and_pushes(spark, small):
    plan = plan_of(calls.latest_call_report(spark, small))
    assert "EqualTo(verification_type,SALES_VERIFICATION)" in plan
    assert "GreaterThan(created_at,2025-01-01T00:00)" in plan
    call_schema = re.search(r"ReadSchema: (struct<id:bigint,name:string,phone:string[^>]*>)", plan).group(1)
    assert call_schema.count(":") == 5


def test_top_one_is_limited_before_the_shuffle(spark, small):
    plan = plan_of(verifications.latest_verification_per_phone(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_checklist_parse_is_not_duplicated_by_pushed_filters(spark, small):
    # An explode over parsed items would let the optimizer copy the parse
    # into an inferred filter; the plan must hold it once.
    for report in (checklists.checklist_item_names, checklists.checklist_verification_rates, checklists.checklist_items_long):
        assert sum("from_json(" in line for line in plan_of(report(spark, small)).splitlines()) == 1, report.__name__


def test_refresh_reads_only_history_folders(spark, small):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from callrecon.plans.sheet import FROM_HISTORY, ORIGIN, master_call_sheet, sheet_schema
    from callrecon.sources.publish import publish, read_published
    from callrecon.sources.tables import Sources

    target = os.path.join(tempfile.mkdtemp(prefix="callrecon-plan-"), "sheet")
    src = Sources.from_folder(spark, small)
    rows = master_call_sheet(src.history, sheet.verification_detail(spark, small), src.registrations, with_origin=True)
    publish(rows, target, "k", partition_by=[ORIGIN])
    kept = read_published(spark, target, sheet_schema(with_origin=True)).filter(F.col(ORIGIN) == FROM_HISTORY)
    assert re.search(r"PartitionFilters: \[isnotnull\(row_origin#\d+\), \(row_origin#\d+ = history\)\]", plan_of(kept))
