"""The scheduled run and the source snapshot."""

from __future__ import annotations

import os
import tempfile


from callrecon.config import REPORTING
from callrecon.plans import run as run_plan
from callrecon.reports import runs, sheet
from callrecon.sources.lake import reliable_checkpoint
from callrecon.sources.publish import committed_versions, publish, read_published, read_version
from tests.helpers import spark_rows


def test_refresh_run_publishes_both_tables_and_is_repeatable(spark, small, monkeypatch):
    root = tempfile.mkdtemp(prefix="callrecon-run-")
    targets = run_plan.Targets(os.path.join(root, "detail"), os.path.join(root, "sheet"))
    counts = {r.table_name: r.row_count for r in run_plan.refresh(spark, small, REPORTING.run_date, targets, REPORTING).collect()}
    assert counts["verification_detail"] == sheet.verification_detail(spark, small).count()
    assert counts["master_call_sheet"] == sheet.master_call_sheet(spark, small).count()
    from callrecon.plans.sheet import sheet_schema

    first = spark_rows(read_published(spark, targets.sheet, sheet_schema()))
    # Unchanged inputs build nothing.
    monkeypatch.setattr(run_plan, "verification_detail", None)
    monkeypatch.setattr(run_plan, "master_call_sheet", None)
    run_plan.refresh(spark, small, REPORTING.run_date, targets, REPORTING)
    assert len(committed_versions(spark, targets.sheet)) == 1
    assert spark_rows(read_published(spark, targets.sheet, sheet_schema())) == first
    assert first == spark_rows(sheet.master_call_sheet(spark, small))


def test_refresh_run_resumes_after_a_stop(spark, small):
    root = tempfile.mkdtemp(prefix="callrecon-run-")
    targets = run_plan.Targets(os.path.join(root, "detail"), os.path.join(root, "sheet"))
    # A stopped run: the detail was published, the sheet folder holds a partial write.
    inputs = run_plan.sources_fingerprint(spark, small)
    from callrecon.plans.detail import verification_detail
    from callrecon.sources.publish import publish, version_key
    from callrecon.sources.tables import Sources

    publish(verification_detail(Sources.from_folder(spark, small), REPORTING), targets.detail,
            version_key(inputs, REPORTING.run_date, "verification_detail"))
    partial = os.path.join(targets.sheet, "20000101T000000000000-" + version_key(inputs, REPORTING.run_date, "master_call_sheet"))
    spark.range(3).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    run_plan.refresh(spark, small, REPORTING.run_date, targets, REPORTING)
    from callrecon.plans.sheet import sheet_schema

    published = read_published(spark, targets.sheet, sheet_schema())
    assert published.columns == sheet.master_call_sheet(spark, small).columns
    assert spark_rows(published) == spark_rows(sheet.master_call_sheet(spark, small))


def test_snapshot_counts_match_sources(spark, small):
    got = {r.table_name: r.row_count for r in runs.source_tables_snapshot(spark, small).collect()}
    for t in runs.SNAPSHOT_TABLES:
        assert got[t] == spark.read.parquet(os.path.join(small, f"{t}.parquet")).count()


def test_text_table_is_replaced_in_place(spark, small):
    first = sheet.master_call_sheet_text_table(spark, small)
    again = sheet.master_call_sheet_text_table(spark, small)
    assert first.inputFiles() == again.inputFiles()
    assert set(dict(first.dtypes).values()) == {"string"}


def test_refresh_keeps_history_rows_whatever_their_label(spark, small):
    from callrecon.plans import sheet as plan
    from callrecon.sources.tables import Sources

    src = Sources.from_folder(spark, small)
    # Labels made up for the test: none, an empty one, and one that detail rows carry.
    labels = [None, "", REPORTING.call_label]
    old = src.history.limit(1).collect()[0].asDict()
    rows = [tuple({**old, "name": f"kept {i}", "source_callsheet": label}.values()) for i, label in enumerate(labels)]
    history = spark.createDataFrame(rows, src.history.schema)
    detail = reliable_checkpoint(sheet.verification_detail(spark, small).limit(20))
    target = os.path.join(tempfile.mkdtemp(prefix="callrecon-run-"), "sheet")
    before = plan.master_call_sheet(history, detail.limit(5), src.registrations, REPORTING, with_origin=True)
    path = publish(before, target, "before", partition_by=[plan.ORIGIN])
    previous = read_version(spark, path, plan.sheet_schema(with_origin=True))
    got = plan.refresh_master_call_sheet(previous, detail, src.registrations, REPORTING).drop(plan.ORIGIN)
    assert {r.source_callsheet for r in got.filter("name like 'kept %'").collect()} == set(labels)
    assert spark_rows(got) == spark_rows(plan.master_call_sheet(history, detail, src.registrations, REPORTING))
