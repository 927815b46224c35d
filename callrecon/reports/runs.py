"""Whole-run reports: snapshots of the sources, the scheduled refresh, and streams."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.config import REPORTING
from callrecon.operators.profile import column_profile
from callrecon.plans import run as run_plan
from callrecon.sources.lake import run_folder
from callrecon.sources.schemas import SOURCES
from callrecon.sources.snapshot import snapshot_tables
from callrecon.sources.tables import read_table
from callrecon.streaming.calls import run_calls_dedup, run_latest_call_report, stream_folders
from callrecon.streaming.surveys import run_survey_answers_wide

SNAPSHOT_TABLES = (
    "sales_verification",
    "calls_report_accumulated",
    "contacts",
    "surveys",
    "survey_questions",
    "survey_responses",
    "registrations_surveys",
)


def source_tables_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each source table copied whole into the lake; row counts of the copies."""
    root = run_folder(spark, "source_tables_snapshot", key=folder)
    key = run_plan.sources_fingerprint(spark, folder)
    return snapshot_tables(spark, lambda t: read_table(spark, folder, t), SNAPSHOT_TABLES, root, key)


def verification_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run over the sources with the reporting run date; published row counts."""
    root = run_folder(spark, "verification_refresh_run", key=f"{folder}|{REPORTING.run_date}")
    targets = run_plan.Targets(os.path.join(root, "verification_detail"), os.path.join(root, "master_call_sheet"))
    return run_plan.refresh(spark, folder, REPORTING.run_date, targets, REPORTING)


def calls_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The call stream without re-synced copies, as written by the streaming job."""
    out, chk = stream_folders(run_folder(spark, "calls_dedup_stream", key=folder))
    return spark.read.parquet(run_calls_dedup(spark, folder, out, chk))


def latest_call_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-call report maintained from the call stream."""
    out, chk = stream_folders(run_folder(spark, "latest_call_report_stream", key=folder))
    return run_latest_call_report(spark, folder, out, chk, REPORTING)


def survey_answers_wide_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The wide answer table maintained from the response stream."""
    out, chk = stream_folders(run_folder(spark, "survey_answers_wide_stream", key=folder))
    return run_survey_answers_wide(spark, folder, out, chk, REPORTING)


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps and distinct values of every column of the source tables; a missing column stops the run."""
    tables = {name: read_table(spark, folder, name) for name in SOURCES}
    profiles = [column_profile(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, profiles)
