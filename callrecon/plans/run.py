"""The scheduled run: rebuild and publish both reporting tables.

    python -m callrecon.plans.run --sources <folder> --run-date 2030-01-01 \
        --detail-target <folder> --sheet-target <folder>

The detail is published first, all-or-nothing; the master call sheet is
then built from the published detail and published all-or-nothing.  Each
version is keyed by the inputs and the run date, so running again on
unchanged inputs changes nothing, and a run stopped at any point resumes:
a committed table is kept, a partly written one is written again.
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.config import DEFAULT, RunConfig
from callrecon.plans.detail import verification_detail
from callrecon.plans.sheet import ORIGIN, master_call_sheet, sheet_schema
from callrecon.sources.publish import publish, published, read_version, version_key
from callrecon.sources.schemas import SOURCES
from callrecon.sources.tables import Sources, table_path


@dataclass(frozen=True)
class Targets:
    """Where the two reporting tables are published."""

    detail: str
    sheet: str


def sources_fingerprint(spark: SparkSession, folder: str) -> str:
    """A key that changes whenever a source file of ``folder`` changes.

    Spark lists the files and reduces their names, sizes and times to one row; their
    content is not read.
    """
    paths = [table_path(folder, t) for t in sorted(SOURCES)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return version_key(*files.agg(F.count(F.lit(1)), F.sum(each)).first())


def refresh(spark: SparkSession, folder: str, run_date: dt.date, targets: Targets, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Rebuild and publish both tables; one row per published table with its row count."""
    cfg = cfg.with_run_date(run_date)
    inputs = sources_fingerprint(spark, folder)
    sources = Sources.from_folder(spark, folder)
    # Building a table runs jobs of its own, so each is built only if it is not published yet.
    key = version_key(inputs, cfg, "verification_detail")
    detail_path = published(spark, targets.detail, key) or publish(verification_detail(sources, cfg), targets.detail, key)

    def sheet() -> DataFrame:
        return master_call_sheet(sources.history, read_version(spark, detail_path), sources.registrations, cfg, with_origin=True)

    key = version_key(inputs, cfg, "master_call_sheet")
    sheet_path = published(spark, targets.sheet, key) or publish(sheet(), targets.sheet, key, partition_by=[ORIGIN])
    counts = [
        read_version(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, path in (("verification_detail", detail_path), ("master_call_sheet", sheet_path))
    ]
    return counts[0].unionByName(counts[1])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--sources", required=True, help="folder holding <table>.parquet for every source")
    parser.add_argument("--run-date", required=True, help="date stamped as process_date (yyyy-mm-dd)")
    parser.add_argument("--detail-target", required=True)
    parser.add_argument("--sheet-target", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("callrecon-refresh").getOrCreate()
    out = refresh(spark, args.sources, dt.date.fromisoformat(args.run_date), Targets(args.detail_target, args.sheet_target))
    for row in out.collect():
        print(f"{row.table_name}\t{row.row_count}")


if __name__ == "__main__":
    main()


def refresh_published_sheet(
    spark: SparkSession, folder: str, sheet_target: str, run_date: dt.date, cfg: RunConfig = DEFAULT
) -> DataFrame:
    """Refresh the published master call sheet in place from the current sources.

    The newest committed sheet under ``sheet_target`` keeps its history
    rows; the detail-derived rows are rebuilt and the whole-table flags
    recomputed (see :func:`callrecon.plans.sheet.refresh_master_call_sheet`).
    The result is published as a new version keyed by the previous version,
    the inputs and the run date, so a restarted refresh gives the same table.
    """
    from callrecon.plans.sheet import refresh_master_call_sheet
    from callrecon.sources.publish import committed_versions, current_version_path

    cfg = cfg.with_run_date(run_date)
    previous_path = current_version_path(spark, sheet_target)
    if previous_path is None:
        raise FileNotFoundError(f"no published sheet under {sheet_target}")
    key = version_key(previous_path, sources_fingerprint(spark, folder), cfg, "refresh")
    for v in reversed(committed_versions(spark, sheet_target)):
        if v.endswith(f"-{key}"):
            return read_version(spark, f"{sheet_target}/{v}", sheet_schema())
    sources = Sources.from_folder(spark, folder)
    detail = verification_detail(sources, cfg)
    previous = read_version(spark, previous_path, sheet_schema(with_origin=True))
    refreshed = refresh_master_call_sheet(previous, detail, sources.registrations, cfg)
    return read_version(spark, publish(refreshed, sheet_target, key, partition_by=[ORIGIN]), sheet_schema())
