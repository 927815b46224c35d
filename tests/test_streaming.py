"""Streaming jobs end equal to their batch versions, across a stop and restart."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callrecon.config import REPORTING
from callrecon.plans import calls as call_plan
from callrecon.plans import surveys as survey_plan
from callrecon.sources.tables import Sources
from callrecon.streaming.calls import run_calls_dedup, run_latest_call_report, stream_folders
from callrecon.streaming.common import batch_writer, current_rows
from callrecon.streaming.surveys import run_survey_answers_wide
from tests.helpers import spark_rows

STATIC = ("sales_verification", "contacts", "survey_questions", "surveys", "registrations_surveys", "historical_call_sheet")


def split_into_files(src: str, dst_dir: str, pieces: int, seed: int) -> list[str]:
    """Write ``src``'s rows in shuffled order as ``pieces`` files; returns their staged paths."""
    t = pq.read_table(src)
    order = list(range(t.num_rows))
    random.Random(seed).shuffle(order)
    t = t.take(pa.array(order))
    os.makedirs(dst_dir, exist_ok=True)
    step = -(-t.num_rows // pieces)
    paths = []
    for i in range(pieces):
        p = os.path.join(dst_dir, f"piece-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture()
def stream_folder(medium):
    """A source folder whose stream table arrives in pieces; returns (folder, release)."""
    root = tempfile.mkdtemp(prefix="callrecon-stream-")
    folder = os.path.join(root, "sources")
    os.makedirs(folder)
    for t in STATIC:
        shutil.copy(os.path.join(medium, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))

    def staged(table: str, pieces: int = 6) -> tuple[list[str], str]:
        files = split_into_files(os.path.join(medium, f"{table}.parquet"), os.path.join(root, "staging", table), pieces, seed=7)
        live = os.path.join(folder, f"{table}.parquet")
        os.makedirs(live)
        return files, live

    return folder, root, staged


def release(files, live):
    for f in files:
        shutil.copy(f, os.path.join(live, os.path.basename(f)))


def test_latest_call_report_stream_matches_batch_after_restart(spark, medium, stream_folder):
    folder, root, staged = stream_folder
    files, live = staged("calls_report_accumulated")
    out, chk = stream_folders(os.path.join(root, "job"))
    release(files[:2], live)
    run_latest_call_report(spark, folder, out, chk, REPORTING, max_files_per_trigger=1)
    release(files[2:], live)
    got = run_latest_call_report(spark, folder, out, chk, REPORTING, max_files_per_trigger=1)
    src = Sources.from_folder(spark, medium)
    expected = call_plan.latest_call_report(src.calls, src.verifications, REPORTING)
    assert got.columns == expected.columns
    assert spark_rows(got) == spark_rows(expected)


def test_calls_dedup_stream_emits_each_id_once(spark, medium, stream_folder):
    folder, root, staged = stream_folder
    files, live = staged("calls_report_accumulated")
    out, chk = stream_folders(os.path.join(root, "dedup"))
    release(files[:3], live)
    run_calls_dedup(spark, folder, out, chk, max_files_per_trigger=2)
    release(files[3:], live)
    run_calls_dedup(spark, folder, out, chk, max_files_per_trigger=2)
    run_calls_dedup(spark, folder, out, chk)
    got = spark.read.parquet(out)
    calls = spark.read.parquet(os.path.join(medium, "calls_report_accumulated.parquet"))
    assert got.count() == got.select("id").distinct().count() == calls.select("id").distinct().count()
    assert spark_rows(got) == spark_rows(calls.distinct())


def test_survey_answers_wide_stream_matches_batch(spark, medium, stream_folder):
    folder, root, staged = stream_folder
    files, live = staged("survey_responses")
    out, chk = stream_folders(os.path.join(root, "wide"))
    release(files[:1], live)
    run_survey_answers_wide(spark, folder, out, chk, REPORTING, max_files_per_trigger=1)
    release(files[1:], live)
    got = run_survey_answers_wide(spark, folder, out, chk, REPORTING, max_files_per_trigger=1)
    src = Sources.from_folder(spark, medium)
    expected = survey_plan.survey_answers_wide(src.contacts, src.questions, src.responses, REPORTING)
    assert got.columns == expected.columns
    assert spark_rows(got) == spark_rows(expected)


def test_readers_go_back_to_the_last_table_only(spark, tmp_path):
    # Made-up batches: each changes one of three keys, and one of them runs again.
    target, expected = str(tmp_path / "table"), {}
    write = batch_writer(target, ["k"], together=3)
    for n in (0, 1, 2, 2, 3, 4, 5, 5, 6):
        write(spark.createDataFrame([(str(n % 3), n)], "k string, v int"), n)
        expected[str(n % 3)] = n
        assert {r.k: r.v for r in current_rows(spark, target, ["k"]).collect()} == expected
    read = {path.split("/table/")[1].rsplit("/", 1)[0] for path in current_rows(spark, target, ["k"]).inputFiles()}
    assert read == {"tables/batch_id=5", "changes/batch_id=6"}
