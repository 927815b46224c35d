"""The report command line."""

from __future__ import annotations

import os
import tempfile

from callrecon.reports.__main__ import available, main


def test_lists_reports():
    names = available()
    assert {"master_call_sheet", "latest_call_report", "survey_answers_wide", "phone_identity_clusters"} <= set(names)


def test_writes_a_report(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="callrecon-cli-"), "out")
    main(["verification_type_profile", small, out])
    assert spark.read.parquet(out).count() == available()["verification_type_profile"](spark, small).count()
