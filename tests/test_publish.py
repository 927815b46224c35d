"""Publishing all-or-nothing and the delimited export."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from callrecon.sources import publish as pub


@pytest.fixture()
def target():
    return os.path.join(tempfile.mkdtemp(prefix="callrecon-publish-"), "table")


def test_publish_and_failed_write_keeps_previous(spark, target):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    pub.publish(first, target, "k1")
    assert sorted(tuple(r) for r in pub.read_published(spark, target).collect()) == [(1, "a"), (2, "b")]
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        pub.publish(failing, target, "k2")
    assert sorted(tuple(r) for r in pub.read_published(spark, target).collect()) == [(1, "a"), (2, "b")]
    second = spark.createDataFrame([(3, "c")], "id long, v string")
    pub.publish(second, target, "k3")
    assert [tuple(r) for r in pub.read_published(spark, target).collect()] == [(3, "c")]


def test_publish_same_key_is_idempotent(spark, target):
    df = spark.createDataFrame([(1,)], "id long")
    p1 = pub.publish(df, target, "same")
    p2 = pub.publish(spark.createDataFrame([(9,)], "id long"), target, "same")
    assert p1 == p2 and [r.id for r in pub.read_published(spark, target).collect()] == [1]


def test_delimited_lines(spark, target):
    df = spark.createDataFrame(
        [("plain", None, "", True), ("tab\there", 'say "hi"', " pad ", False), ("line\nbreak", "cr\rx", "x", None)],
        "a string, b string, c string, d boolean",
    )
    pub.write_delimited(df, target)
    got = sorted(r.line for r in pub.read_lines(spark, target, df.columns).collect())
    assert got == sorted(
        [
            'plain\t\\N\t""\tTrue',
            '"tab\there"\t"say ""hi"""\t pad \tFalse',
            '"line\nbreak"\t"cr\rx"\tx\t\\N',
        ]
    )
    raw = "".join(open(os.path.join(target, f)).read() for f in sorted(os.listdir(target)) if f.startswith("part-"))
    assert 'plain\t\\N\t""\tTrue\n' in raw
