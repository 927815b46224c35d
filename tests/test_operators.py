"""Properties of the DataFrame operators."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callrecon.operators import keys, reshape
from callrecon.operators.graph import connected_components
from callrecon.operators.order import numbered_in_order
from callrecon.reports import verifications

# Phones, names and serials below are made up for the test.
T = dt.datetime


def test_latest_per_key_prefers_timestamps_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", T(2025, 1, 1, 9), 2), ("a", T(2025, 1, 1, 10), 3), ("b", None, 4), ("b", None, 5),
         ("c", T(2025, 1, 1), 6), ("c", T(2025, 1, 1), 7)],
        "k string, ts timestamp_ntz, id long",
    )
    out = keys.latest_per_key(df, "k", [F.desc_nulls_last("ts"), F.desc("id")])
    assert sorted((r.k, r.id) for r in out.collect()) == [("a", 3), ("b", 5), ("c", 7)]


def test_latest_per_key_ignores_partitioning(spark):
    rows = [(f"k{i % 7}", T(2025, 1, 1) + dt.timedelta(hours=i % 5), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id long")
    order = [F.desc_nulls_last("ts"), F.desc("id")]
    a = sorted(tuple(r) for r in keys.latest_per_key(df.repartition(1), "k", order).collect())
    b = sorted(tuple(r) for r in keys.latest_per_key(df.repartition(13, "id"), "k", order).collect())
    assert a == b and len({r[0] for r in a}) == len(a) == 7


def test_keep_blank_keys(spark):
    df = spark.createDataFrame([("", 1), ("", 2), ("x", 3), ("x", 4)], "k string, id long")
    out = keys.latest_per_key(df, "k", [F.desc("id")], keep_blank_keys=True)
    assert sorted(r.id for r in out.collect()) == [1, 2, 4]


def test_last_per_key_keeps_a_null_winner(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", 2, None)], "k string, id long, v string")
    assert keys.last_per_key(df, "k", ["v"], "id").collect()[0].v is None


def test_lookup_keeps_row_count(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, k string")
    dim = spark.createDataFrame([("a", 10)], "k string, v long")
    out = keys.lookup(df, dim, "k", "v")
    assert out.count() == 3 and sorted((r.id, r.v) for r in out.collect()) == [(1, 10), (2, None), (3, None)]


def test_fill_from_lookup(spark):
    df = spark.createDataFrame([(1, "own"), (1, None), (1, ""), (2, None)], "k long, t string")
    dim = spark.createDataFrame([(1, "dim")], "k long, t string")
    assert [r.t for r in keys.fill_from_lookup(df, dim, "k", "t", "t").orderBy(F.col("t").asc_nulls_last()).collect()] == [
        "", "dim", "own", None
    ]
    filled = keys.fill_from_lookup(df, dim, "k", "t", "t", blank_is_missing=True)
    assert sorted(str(r.t) for r in filled.collect()) == ["None", "dim", "dim", "own"]


def test_widen_policies(spark):
    df = spark.createDataFrame([("p", "q1", "a", 1), ("p", "q1", None, 2), ("p", "q2", "c", 3), ("r", "q2", "d", 4)],
                               "k string, n string, v string, id long")
    wide = reshape.widen(df, "k", "n", "v", ["q1", "q2", "q3"], order_by="id", on_duplicate="latest")
    assert sorted(tuple(r) for r in wide.collect()) == [("p", None, "c", None), ("r", None, "d", None)]
    with pytest.raises(Exception, match="repeated entry"):
        reshape.widen(df, "k", "n", "v", ["q1", "q2"], on_duplicate="error").collect()


def test_numbered_in_order_matches_a_full_sort(spark, medium):
    got = [(r.id, r.position) for r in verifications.verifications_newest_first(spark, medium).collect()]
    t = pq.read_table(os.path.join(medium, "sales_verification.parquet"), columns=["id", "updated_at"]).to_pylist()
    ordered = sorted(t, key=lambda r: (r["updated_at"] is None, -(r["updated_at"].timestamp() if r["updated_at"] else 0), -r["id"]))
    assert got == [(r["id"], i) for i, r in enumerate(ordered, 1)]


def test_numbered_in_order_small(spark):
    df = spark.createDataFrame([(i, (i * 7) % 11) for i in range(50)], "id long, v long")
    out = numbered_in_order(df, [F.desc("v"), F.asc("id")]).collect()
    assert [r.position for r in out] == list(range(1, 51))
    assert [(r.v, -r.id) for r in out] == sorted(((r.v, -r.id) for r in out), reverse=True)


def components_brute_force(nodes, links):
    parent = {n: n for n in nodes}
    for a, b in links:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_chain_and_star(spark):
    links = [(f"{i:03d}", f"{i + 1:03d}") for i in range(40)] + [("900", f"{j}") for j in range(901, 920)] + [("500", "500x")]
    nodes = ["777"]
    ndf = spark.createDataFrame([(n,) for n in nodes], "phone string")
    ldf = spark.createDataFrame(links, "src string, dst string")
    got = {r.phone: (r.cluster, r.size) for r in connected_components(ndf, ldf, "phone").collect()}
    assert got == components_brute_force(nodes, links)


def test_history_read_fails_on_a_missing_column(spark, small):
    import tempfile

    from callrecon.operators.columns import MissingColumnError
    from callrecon.sources.tables import read_history

    folder = tempfile.mkdtemp(prefix="callrecon-history-")
    spark.read.parquet(os.path.join(small, "historical_call_sheet.parquet")).drop("cc_name").write.parquet(
        os.path.join(folder, "historical_call_sheet.parquet")
    )
    with pytest.raises(MissingColumnError):
        read_history(spark, folder)


def test_normalize_names_and_clashes(spark):
    from callrecon.operators.columns import normalize_names

    df = spark.createDataFrame([(1, 2)], "`What fuel?` int, `A-b c` int")
    assert normalize_names(df).columns == ["what_fuel", "ab_c"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_names(clash)


def test_stamp(spark):
    from callrecon.operators.columns import stamp

    df = stamp(spark.range(2), dt.date(2030, 1, 1))
    assert {r.process_date for r in df.collect()} == {dt.date(2030, 1, 1)}
    assert stamp(spark.range(1)).first().process_date == dt.date.today()


def test_wall_clock_is_kept_where_the_zone_skips_an_hour(spark):
    from callrecon.operators.columns import to_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("select timestamp_ntz'2025-03-09 02:30:00' as a, timestamp_ntz'2025-03-09 02:30:00.5' as b")
        assert tuple(to_text(times).first()) == ("2025-03-09 02:30:00", "2025-03-09 02:30:00.500000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_questions_with_one_column_name_are_named(spark):
    from callrecon.plans.surveys import answer_columns

    questions = spark.createDataFrame([(62, 8, "How many?"), (63, 8, "How many")], "id long, survey_id long, question string")
    with pytest.raises(ValueError, match="How many"):
        answer_columns(questions)


def test_accents_standing_alone_leave_column_names(spark):
    from callrecon.functions.text import column_name, column_name_expr

    text = "Cafe\u0301 cr\u00e8me 2"
    got = spark.createDataFrame([(text,)], "q string").select(column_name_expr("q")).first()[0]
    assert got == column_name(text) == "cafe_cr\u00e8me_2"
