"""Edge cases of the column cleaning rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callrecon.config import BLOCKED_SERIAL_KEYWORDS, COUNTRY_RECODES, COUNTRY_VOCABULARY, STATUS_RECODES
from callrecon.functions import dates, numbers, text


# Phones, names and serials below are made up for the test.
def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_digits_only(spark):
    got = one_column(spark, ["+254 700-1", "0700", "n/a", None, "2547.0", "(+254) 7"], text.digits_only)
    assert got == ["2547001", "0700", "", "", "25470", "2547"]


def test_digits_only_is_idempotent(spark):
    values = ["+254 700-1", " 07 12 ", "x"]
    once = one_column(spark, values, text.digits_only)
    assert one_column(spark, once, text.digits_only) == once


def test_strip_leading_plus(spark):
    assert one_column(spark, ["+254 700", "++1", "254", None], text.strip_leading_plus) == ["254 700", "+1", "254", None]


def test_split_name(spark):
    df = spark.createDataFrame([("Jean de Dieu",), ("Amina",), (" Ann",), ("A  B",), (None,), ("",)], "v string")
    first, last = text.split_name("v")
    assert [tuple(r) for r in df.select(first, last).collect()] == [
        ("Jean", "de Dieu"),
        ("Amina", None),
        ("", "Ann"),
        ("A", " B"),
        (None, None),
        ("", None),
    ]


def test_full_name(spark):
    df = spark.createDataFrame([(" Ann ", None), (None, None), ("A ", "  B  C ")], "a string, b string")
    assert [r[0] for r in df.select(text.full_name("a", "b")).collect()] == ["Ann", "", "A B  C"]


def test_country_rule(spark):
    values = ["COD", "Democratic Republic of Congo", "MDG", " ken ", "cod", "TZA", None, "Kenya", "ZMB", "drc"]
    got = one_column(spark, values, lambda c: text.standard_country(c, COUNTRY_RECODES, COUNTRY_VOCABULARY))
    assert got == ["DRC", "DRC", "MADAGASCAR", "KENYA", None, None, None, "KENYA", None, "DRC"]


def test_status_rule(spark):
    values = [" verified ", "Not Verified", None, "Partially Verified", "VERIFIED"]
    got = one_column(spark, values, lambda c: text.normalize_status(c, STATUS_RECODES))
    assert got == ["FULLY VERIFIED", "NOT VERIFIED", "", "PARTIALLY VERIFIED", "FULLY VERIFIED"]


def test_clean_id_text(spark):
    assert one_column(spark, ["123.0", "1.05", None], text.clean_id_text) == ["123", "1.05", ""]


def test_recorded_serial(spark):
    got = one_column(spark, ["AB123 - KE", "-X", "AB123", "ab12-KE", None, "  x  "], text.recorded_serial)
    assert got == ["AB123", "", "AB123", "ab12", "", "x"]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("sn: ab12345", "AB12345"),
        ("SN12345", "SN12345"),
        ("SN_123", "SN 123"),
        ("ab-123", "AB 123"),
        ("a1 and b2", "A1 B2"),
        ("ab1/cd2", "AB1 CD2"),
        ("BRAND1", "BR 1"),
        ("latest1", ""),
        (None, ""),
        ("Fully verified", ""),
        ("sn:EC47539539 & EC47539530", "EC47539539 EC47539530"),
    ],
)
def test_clean_serial(spark, raw, expected):
    assert one_column(spark, [raw], lambda c: text.sheet_serial(c, BLOCKED_SERIAL_KEYWORDS)) == [expected]


def test_clean_serial_alphabet(spark):
    values = ["a,b&c/d", "SN: x_y-z!!", "  ", "ünï 12", "SN::  SN 9"]
    for v in one_column(spark, values, lambda c: text.sheet_serial(c, BLOCKED_SERIAL_KEYWORDS)):
        assert v == v.strip() and "  " not in v
        assert all(ch.isascii() and (ch.isupper() or ch.isdigit() or ch == " ") for ch in v)


def test_answer_cleanup(spark):
    values = ["blank", "Blank", "['Charcoal']", "['a', 'b']", "['blank']", "[]", None]
    assert one_column(spark, values, text.clean_answer) == [None, "Blank", "Charcoal", "a', 'b", "blank", "[]", None]


def test_answer_cleanup_sql_matches_columns(spark):
    values = ["blank", "Blank", "['Charcoal']", "['a', 'b']", "['blank']", "[]", None, "['it\\'s']", "x'y"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.selectExpr(text.clean_answer_sql("v")).collect()] == one_column(spark, values, text.clean_answer)


def test_column_names():
    assert text.column_name("What fuel do you use most in your household to cook ?") == (
        "what_fuel_do_you_use_most_in_your_household_to_cook_"
    )
    assert text.column_name("A-b c") == "ab_c"
    assert text.ascii_column_name("Combien de repas préparez-vous par jour ?") == "combien_de_repas_preparezvous_par_jour_"


def test_column_name_expression_matches_python(spark):
    values = ["What fuel do you use most in your household to cook ?", "A-b c", "Préparez-vous ?", "Which stove?  "]
    assert one_column(spark, values, text.column_name_expr) == [text.column_name(v) for v in values]


def test_phone_shape(spark):
    values = [None, "", "n/a", "+2547", "2547", "0712", " +2547", "254 7"]
    assert one_column(spark, values, text.phone_shape) == [
        "null", "empty", "no_digits", "plus_digits", "digits", "local", "other", "other",
    ]


def test_to_int(spark):
    values = ["2", "2.0", " 3", "2.5", "nan", "<NA>", "", None, "1e1", "-4"]
    assert one_column(spark, values, numbers.to_int) == [2, 2, 3, None, None, None, None, None, 10, -4]


def test_default_missing(spark):
    got = one_column(spark, [None, "<NA>", "nan", "None", "3", ""], lambda c: numbers.default_missing(c, ("<NA>", "nan", "None")))
    assert got == ["0", "0", "0", "0", "3", ""]


def test_dates(spark):
    values = [
        "2025-03-01 23:30:00-03:00",
        "03/04/2025",
        "3/4/2025",
        "junk",
        "",
        None,
        "2024-08-27",
        "2024-08-27T10:11:12+03:00",
        "2024-02-30",
        "13/01/2025",
        "2024-08-27 10:11:12.123",
        "2024",
    ]
    assert one_column(spark, values, dates.to_day) == [
        dt.date(2025, 3, 1),
        dt.date(2025, 3, 4),
        dt.date(2025, 3, 4),
        None,
        None,
        None,
        dt.date(2024, 8, 27),
        dt.date(2024, 8, 27),
        None,
        None,
        dt.date(2024, 8, 27),
        None,
    ]


def test_cutoff_is_strict(spark):
    from callrecon.operators.keys import created_after

    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 0, 0, 0),), (dt.datetime(2025, 1, 1, 0, 0, 1),)], "t timestamp_ntz"
    )
    assert [r[0] for r in created_after(df, "t", "2025-01-01 00:00:00").collect()] == [dt.datetime(2025, 1, 1, 0, 0, 1)]


def test_dates_with_a_time_of_day(spark):
    from callrecon.functions.dates import parse_ts

    moments = {
        "8/27/2024 14:05": "2024-08-27 14:05:00", "8/27/2024 2:05:00 PM": "2024-08-27 14:05:00", "08/27/2024 12:00 AM": "2024-08-27 00:00:00",
        "8/27/2024 12:30:09 PM": "2024-08-27 12:30:09", "8/27/2024": "2024-08-27 00:00:00", "8/27/2024 24:05": None, "8/27/2024 13:05 PM": None,
        "8/27/2024 0:05 AM": None, "8/27/2024 9:61": None, "13/27/2024 9:01": None, "8/27/2024  9:01": None, "8/27/2024 9:01PM": None,
    }
    df = spark.createDataFrame([(t,) for t in moments], "t string")
    assert {r.t: r.at for r in df.select("t", parse_ts("t").cast("string").alias("at")).collect()} == moments


def test_counts_with_a_power_of_ten_keep_every_digit(spark):
    from callrecon.functions.numbers import to_int

    counts = {
        "12345678901234567e2": 1234567890123456700, "25e-1": None, "250e-1": 25, ".5e1": 5, "1.50E+2": 150, "-3e0": -3, "0e999": 0,
        "1e99": None, "e5": None, ".e5": None, "1e": None, "9223372036854775807": 9223372036854775807, "5.": 5,
    }
    df = spark.createDataFrame([(t,) for t in counts], "t string")
    assert {r.t: r.n for r in df.select("t", to_int("t").alias("n")).collect()} == counts
