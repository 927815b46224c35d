"""Laws of the cleaning rules over generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callrecon.config import BLOCKED_SERIAL_KEYWORDS
from callrecon.functions import numbers, text

PHONE_ALPHABET = "0123456789+-() ./na \t"
TEXT = st.lists(st.one_of(st.none(), st.text(max_size=24)), min_size=1, max_size=40)
PHONES = st.lists(st.one_of(st.none(), st.text(alphabet=PHONE_ALPHABET, max_size=20)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@SETTINGS
@given(values=PHONES)
def test_digits_only_laws(spark, values):
    once = apply(spark, values, text.digits_only)
    assert once == ["".join(ch for ch in (v or "") if ch.isdigit()) for v in values]
    assert apply(spark, once, text.digits_only) == once


@SETTINGS
@given(values=TEXT)
def test_clean_serial_alphabet(spark, values):
    for v in apply(spark, values, lambda c: text.sheet_serial(c, BLOCKED_SERIAL_KEYWORDS)):
        assert v is not None and re.fullmatch(r"(?:[A-Z0-9]+(?: [A-Z0-9]+)*)?", v), v


@SETTINGS
@given(values=TEXT)
def test_recorded_serial_has_no_hyphen_and_is_idempotent(spark, values):
    once = apply(spark, values, text.recorded_serial)
    assert all(v is not None and "-" not in v for v in once)
    assert apply(spark, once, text.recorded_serial) == once


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-10**6, 10**6).map(str), st.floats(-1e6, 1e6, allow_nan=False).map(str), st.text(max_size=5)), min_size=1, max_size=40))
def test_to_int_matches_python(spark, values):
    def expected(v):
        if v is None:
            return None
        s = v.strip()
        if re.fullmatch(r"[+-]?[0-9]+", s):
            return int(s)
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
            f = float(s)
            return int(f) if f == int(f) else None
        return None

    assert apply(spark, values, numbers.to_int) == [expected(v) for v in values]


@SETTINGS
@given(values=TEXT)
def test_strip_matches_python_for_common_white_space(spark, values):
    white = " \t\n\r  "
    padded = [None if v is None else white[len(v) % 6] + v + white[(len(v) + 1) % 6] for v in values]
    got = apply(spark, padded, text.strip)
    for v, g in zip(padded, got):
        if v is None:
            assert g is None
        elif not any(ch in v for ch in "\x1c\x1d\x1e\x1f"):
            assert g == v.strip()
