"""Reading counts written as text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from callrecon.functions.text import _col, strip

# Digits with an optional fraction of zeros; the digits are read as they stand.
_WHOLE = r"^([+-]?[0-9]+)(?:\.0*)?\z"
# Sign, digits before and after the point, and a power of ten of up to three digits.
_POWER = r"^([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)[eE]([+-]?)0*([0-9]{1,3})\z"


def plain_decimal(c: Column | str) -> Column:
    """A number with a power of ten written out: '1.5E3' gives '1500', '2e-3' gives '0.002'.

    The point moves within the text, so every digit stays.  Other texts are unchanged.
    """
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _POWER, i)

    power = F.concat(part(4), part(5)).try_cast("int")
    point = F.length(part(2)) + power
    digits = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), part(2), part(3))
    point = F.greatest(point, F.lit(1))
    whole = F.regexp_replace(F.rpad(F.substring(digits, F.lit(1), point), point, "0"), "^0+(?=[0-9])", "")
    fraction = F.regexp_replace(F.substring(digits, point + 1, F.length(digits)), r"0+\z", "")
    written = F.concat(part(1), whole, F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(""))
    return F.when(c.rlike(_POWER), written).otherwise(c)


def to_int(c: Column | str) -> Column:
    """Integer value of a decimal text with integral value, else NULL.

    '2', '2.0', ' 3' and '4e2' give 2, 2, 3 and 400; '2.5', 'nan', '<NA>', ''
    and NULL give NULL.  No digit is lost on the way, up to the largest bigint.
    """
    t = plain_decimal(strip(_col(c).cast("string")))
    return F.when(t.rlike(_WHOLE), F.regexp_extract(t, _WHOLE, 1).try_cast("bigint"))


def default_missing(c: Column | str, tokens: Iterable[str], default: str = "0") -> Column:
    """``default`` when the text is NULL or exactly one of ``tokens``."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(list(tokens)), F.lit(default)).otherwise(c)
