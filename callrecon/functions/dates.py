"""Lenient date parsing for the legacy call sheet.

Accepted shapes: ISO 'yyyy-MM-dd', optionally followed by a time (' ' or
'T', optional seconds and fraction) and an optional UTC offset; and the
declared layouts such as 'M/d/yyyy' (month first, one- or two-digit month and
day), optionally followed by a time such as '14:05', '14:05:30' or '2:05 PM'.  The written wall-clock value is kept: an offset never shifts the date.
Impossible dates, other shapes, '' and NULL give NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from callrecon.functions.text import _col

_ISO = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?))?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?: ([AP]M))?)?\z"


def _iso(t: Column) -> Column:
    day = F.regexp_extract(t, _ISO, 1)
    clock = F.regexp_extract(t, _ISO, 2)
    text = F.when(clock == "", day).otherwise(F.concat_ws(" ", day, clock))
    return F.when(t.rlike(_ISO), text.try_cast("timestamp_ntz"))


def _mdy(t: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(t, _MDY, i)

    def two(c: Column) -> Column:
        return F.lpad(c, 2, "0")

    day = F.concat_ws("-", part(3), two(part(1)), two(part(2)))
    hour, half = part(4).try_cast("int"), part(7)
    # Hours before and after noon count from 12, 1, 2 to 11.
    in_day = F.when(half == "", hour).when(hour.between(1, 12), hour % 12 + F.when(half == "PM", 12).otherwise(0))
    second = F.when(part(6) == "", "00").otherwise(part(6))
    moment = F.concat(day, F.lit(" "), two(in_day.cast("string")), F.lit(":"), part(5), F.lit(":"), second)
    return F.when(t.rlike(_MDY), F.when(part(4) == "", day).otherwise(moment).try_cast("timestamp_ntz"))


_LAYOUTS = {"M/d/yyyy": _mdy}


def parse_ts(c: Column | str, formats: Iterable[str] = ("M/d/yyyy",)) -> Column:
    """Wall-clock timestamp of a date text, NULL when unreadable.

    Typed timestamps and dates pass through as timestamp_ntz.
    """
    t = _col(c).cast("string")
    parsers = [_iso(t)]
    for fmt in formats:
        if fmt not in _LAYOUTS:
            raise ValueError(f"unsupported date layout {fmt!r}; known: {sorted(_LAYOUTS)}")
        parsers.append(_LAYOUTS[fmt](t))
    return F.coalesce(*parsers)


def to_day(c: Column | str, formats: Iterable[str] = ("M/d/yyyy",)) -> Column:
    """Calendar date written in the text (see :func:`parse_ts`)."""
    return parse_ts(c, formats).cast("date")
