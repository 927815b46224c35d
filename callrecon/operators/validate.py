"""Serial match and format validity flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_length(df: DataFrame, column: str) -> int | None:
    """Longest text in ``column`` over the whole table, NULLs ignored.

    A distributed aggregate; only the one number reaches the driver.
    """
    return df.agg(F.max(F.length(column))).first()[0]


def match_flag(a: Column | str, b: Column | str) -> Column:
    """``a`` equals ``b`` exactly; never NULL."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.coalesce(a == b, F.lit(False))


def valid_format_flag(c: Column | str, min_len: int, max_len: int | None) -> Column:
    """Only A-Z and 0-9, length between ``min_len`` and ``max_len``; never NULL.

    With ``max_len`` below ``min_len`` (or unknown) every flag is false.
    """
    c = F.col(c) if isinstance(c, str) else c
    if max_len is None or max_len < min_len:
        return F.lit(False)
    ok = c.rlike(r"^[A-Z0-9]+\z") & F.length(c).between(min_len, max_len)
    return F.coalesce(ok, F.lit(False))
