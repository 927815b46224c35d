"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> list[tuple]:
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def pandas_rows(pdf: pd.DataFrame) -> list[tuple]:
    recs = pdf.astype(object).where(pd.notna(pdf), None).to_dict("records")
    return rows_of(recs, list(pdf.columns))
