"""Spans found in texts: their column type, and one-line descriptions of them.

A span has a kind, a start and an end in characters (end exclusive), and says
whether a fixed pattern found it or the operator's own method added it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int, bool]
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
_NAMES = ("kind", "start", "end", "base")


def spans_column(text: Column, finder: Callable[[], Callable[[str], list[Span]]]) -> Column:
    """The spans that the function made by ``finder``, once per task, finds in each text; a null text has none."""

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spans = finder()
        for texts in batches:
            yield pa.array([[dict(zip(_NAMES, s)) for s in spans(t.as_py() or "")] for t in texts], _ARROW)

    return find(text)


def in_order(spans: list[Span], kinds: Sequence[str]) -> list[Span]:
    """By start, then by kind as listed."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def described(found: DataFrame, key: str, base_kinds: Sequence[str], spans: str = "spans") -> DataFrame:
    """Per row: the key, ``n_<kind>`` spans of each fixed pattern, ``base_sha256`` over
    those spans written kind:start:end, and all ``spans`` written so.
    """
    base = F.filter(spans, lambda s: s.base)
    written = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counted = F.transform(base, lambda s: s.kind)
    return found.select(
        key,
        *[(F.size(base) - F.size(F.array_remove(counted, kind))).cast("bigint").alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col(spans)).alias("spans"),
    )
