"""Per-key reductions and lookups.

Every "latest" or "last" here is defined by a total order, so results do not
depend on scan order or partitioning.  Top-1 per key is written as
``row_number() == 1`` over a key window: Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so each map task ships at most one
row per key and a hot key cannot swamp one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[Column],
    keep_blank_keys: bool = False,
) -> DataFrame:
    """Keep the first row per key under ``order_by`` (whole rows).

    Typical order: ``F.desc_nulls_last("updated_at")`` then tie-breaks, so a
    NULL timestamp wins only when the key has no other.  With
    ``keep_blank_keys`` rows whose key is '' are all kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    if keep_blank_keys:
        blank = F.lit(False)
        for k in keys:
            blank = blank | (F.col(k) == "")
        ranked = df.withColumn(_RANK, F.row_number().over(w))
        return ranked.filter((F.col(_RANK) == 1) | blank).drop(_RANK)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def newest_first(df: DataFrame, column: str, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Globally sorted by ``column`` descending, NULLs last, then ``tiebreak``."""
    return df.orderBy(F.desc_nulls_last(column), *tiebreak)


def last_per_key(df: DataFrame, key: str, values: Sequence[str], order_by: str) -> DataFrame:
    """One row per key with ``values`` from its row of greatest ``order_by``.

    The winning row's values are kept even when NULL.  ``order_by`` must be
    non-NULL (an id).  Runs as a partial aggregation, so it is skew-safe.
    """
    packed = F.struct(*[F.col(v) for v in values])
    out = df.groupBy(key).agg(F.max_by(packed, F.col(order_by)).alias("__last"))
    return out.select(key, *[F.col("__last")[v].alias(v) for v in values])


def lookup(df: DataFrame, dim: DataFrame, on: str | tuple[str, str], value: str, alias: str | None = None) -> DataFrame:
    """Attach ``value`` from a key-unique ``dim``; a miss is NULL, row count unchanged.

    ``on`` is a shared column name or a (left, right) pair.  The join is a
    plain equi-join so the optimizer picks broadcast or shuffle from
    measured sizes.
    """
    left, right = (on, on) if isinstance(on, str) else on
    alias = alias or value
    d = dim.select(F.col(right).alias("__lk"), F.col(value).alias("__lv"))
    out = df.join(d, F.col(left) == F.col("__lk"), "left").drop("__lk")
    if alias in df.columns:
        out = out.drop(alias)
    return out.withColumnRenamed("__lv", alias)


def fill_from_lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str | tuple[str, str],
    target: str,
    value: str,
    blank_is_missing: bool = False,
) -> DataFrame:
    """Fill only missing ``target`` values from a key-unique ``dim``.

    A present value is kept; NULL is filled; '' is kept unless
    ``blank_is_missing``.
    """
    left, right = (on, on) if isinstance(on, str) else on
    d = dim.select(F.col(right).alias("__fk"), F.col(value).alias("__fv"))
    out = df.join(d, F.col(left) == F.col("__fk"), "left")
    own = F.col(target)
    missing = own.isNull() | (own == "") if blank_is_missing else own.isNull()
    cols = [F.when(missing, F.col("__fv")).otherwise(own).alias(target) if c == target else F.col(c) for c in df.columns]
    return out.select(*cols)


def created_after(df: DataFrame, column: str, cutoff: str) -> DataFrame:
    """Rows with ``column`` strictly after ``cutoff`` (so the instant itself is out)."""
    return df.filter(F.col(column) > F.lit(cutoff).cast("timestamp_ntz"))
