"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key that only one version has, or whose rows differ.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names the
    differing columns of a changed row, in the order of ``new``, followed by columns
    that only ``old`` has.  A column that one version lacks counts as NULL there,
    and NULL equals NULL.  ``key`` must be unique and not NULL in both versions.
    """
    columns = [c for c in (*new.columns, *[c for c in old.columns if c not in new.columns]) if c != key]

    def version(df: DataFrame, name: str) -> DataFrame:
        held = F.struct(F.lit(True).alias("held"), *[F.col(f"`{c}`") for c in df.columns if c != key])
        return df.select(F.col(key).alias(f"{name}_key"), held.alias(name))

    def value(df: DataFrame, name: str, column: str) -> Column:
        return F.col(name)[column] if column in df.columns else F.lit(None)

    both = version(old, "old").join(version(new, "new"), F.col("old_key") == F.col("new_key"), "full")
    differing = F.array_compact(
        F.array(*[F.when(~value(old, "old", c).eqNullSafe(value(new, "new", c)), F.lit(c)) for c in columns]).cast("array<string>")
    )
    change = F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed").otherwise("changed")
    rows = both.select(F.coalesce("new_key", "old_key").alias(key), change.alias("change"), differing.alias("changed_columns"))
    return rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0)).withColumn(
        "changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))
    )
