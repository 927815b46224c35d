"""Gaps and distinct values of every column of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callrecon.operators.columns import text_value


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``rows``, ``nulls``, ``blanks`` and ``distinct_values``, all exact.

    Columns become rows of (column, value), which are counted per value and then
    per column: one pass for the whole table, whose tasks send on each value once.
    Blanks are texts that are empty or only white space.  An empty table still has
    a row per column.
    """
    values = [F.struct(F.lit(i).alias("column"), text_value(F.col(f"`{f.name}`"), f.dataType).alias("value")) for i, f in enumerate(df.schema.fields)]
    counted = df.select(F.inline(F.array(*values))).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    texts = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType)]
    blank = F.col("column").isin(texts) & F.col("value").rlike(r"(?U)^\s*\z")
    sums = counted.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "column int, column_name string")
    counts = ("rows", "nulls", "blanks", "distinct_values")
    return names.join(sums, "column", "left").select("column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
