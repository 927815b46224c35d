"""Appending tables by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append(*dfs: DataFrame) -> DataFrame:
    """Rows of all inputs by column name; an absent column is NULL; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_conformed(dfs: list[DataFrame], schema: T.StructType) -> DataFrame:
    """Cast every input to ``schema``, then append them."""
    return reduce(lambda a, b: a.unionByName(b), [conform(d, schema) for d in dfs])
