"""Column-set operators: projection with checks, renames, provenance, text rendering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callrecon.functions.text import column_name


class MissingColumnError(KeyError):
    """A named column is absent from the table."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnError` unless every column exists."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"missing columns {missing}; table has {df.columns}")


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select (and with a mapping, alias) columns in order; a missing one is an error."""
    if isinstance(columns, Mapping):
        require_columns(df, columns.keys())
        return df.select([F.col(src).alias(dst) for src, dst in columns.items()])
    require_columns(df, columns)
    return df.select(*columns)


def resolve_key(df: DataFrame, candidates: Sequence[str], alias: str) -> DataFrame:
    """Rename the first candidate column present to ``alias``."""
    for c in candidates:
        if c in df.columns:
            return df if c == alias else df.withColumnRenamed(c, alias)
    raise MissingColumnError(f"none of {list(candidates)} in {df.columns}")


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column by the safe-name rule; two columns landing on one name is an error."""
    names = [column_name(c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"column names clash after cleaning: {clashes}")
    return df.toDF(*names)


def map_string_columns_sql(df: DataFrame, sql_of, skip: Iterable[str] = ()) -> DataFrame:
    """Apply a rule, given as SQL text per column name, to every string column in one projection."""
    skip = set(skip)
    exprs = [
        sql_of(f.name) if isinstance(f.dataType, T.StringType) and f.name not in skip else "`" + f.name.replace("`", "``") + "`"
        for f in df.schema.fields
    ]
    return df.selectExpr(*exprs)


def text_value(c: Column, data_type: T.DataType) -> Column:
    """Text rendering of one typed value; NULL stays NULL.

    Booleans read 'True' / 'False', dates 'yyyy-MM-dd', timestamps
    'yyyy-MM-dd HH:mm:ss' (with a fraction when there is one), integers in
    plain decimal, nested values as JSON.
    """
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        # A cast keeps the wall clock as it is, also where the session's zone skips an hour.
        text = c.cast("string")
        return F.when(F.contains(text, F.lit(".")), F.rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")).otherwise(text)
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(data_type, T.VariantType):
        return F.to_json(c)
    return c.cast("string")


def to_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text in one projection (see :func:`text_value`)."""
    return df.select([text_value(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def in_enough_tasks(df: DataFrame) -> DataFrame:
    """Rows of a small table dealt to every core, for work that costs much per row.

    A table that is read in at least as many parts as there are cores stays as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def stamp(df: DataFrame, run_date=None, column: str = "process_date") -> DataFrame:
    """Add the run date as a date column; without ``run_date``, today's date.

    Reproducible runs pass a fixed date.
    """
    value = F.lit(run_date) if run_date is not None else F.current_date()
    return df.withColumn(column, value.cast("date"))
