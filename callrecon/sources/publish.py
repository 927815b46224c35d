"""Publishing tables all-or-nothing, and delimited exports for bulk loading.

A published table is a folder of versions.  Each version is written by one
Spark job into its own sub-folder; Spark's commit protocol adds the
``_SUCCESS`` marker only when every task has committed.  Readers take the
newest committed version, so they see either the previous table or the new
one, never a part, and a failed write leaves the previous version readable.

Versions are named ``<UTC time>-<key>``.  Publishing again with the key of the
newest version does nothing, which makes a restarted run idempotent.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.operators.columns import to_text

SUCCESS = "_SUCCESS"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _hadoop(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p, _ = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Committed version names of a published table, oldest first."""
    return [v for v in list_dirs(spark, target) if exists(spark, f"{target}/{v}/{SUCCESS}")]


def current_version_path(spark: SparkSession, target: str) -> str | None:
    versions = committed_versions(spark, target)
    return f"{target}/{versions[-1]}" if versions else None


def version_key(*parts: object) -> str:
    """A short stable key from the parts that determine a table's content (and the library version)."""
    from callrecon import __version__

    return hashlib.sha256("\x1f".join(map(str, (*parts, __version__))).encode()).hexdigest()[:16]


def published(spark: SparkSession, target: str, key: str) -> str | None:
    """The folder of the newest committed version if it has this ``key``."""
    newest = current_version_path(spark, target)
    return newest if newest and newest.endswith(f"-{key}") else None


def publish(
    df: DataFrame, target: str, key: str, partitions: int | None = None, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as a new committed version of ``target``; returns its folder.

    When the newest committed version has this ``key`` nothing is written.
    An older version with it is written again as the newest, so readers always
    see what was published last.  A version folder left without a commit marker
    by a stopped run is never read.  ``partition_by``
    lays the version out in folders by those columns, so readers filtering
    on them skip the other folders.
    """
    spark = df.sparkSession
    if newest := published(spark, target, key):
        return newest
    path = f"{target}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{key}"
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_published(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """The newest committed version of a published table.

    With ``schema`` (a StructType) the columns come back with those types and
    in that order, including folder-partition columns.
    """
    path = current_version_path(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return read_version(spark, path, schema)


def read_version(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """One version folder of a published table (see :func:`read_published`)."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def publish_text_table(df: DataFrame, target: str, key: str) -> str:
    """Publish ``df`` with every column stored as text (NULL stays NULL)."""
    return publish(to_text(df), target, key)


# -- delimited export -------------------------------------------------------

NULL_MARKER = "\\N"


def delimited_field(c: Column, null_marker: str = NULL_MARKER) -> Column:
    """One text value as a field of a tab-separated line.

    NULL is the null marker; '' is written as ""; a value holding a tab,
    quote, newline or carriage return is quoted with inner quotes doubled;
    blanks at the ends are kept.
    """
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(c.isNull(), F.lit(null_marker))
        .when(c == "", F.lit('""'))
        .when(c.rlike('[\t"\n\r]'), quoted)
        .otherwise(c)
    )


def delimited_lines(df: DataFrame, sep: str = "\t", null_marker: str = NULL_MARKER) -> DataFrame:
    """One ``line`` per row: the row's text values joined by ``sep``."""
    text = to_text(df)
    fields = [delimited_field(F.col(f"`{c}`"), null_marker) for c in text.columns]
    return text.select(F.concat_ws(sep, *fields).alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", null_marker: str = NULL_MARKER) -> str:
    """Write headerless delimited text files to ``path`` (one folder of part files)."""
    delimited_lines(df, sep, null_marker).write.mode("errorifexists").text(path)
    return path


def read_lines(spark: SparkSession, path: str, columns: list[str], sep: str = "\t", null_marker: str = NULL_MARKER) -> DataFrame:
    """The logical lines of exported files, one row each (column ``line``).

    The files are read back with a quote-aware parser, so a quoted value
    holding a line break stays inside its line; each record is then encoded
    again exactly as it was written.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    records = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_marker)
        .option("multiLine", True)
        # Otherwise the first line break found decides, which may be a carriage return inside a value.
        .option("lineSep", "\n")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return delimited_lines(records, sep, null_marker)
