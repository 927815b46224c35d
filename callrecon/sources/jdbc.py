"""Reading operational tables over JDBC, split into parallel id ranges.

Each table read is split on its id column into ``partitions`` ranges
between the smallest and largest id, so executors fetch in parallel instead
of one connection pulling the whole table.  Results are cast to the
declared schemas.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.sources import schemas


def read_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of ``sql`` run in the source database (one connection)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def id_bounds(spark: SparkSession, url: str, table: str, id_column: str, properties: Mapping[str, str] | None = None):
    row = read_query(spark, url, f"SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}", properties).first()
    return row["lo"], row["hi"]


def read_table_by_id_range(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A whole source table read in ``partitions`` parallel id ranges, with its declared schema."""
    schema = schemas.SOURCES[table]
    id_column = schemas.ID_COLUMNS[table]
    lo, hi = id_bounds(spark, url, table, id_column, properties)
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url, table, column=id_column, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=partitions, properties=props
        )
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, url: str, names, partitions: int, properties: Mapping[str, str] | None = None) -> dict:
    """Name -> whole table, each read in parallel id ranges."""
    return {n: read_table_by_id_range(spark, url, n, partitions, properties) for n in names}


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    driver = properties.get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def replace_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str], all_text: bool = True) -> None:
    """Replace a warehouse table as a whole: readers see the old or the new table.

    The rows are first loaded in parallel into a staging table (every column
    as text when ``all_text``; the PostgreSQL dialect stores strings as
    TEXT).  One short transaction then drops the old table and renames the
    staging table into place; on failure it is rolled back, the old table
    stays readable, the staging table this call created is dropped and the
    error is raised.  Needs a database whose DDL is transactional.
    """
    import uuid

    from callrecon.operators.columns import to_text

    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    out = to_text(df) if all_text else df
    conn = _connection(df.sparkSession, url, properties)
    try:
        stmt = conn.createStatement()
        try:
            out.write.jdbc(url, staging, mode="errorifexists", properties=dict(properties))
            conn.setAutoCommit(False)
            stmt.execute(f"DROP TABLE IF EXISTS {table}")
            stmt.execute(f"ALTER TABLE {staging} RENAME TO {table.split('.')[-1]}")
            conn.commit()
        except Exception:
            if not conn.getAutoCommit():
                conn.rollback()
                conn.setAutoCommit(True)
            stmt.execute(f"DROP TABLE IF EXISTS {staging}")
            raise
    finally:
        conn.close()
