"""Reading the source tables of a run from a lake folder.

A source folder holds one Parquet dataset per table, named
``<table>.parquet``.  Tables are read with their declared schemas; Spark
then prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from callrecon.operators.columns import project, require_columns
from callrecon.sources import schemas


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One source table with its declared schema; a declared column that the files lack is an error."""
    path, schema = table_path(folder, table), schemas.SOURCES[table]
    require_columns(spark.read.parquet(path), schema.fieldNames())
    return spark.read.schema(schema).parquet(path)


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A Parquet dataset keeping only ``columns`` (as text, in that order).

    A missing column is an error rather than a silent NULL.
    """
    df = spark.read.parquet(path)
    return project(df, list(columns))


@dataclass(frozen=True)
class Sources:
    """The source tables of one run, read lazily."""

    calls: DataFrame
    verifications: DataFrame
    contacts: DataFrame
    surveys: DataFrame
    questions: DataFrame
    responses: DataFrame
    registrations: DataFrame
    history: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        def t(name: str) -> DataFrame:
            return read_table(spark, folder, name)

        return cls(
            calls=t("calls_report_accumulated"),
            verifications=t("sales_verification"),
            contacts=t("contacts"),
            surveys=t("surveys"),
            questions=t("survey_questions"),
            responses=t("survey_responses"),
            registrations=t("registrations_surveys"),
            history=read_history(spark, folder),
        )

    def replace(self, **changes: DataFrame) -> "Sources":
        return Sources(**{**self.__dict__, **changes})


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy call sheet, keeping its 15 reporting columns as text."""
    from callrecon.config import SHEET_COLUMNS

    df = read_parquet(spark, table_path(folder, "historical_call_sheet"), SHEET_COLUMNS)
    return df.select([df[c].cast("string").alias(c) for c in SHEET_COLUMNS])
