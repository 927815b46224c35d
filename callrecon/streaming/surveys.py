"""Streaming maintenance of the wide survey-answer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.config import REPORTING, RunConfig
from callrecon.functions.text import literal_map, strip_leading_plus
from callrecon.operators.reshape import widen
from callrecon.plans.surveys import answer_columns, recent_contacts
from callrecon.sources.tables import read_table
from callrecon.streaming.common import batch_writer, current_rows, run_to_completion, stream_table
from callrecon.sources.publish import exists


def answer_updates(responses: DataFrame, contacts: DataFrame, columns: list[tuple[int, str]], cfg: RunConfig = REPORTING) -> DataFrame:
    """Streaming aggregation: per (phone, answer column), the answer of the highest response id."""
    id_to_name = literal_map({str(i): n for i, n in columns})
    r = responses.filter(F.col("survey_question_id").isin([i for i, _ in columns])).select(
        F.col("id").alias("__rid"),
        "contact_id",
        F.try_element_at(id_to_name, F.col("survey_question_id").cast("string")).alias("__col"),
        "answer",
    )
    c = recent_contacts(contacts, cfg).select(F.col("id").alias("__cid"), strip_leading_plus("phone").alias("phone"))
    long = r.join(c, r["contact_id"] == c["__cid"]).filter(F.col("phone").isNotNull())
    return long.groupBy("phone", "__col").agg(F.max_by("answer", "__rid").alias("answer"), F.max("__rid").alias("__rid"))


def run_survey_answers_wide(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    cfg: RunConfig = REPORTING,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the wide answer table from the response stream; returns the table."""
    columns = answer_columns(read_table(spark, folder, "survey_questions"), cfg)
    names = list(dict.fromkeys(n for _, n in columns))
    responses = stream_table(spark, folder, "survey_responses", max_files_per_trigger)
    updates = answer_updates(responses, read_table(spark, folder, "contacts"), columns, cfg)
    run_to_completion(updates.writeStream.outputMode("update").foreachBatch(batch_writer(target, ["phone", "__col"])), checkpoint)
    if not exists(spark, target):
        long = spark.createDataFrame([], "phone string, __col string, answer string, __rid bigint")
    else:
        long = current_rows(spark, target, ["phone", "__col"])
    return widen(long, "phone", "__col", "answer", names, order_by="__rid", on_duplicate="latest")
