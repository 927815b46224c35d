"""Reports over contacts, survey questions and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.config import REPORTING
from callrecon.functions.text import answer_options, clean_answer, column_name_expr, strip_leading_plus
from callrecon.plans import surveys as plan
from callrecon.sources.lake import reliable_checkpoint
from callrecon.sources.tables import Sources, read_table


def question_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Safe column name of each survey question text (accents kept)."""
    q = read_table(spark, folder, "survey_questions")
    return q.select("id", "question", column_name_expr("question").alias("column_name"))


def answer_value_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored answer with its cleaned form."""
    r = read_table(spark, folder, "survey_responses").select(F.col("answer").alias("raw_answer")).distinct()
    return r.select("raw_answer", clean_answer("raw_answer").alias("answer"))


def selected_survey_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The verification survey's questions."""
    return plan.selected_questions(read_table(spark, folder, "survey_questions"), REPORTING)


def selected_survey_answers_long(spark: SparkSession, folder: str) -> DataFrame:
    """Responses of recent contacts to the selected questions, one row each."""
    src = Sources.from_folder(spark, folder)
    return plan.selected_answers_long(src.contacts, src.questions, src.responses, REPORTING)


def survey_answers_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per contact phone, one column per selected question."""
    src = Sources.from_folder(spark, folder)
    return plan.survey_answers_wide(src.contacts, src.questions, src.responses, REPORTING)


def survey_answer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(phone, question text) pairs holding more than one response."""
    long = selected_survey_answers_long(spark, folder)
    long = long.select(strip_leading_plus("phone").alias("phone"), "question", "answer", "response_id").filter(F.col("phone").isNotNull())
    g = long.groupBy("phone", "question").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_distinct("answer").alias("distinct_answers"),
        F.max("response_id").alias("latest_response_id"),
    )
    return g.filter(F.col("answers") > 1)


def contacts_since_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts created after the cutoff; the filter is pushed into the scan."""
    return plan.recent_contacts(read_table(spark, folder, "contacts"), REPORTING)


def contacts_sharing_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Phones (one leading '+' removed) held by two or more contacts."""
    c = read_table(spark, folder, "contacts").select("id", strip_leading_plus("phone").alias("phone")).filter(F.col("phone").isNotNull())
    g = c.groupBy("phone").agg(F.count(F.lit(1)).alias("contacts"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    return g.filter(F.col("contacts") >= 2)


def orphan_survey_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses pointing at a missing contact, question or both."""
    r = read_table(spark, folder, "survey_responses").select(F.col("id").alias("response_id"), "contact_id", "survey_question_id")
    c = read_table(spark, folder, "contacts").select(F.col("id").alias("__cid"), F.lit(True).alias("__has_c"))
    q = read_table(spark, folder, "survey_questions").select(F.col("id").alias("__qid"), F.lit(True).alias("__has_q"))
    j = r.join(c, r["contact_id"] == c["__cid"], "left").join(q, r["survey_question_id"] == q["__qid"], "left")
    no_c, no_q = F.col("__has_c").isNull(), F.col("__has_q").isNull()
    missing = F.when(no_c & no_q, "both").when(no_c, "contact").when(no_q, "question")
    return j.filter(no_c | no_q).select("response_id", missing.alias("missing"))


def survey_results(spark: SparkSession, folder: str) -> DataFrame:
    """How many contacts gave each answer to each question, and their share of those who answered it.

    A contact's latest response to a question counts; each choice of a multiple
    choice counts by itself.
    """
    questions = read_table(spark, folder, "survey_questions").select("survey_id", F.col("id").alias("question_id"), "question")
    latest = (
        read_table(spark, folder, "survey_responses")
        .groupBy("contact_id", F.col("survey_question_id").alias("question_id"))
        .agg(F.max_by(F.struct("answer"), "id")["answer"].alias("answer"))
        .withColumn("options", answer_options("answer"))
        .where(F.size("options") > 0)
    )
    # One more entry per contact, NULL, counts those who gave any answer.
    entries = F.concat("options", F.array(F.lit(None).cast("string")))
    counts = latest.select("question_id", F.explode(entries).alias("option")).groupBy("question_id", "option").agg(F.count(F.lit(1)).alias("respondents"))
    counts = reliable_checkpoint(counts)
    answered = counts.where(F.col("option").isNull()).select("question_id", F.col("respondents").alias("answered"))
    out = counts.where(F.col("option").isNotNull()).join(questions.join(answered, "question_id"), "question_id")
    return out.select("survey_id", "question_id", "question", "option", "respondents", (F.col("respondents") / F.col("answered")).alias("share"))
