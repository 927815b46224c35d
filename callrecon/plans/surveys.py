"""Survey answers of recent contacts, long and wide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callrecon.config import REPORTING, RunConfig
from callrecon.functions.text import ascii_column_name, literal_map, strip_leading_plus
from callrecon.operators.keys import created_after
from callrecon.operators.reshape import widen


def selected_questions(questions: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Questions with id in the configured range or extra ids, and survey in the configured surveys."""
    lo, hi = cfg.question_id_range
    in_ids = F.col("id").between(lo, hi)
    if cfg.extra_question_ids:
        in_ids = in_ids | F.col("id").isin(list(cfg.extra_question_ids))
    return questions.filter(in_ids & F.col("survey_id").isin(list(cfg.survey_ids))).select("id", "survey_id", "question")


def recent_contacts(contacts: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Contacts created strictly after the cutoff, with names and phone."""
    return created_after(contacts, "created_at", cfg.cutoff).select("id", "first_name", "last_name", "phone")


def selected_answers_long(contacts: DataFrame, questions: DataFrame, responses: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """One row per response of a recent contact to a selected question."""
    q = selected_questions(questions, cfg).select(F.col("id").alias("__qid"), "question")
    c = recent_contacts(contacts, cfg).select(F.col("id").alias("__cid"), "first_name", "last_name", "phone")
    r = responses.select(F.col("id").alias("response_id"), "survey_question_id", "contact_id", "answer")
    joined = r.join(q, r["survey_question_id"] == q["__qid"]).join(c, r["contact_id"] == c["__cid"])
    return joined.select("response_id", "contact_id", "first_name", "last_name", "phone", "question", "answer")


def answer_columns(questions: DataFrame, cfg: RunConfig = REPORTING) -> list[tuple[int, str]]:
    """(question id, column name) of every selected question, in question order.

    Column names are the question text cleaned to a-z, 0-9 and '_'; equal
    texts share a column, and different texts landing on one name are an error.  Columns are ordered by the lowest
    question id holding each name.  Only the bounded question list reaches
    the driver.
    """
    rows = selected_questions(questions, cfg).select("id", "question").collect()
    text_of: dict[str, str] = {}
    for r in rows:
        other = text_of.setdefault(ascii_column_name(r["question"]), r["question"])
        if other != r["question"]:
            raise ValueError(f"two questions give one column name: {other!r} and {r['question']!r}")
    return sorted(((r["id"], ascii_column_name(r["question"])) for r in rows), key=lambda t: t[0])


def survey_answers_wide(
    contacts: DataFrame,
    questions: DataFrame,
    responses: DataFrame,
    cfg: RunConfig = REPORTING,
    columns: list[tuple[int, str]] | None = None,
) -> DataFrame:
    """One row per contact phone (one leading '+' removed), one column per question.

    A value is the raw answer text, NULL where the phone has none.  Several
    answers to one column (repeat answers, contacts sharing a phone, equal
    texts in two surveys) resolve to the highest response id, even if NULL,
    or raise under ``on_duplicate_answer="error"``.
    """
    columns = answer_columns(questions, cfg) if columns is None else columns
    names = list(dict.fromkeys(name for _, name in columns))
    id_to_name = literal_map({str(i): n for i, n in columns})
    r = responses.filter(F.col("survey_question_id").isin([i for i, _ in columns])).select(
        F.col("id").alias("__rid"),
        F.col("contact_id"),
        F.try_element_at(id_to_name, F.col("survey_question_id").cast("string")).alias("__col"),
        F.col("answer"),
    )
    c = recent_contacts(contacts, cfg).select(F.col("id").alias("__cid"), strip_leading_plus("phone").alias("phone"))
    long = r.join(c, r["contact_id"] == c["__cid"]).filter(F.col("phone").isNotNull())
    return widen(long, "phone", "__col", "answer", names, order_by="__rid", on_duplicate=cfg.on_duplicate_answer)
