"""Phone texts across the sources: digits, shapes and presence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.functions.text import digits_only, phone_shape
from callrecon.operators.order import running_within
from callrecon.sources.tables import read_table

# Source table -> its phone column.
PHONE_COLUMNS = {
    "contacts": "phone",
    "sales_verification": "main_contact",
    "calls_report_accumulated": "phone",
    "registrations_surveys": "main_contact",
}

# The fewest digits of a phone after its leading 0 or calling code.
LEAST_NATIONAL_DIGITS = 8


def stored_phones(spark: SparkSession, folder: str) -> DataFrame:
    """(source_table, row_id, raw_phone) for every row of every phone-holding source."""
    parts = [
        read_table(spark, folder, t).select(F.lit(t).alias("source_table"), F.col("id").alias("row_id"), F.col(c).alias("raw_phone"))
        for t, c in PHONE_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def phone_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored phone with its digits-only form."""
    return stored_phones(spark, folder).withColumn("digits", digits_only("raw_phone"))


def phone_format_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (source table, phone shape)."""
    p = stored_phones(spark, folder)
    return p.groupBy("source_table", phone_shape("raw_phone").alias("shape")).agg(F.count(F.lit(1)).alias("rows"))


def cross_source_phone_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned phones per combination of sources that know them."""
    p = stored_phones(spark, folder).select("source_table", digits_only("raw_phone").alias("phone")).filter(F.col("phone") != "")
    flags = {
        "in_contacts": "contacts",
        "in_verifications": "sales_verification",
        "in_calls": "calls_report_accumulated",
        "in_registrations": "registrations_surveys",
    }
    per_phone = p.groupBy("phone").agg(*[F.bool_or(F.col("source_table") == t).alias(n) for n, t in flags.items()])
    return per_phone.groupBy(*flags).agg(F.count(F.lit(1)).alias("phones"))


def phone_events(spark: SparkSession, folder: str) -> DataFrame:
    """(phone, event_at, source_table, source_id) of every record that belongs to a phone."""

    def events(table: str, rows: DataFrame, phone: str) -> DataFrame:
        return rows.select(
            digits_only(phone).alias("phone"), F.col("created_at").alias("event_at"), F.lit(table).alias("source_table"), F.col("id").alias("source_id")
        )

    contacts = read_table(spark, folder, "contacts")
    answers = read_table(spark, folder, "survey_responses").select("id", "contact_id", "created_at")
    answers = answers.join(contacts.select(F.col("id").alias("contact_id"), F.col("phone").alias("of_contact")), "contact_id")
    calls = read_table(spark, folder, "calls_report_accumulated").dropDuplicates(["id"])
    all_events = [
        events("registrations_surveys", read_table(spark, folder, "registrations_surveys"), "main_contact"),
        events("contacts", contacts, "phone"),
        events("calls_report_accumulated", calls, "phone"),
        events("sales_verification", read_table(spark, folder, "sales_verification"), "main_contact"),
        events("survey_responses", answers, "of_contact"),
    ]
    return reduce(DataFrame.unionByName, all_events).where(F.col("phone") != "")


def customer_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Everything known about a phone in order of time, with the days between events."""
    events = phone_events(spark, folder).withColumn("one", F.lit(1))
    placed = running_within(events, "phone", ["event_at", "source_table", "source_id"], total="one", last="event_at")
    gap = F.col("event_at") - F.col("last_before")

    def part(unit: str) -> Column:
        return F.extract(F.lit(unit), gap)

    micros = (((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60 + part("SECOND")) * 1_000_000
    return placed.select(
        "phone",
        (F.col("total_before") + 1).cast("bigint").alias("position"),
        "event_at",
        "source_table",
        "source_id",
        (micros.cast("double") / 86_400_000_000).alias("days_since_previous"),
    )


def local_phone_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Phones stored in local form (one leading 0) with the stored international number that ends like them.

    Each distinct phone is listed under the national number it may hold: a local
    one without its 0, any other without a calling code of one to three digits.
    """
    per_phone = phone_digits(spark, folder).groupBy("digits").agg(F.count(F.lit(1)).alias("rows"))
    digits = F.col("digits")

    def form(national: Column, local: Column, rows: Column, international: Column) -> Column:
        return F.struct(national.alias("national"), local.alias("local"), rows.alias("rows"), international.alias("international"))

    nothing = F.lit(None)
    local = F.array(form(F.substr(digits, F.lit(2)), digits, F.col("rows"), nothing.cast("string")))
    others = F.array(*[form(F.substr(digits, F.lit(n + 1)), nothing.cast("string"), nothing.cast("bigint"), digits) for n in (1, 2, 3)])
    forms = per_phone.select(F.inline(F.when(digits.startswith("0"), local).otherwise(others)))
    usable = (F.length("national") >= LEAST_NATIONAL_DIGITS) & ~F.col("national").startswith("0")
    found = forms.where(usable).groupBy("national").agg(
        F.max("local").alias("local_phone"), F.max("rows").alias("rows"), F.count("international").alias("candidates"), F.max("international").alias("found")
    )
    only = F.when(F.col("candidates") == 1, F.col("found")).alias("international_phone")
    return found.where(F.col("local_phone").isNotNull()).select("local_phone", only, "candidates", "rows")
