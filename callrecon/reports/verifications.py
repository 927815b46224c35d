"""Reports over sales verification records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callrecon.config import REPORTING
from callrecon.functions.text import full_name, normalize_status, standard_country
from callrecon.operators.keys import latest_per_key
from callrecon.operators.order import numbered_in_order
from callrecon.plans import calls as plan
from callrecon.sources.lake import reliable_checkpoint
from callrecon.sources.tables import read_table, table_path


def _verifications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_verification")


def sales_verification_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales verifications of the kept type, phone reduced to digits, tagged with their source."""
    return plan.sales_verification_rows(_verifications(spark, folder), REPORTING)


def verification_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw verification type and whether the reports keep it."""
    v = _verifications(spark, folder)
    return v.groupBy("verification_type").agg(F.count(F.lit(1)).alias("rows")).select(
        "verification_type", "rows", F.coalesce(F.col("verification_type") == REPORTING.verification_type, F.lit(False)).alias("kept")
    )


def latest_verification_per_phone(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently updated sales verification per cleaned phone."""
    rows = plan.sales_verification_rows(_verifications(spark, folder), REPORTING)
    latest = latest_per_key(rows, "main_contact", [F.desc_nulls_last("updated_at"), F.desc("id")])
    return latest.select("main_contact", "id", "updated_at", "sn_mod", "recent_disposition")


def verifications_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """All verifications with their 1-based place, newest update first."""
    v = _verifications(spark, folder).select("id", "main_contact", "updated_at")
    return numbered_in_order(v, [F.desc_nulls_last("updated_at"), F.desc("id")], "position")


def customer_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Verification first and last names joined into one display name."""
    v = _verifications(spark, folder)
    return v.select("id", full_name("first_name", "last_name").alias("name"))


def country_standardization(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text countries mapped to the standard country names."""
    v = _verifications(spark, folder)
    std = standard_country("country", REPORTING.country_recodes, REPORTING.country_vocabulary)
    return v.select("id", F.col("country").alias("raw_country"), std.alias("country"))


def duplicate_verifications_per_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned phones verified more than once, with the period covered."""
    rows = plan.sales_verification_rows(_verifications(spark, folder), REPORTING).filter(F.col("main_contact") != "")
    g = rows.groupBy("main_contact").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return g.filter(F.col("records") >= 2)


def agent_verification_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct phones and call attempts per call-centre agent."""
    rows = plan.sales_verification_rows(_verifications(spark, folder), REPORTING)
    return rows.groupBy("cx_agent").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(F.col("main_contact") != "", F.col("main_contact"))).alias("phones"),
        F.coalesce(F.sum("call_attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )


def approx_distinct_phones_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct phones per standard country (HyperLogLog++, 1% error)."""
    rows = plan.sales_verification_rows(_verifications(spark, folder), REPORTING)
    std = standard_country("country", REPORTING.country_recodes, REPORTING.country_vocabulary)
    return rows.groupBy(std.alias("country")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(F.col("main_contact") != "", F.col("main_contact")), 0.01).cast("double").alias("phones_estimate"),
    )


def approx_call_attempts_median_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median call attempts per agent (rank error under 0.01%)."""
    rows = plan.sales_verification_rows(_verifications(spark, folder), REPORTING).filter(F.col("call_attempts").isNotNull())
    return rows.groupBy("cx_agent").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("call_attempts", 0.5, 10000).cast("bigint").alias("median_attempts"),
    )


def _backfill(spark: SparkSession, folder: str) -> DataFrame:
    v = _verifications(spark, folder).select("id", "survey_id", F.col("team_leader").alias("__own"))
    regs = read_table(spark, folder, "registrations_surveys").select(F.col("id").alias("__rid"), F.col("team_leader").alias("__reg"))
    joined = v.join(regs, v["survey_id"] == regs["__rid"], "left")
    return joined.select(
        "id",
        "survey_id",
        F.coalesce(F.col("__own"), F.col("__reg")).alias("team_leader"),
        (F.col("__own").isNull() & F.col("__reg").isNotNull()).alias("filled"),
        F.col("__own"),
    )


def team_leader_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Team leaders filled from the registration the survey id points to."""
    return _backfill(spark, folder).drop("__own")


def team_leader_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many verifications have their own team leader, gain one, or stay without."""
    b = _backfill(spark, folder)
    return b.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("__own").alias("own"),
        F.count_if(F.col("filled")).alias("filled"),
        F.count_if(F.col("team_leader").isNull()).alias("missing"),
    )


def dangling_registration_references(spark: SparkSession, folder: str) -> DataFrame:
    """Verifications whose survey id points at no registration."""
    v = _verifications(spark, folder).filter(F.col("survey_id").isNotNull()).select("id", "survey_id", "verification_type")
    regs = read_table(spark, folder, "registrations_surveys").select(F.col("id").alias("__rid"))
    return v.join(regs, v["survey_id"] == regs["__rid"], "left_anti")


def survey_id_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each verification's survey id as text: '' when missing, no trailing '.0'."""
    from callrecon.functions.text import clean_id_text

    v = _verifications(spark, folder)
    return v.select("id", clean_id_text(F.col("survey_id").cast("string")).alias("survey_id"))


def phone_keyed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts and sales verifications keyed by a common phone column.

    Each table's phone column is found by name among the columns its files
    have (``phone``, else ``main_contact``) and renamed ``phone``.
    """
    from callrecon.operators.columns import resolve_key

    parts = []
    for table in ("contacts", "sales_verification"):
        df = resolve_key(spark.read.parquet(table_path(folder, table)), ["phone", "main_contact"], "phone")
        parts.append(df.select(F.lit(table).alias("source_table"), "id", "phone"))
    return parts[0].unionByName(parts[1])


def status_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Phones at each call status at the end of each month, and how many of them were new.

    A phone keeps its status until its next verification.  Only the months in
    which phones move from one status to another are counted, and running sums
    per status give the rest, so no phone is listed month after month.
    """
    rows = plan.sales_verification_rows(_verifications(spark, folder), REPORTING).filter(F.col("main_contact") != "")
    status = normalize_status("recent_disposition", REPORTING.status_recodes)
    ends = rows.groupBy("main_contact", F.trunc("created_at", "month").alias("month")).agg(
        F.max_by(status, F.struct("created_at", "id")).alias("status")
    )
    before = F.lag("status").over(Window.partitionBy("main_contact").orderBy("month"))

    def move(to: str, phones: int, new: Column) -> Column:
        return F.struct(F.col(to).alias("status"), F.lit(phones).alias("phones"), new.alias("new"))

    arrived = move("status", 1, F.col("before").isNull().cast("int"))
    moves = F.when(F.col("before").isNull(), F.array(arrived)).otherwise(F.array(arrived, move("before", -1, F.lit(0))))
    changes = reliable_checkpoint(
        ends.withColumn("before", before)
        .select("month", F.inline(moves))
        .groupBy("month", "status")
        .agg(F.sum("phones").alias("change"), F.sum("new").alias("new"))
    )
    last = F.lit(changes.agg(F.max("month")).first()[0]).cast("date")
    by_month = Window.partitionBy("status").orderBy("month")
    standing = changes.select(
        "status",
        "new",
        F.col("month").alias("since"),
        F.sum("change").over(by_month).alias("phones"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("until"),
    ).where("phones > 0")
    months = F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    new_phones = F.when(F.col("month") == F.col("since"), F.col("new")).otherwise(0).alias("new_phones")
    return standing.select("*", months).select("month", "status", "phones", new_phones)
