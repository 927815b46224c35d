"""Calls matched to sales verifications, and the latest call per phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callrecon.config import REPORTING, RunConfig
from callrecon.functions.text import digits_only, split_name
from callrecon.operators.keys import created_after, latest_per_key

# Columns of the call report and of the sales verification rows, in order.
# first_name / last_name come from the caller name on call rows.
REPORT_COLUMNS = (
    "id",
    "main_contact",
    "updated_at",
    "survey_id",
    "country",
    "start",
    "activator_label",
    "activator_id",
    "survey_region",
    "survey_channel",
    "sn_mod",
    "product_name",
    "first_name",
    "alternative_phone_label",
    "residence_level1",
    "residence_level2",
    "residence_level3",
    "preferred_language_to_be_called",
    "submission_time",
    "territory_sales_manager",
    "team_leader",
    "processing_date",
    "created_at",
    "call_attempts",
    "notes",
    "is_verified",
    "last_name",
    "cx_agent",
    "follow_up_agent",
    "preferred_time_to_be_called",
    "preferred_time_to_be_called_cx",
    "status",
    "last_call_time",
    "recent_disposition",
    "priority",
    "verification_type",
    "biomass_prospect_delivery_date",
    "metadata",
)

# Columns a call row supplies itself; every other report column comes from
# the matched verification.
_CALL_OWN = {"id", "main_contact", "updated_at", "first_name", "last_name"}


def recent_calls(calls: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Calls created strictly after the cutoff."""
    return created_after(calls, "created_at", cfg.cutoff)


def sales_verifications(verifications: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Verifications of exactly the configured type (case and blanks count)."""
    return verifications.filter(F.col("verification_type") == F.lit(cfg.verification_type))


def calls_matched(calls: DataFrame, verifications: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Every (recent call, sales verification) pair sharing the raw phone text.

    NULL never matches; a phone held by k calls and m verifications gives
    k×m rows.  The optimizer splits skewed join keys at run time.
    """
    c = recent_calls(calls, cfg).select(
        F.col("id").alias("call_id"), F.col("phone"), F.col("created_at").alias("call_created_at"), F.col("updated_at").alias("call_updated_at")
    )
    p = sales_verifications(verifications, cfg).select(F.col("id").alias("verification_id"), F.col("main_contact"))
    pairs = c.join(p, c["phone"] == p["main_contact"], "inner")
    return pairs.select("call_id", "verification_id", "phone", "call_created_at", "call_updated_at")


def latest_call_report(calls: DataFrame, verifications: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Latest call per cleaned phone since the cutoff, with its verification's fields.

    Semantically: pair each recent call with every sales verification whose
    main_contact equals the call's raw phone, clean the phone to digits and
    keep, per cleaned phone, the pair with the greatest call updated_at
    (NULL only when there is no other), then call id, then verification id.

    The plan never builds the k×m pairs: within one raw phone the winning
    pair is always (best call, highest verification id), so both sides are
    first cut to one row per raw phone — partial top-1s that absorb hot
    lines such as a call-centre test number — and then joined one-to-one.
    """
    call_order = [F.desc_nulls_last("updated_at"), F.desc("id")]
    best_calls = latest_per_key(recent_calls(calls, cfg).filter(F.col("phone").isNotNull()), "phone", call_order)
    best_verifications = latest_per_key(
        sales_verifications(verifications, cfg).filter(F.col("main_contact").isNotNull()), "main_contact", [F.desc("id")]
    )
    c = best_calls.alias("c")
    p = best_verifications.alias("p")
    pairs = c.join(p, F.col("c.phone") == F.col("p.main_contact"), "inner")
    first, last = split_name(F.col("c.name"))
    own = {
        "id": F.col("c.id"),
        "main_contact": digits_only(F.col("c.phone")),
        "updated_at": F.col("c.updated_at"),
        "first_name": first,
        "last_name": last,
    }
    cols = [own[n].alias(n) if n in _CALL_OWN else F.col(f"p.{n}").alias(n) for n in REPORT_COLUMNS]
    rows = pairs.select(*cols, F.lit(cfg.call_label).alias("source_callsheet"), F.col("p.id").alias("verification_id"))
    order = [F.desc_nulls_last("updated_at"), F.desc("id"), F.desc("verification_id")]
    return latest_per_key(rows, "main_contact", order)


def sales_verification_rows(verifications: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Sales verifications with the phone reduced to digits and a source tag."""
    v = sales_verifications(verifications, cfg)
    cols = [digits_only("main_contact").alias(n) if n == "main_contact" else F.col(n) for n in REPORT_COLUMNS]
    return v.select(*cols, F.lit(cfg.verification_label).alias("source_callsheet"))


def verification_and_call_rows(calls: DataFrame, verifications: DataFrame, cfg: RunConfig = REPORTING) -> DataFrame:
    """Sales verification rows followed by latest call rows, by column name."""
    return sales_verification_rows(verifications, cfg).unionByName(
        latest_call_report(calls, verifications, cfg), allowMissingColumns=True
    )
