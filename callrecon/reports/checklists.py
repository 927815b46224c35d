"""Reports over the agents' checklist documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.config import REPORTING
from callrecon.functions import documents as D
from callrecon.functions.text import digits_only
from callrecon.operators.columns import in_enough_tasks
from callrecon.operators.graph import connected_components
from callrecon.operators.reshape import (
    ITEMS,
    checklist_column,
    checklist_names,
    checklist_rows,
    checklist_values,
    distinct_items,
    flatten_checklist,
    stored_items,
    usable,
    usable_items,
    with_checklist_items,
)
from callrecon.sources.lake import reliable_checkpoint, run_folder
from callrecon.sources.tables import read_table


def _verifications(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return in_enough_tasks(read_table(spark, folder, "sales_verification").select(*columns))


def metadata_document_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each checklist document parses and holds a verification list."""
    v = _verifications(spark, folder, "id", "metadata")
    docs = v.select("id", D.parse_document(F.col("metadata")).alias("__doc"))
    items = D.checklist_items(F.col("__doc"))
    return docs.select(
        "id",
        F.col("__doc").isNotNull().alias("parsed"),
        items.isNotNull().alias("verification_is_list"),
        F.when(items.isNotNull(), F.size(items)).cast("int").alias("item_count"),
    )


def checklist_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Two text columns per checklist item name for every verification row."""
    items = stored_items(_verifications(spark, folder, "id", "metadata"), "metadata")
    names = checklist_names(items, REPORTING.required_checklist_items, REPORTING.known_optional_checklist_items)
    return checklist_values(items, names)


def checklist_item_names(spark: SparkSession, folder: str) -> DataFrame:
    """Item names of usable documents, with the number of documents holding each."""
    v = usable_items(_verifications(spark, folder, "metadata"), "metadata")
    names = v.select(F.explode_outer(F.array_distinct(F.col(ITEMS)["name"])).alias("name"))
    return names.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("documents"))


def checklist_items_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of every readable verification list, one row each."""
    return checklist_rows(_verifications(spark, folder, "id", "metadata"), "metadata", "id")


def checklist_verification_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per item name: rows marked verified, not verified, open, and rows with a correction."""
    v = usable_items(_verifications(spark, folder, "metadata"), "metadata")
    rows = v.select(F.explode_outer(distinct_items(F.col(ITEMS))).alias("it")).filter(F.col("it").isNotNull())
    status = F.col("it.verified_status")
    updated = F.col("it.updated_to")
    return rows.groupBy(F.col("it.name").alias("name")).agg(
        F.count_if(status == "True").alias("verified_true"),
        F.count_if(status == "False").alias("verified_false"),
        F.count_if(status.isNull()).alias("verified_null"),
        F.count_if(updated.isNotNull()).alias("updated"),
    )


def quarantine_reasons(v: DataFrame) -> DataFrame:
    """Rows whose checklist cannot be used, with the first reason that applies."""
    parsed = v.select("id", "metadata", D.parse_document(F.col("metadata")).isNotNull().alias("__parsed"))
    staged = with_checklist_items(parsed, "metadata")
    reason = (
        F.when(F.col("metadata").isNull() | (F.col("metadata") == ""), "empty")
        .when(~F.col("__parsed"), "malformed")
        .when(F.col(ITEMS).isNull(), "no_list")
        .when(~usable(F.col(ITEMS)), "incomplete_item")
    )
    return staged.select("id", reason.alias("reason"), "metadata").filter(F.col("reason").isNotNull())


def metadata_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable checklist rows, written to a side table and read back from it."""
    path = run_folder(spark, "metadata_quarantine")
    quarantine_reasons(_verifications(spark, folder, "id", "metadata")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def phone_links(rows: DataFrame, names) -> tuple[DataFrame, DataFrame]:
    """Phone nodes and links from rows with a cleaned ``main_contact`` and their checklist corrections.

    The per-row phones are materialized once, so the documents are parsed a
    single time for both the nodes and the links.
    """
    flat = flatten_checklist(rows.select("id", "main_contact", "metadata"), "metadata", names)
    phones = reliable_checkpoint(
        flat.select(
            F.col("main_contact").alias("main"),
            F.array(*[digits_only(checklist_column(n, "updated_to")) for n in ("phone", "alternative_phone_number")]).alias("corrected"),
        )
    )
    nodes = phones.select(F.explode_outer(F.array_prepend(F.col("corrected"), F.col("main"))).alias("phone"))
    nodes = nodes.filter(F.col("phone") != "").distinct()
    links = phones.select(F.col("main").alias("src"), F.explode_outer(F.col("corrected")).alias("dst")).filter(
        (F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst"))
    )
    return nodes, links


def phone_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Phones grouped into customers through checklist phone corrections and alternative numbers."""
    rows = _verifications(spark, folder, "id", "main_contact", "metadata").withColumn("main_contact", digits_only("main_contact"))
    nodes, links = phone_links(rows, REPORTING.required_checklist_items)
    return connected_components(nodes, links, "phone", "src", "dst")
