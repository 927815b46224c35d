"""A training corpus from raw documents, stage by stage.

``run(spark, folder)`` reads ``documents`` and applies the stages in order;
each stage's result is written before the next one reads it.  All but the last
return documents with their columns; the last returns packed sequences.

    from corpus_pipeline import run
    run(spark, "/lake/sources").write.parquet("/lake/training/sequences")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.llm import mixing, packing, quality, secrets, simhash
from callrecon.llm.reports import table, tokenizer_file
from callrecon.sources.lake import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rules learned from ``labels`` keep."""
    return quality.good_documents(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_rows(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each piece and its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of a folder's documents; intermediate tables lie in a new run folder."""
    docs, target = table(spark, folder, "documents"), run_folder(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(target, str(i))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
