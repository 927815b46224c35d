"""Each operator applied to a whole table of a source folder.

Every report is a function of (spark, folder) and returns one row per
document, piece, vector pair or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrecon.llm import bytepairs, mixing, neighbours, packing, personal, quality, secrets, sharding, simhash, toxicity, vectorcodes
from callrecon.llm.spans import described
from callrecon.sources.lake import reliable_checkpoint, run_folder
from callrecon.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 16
QUERY_EVERY = 50


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The word-level tokenizer, or another file, in ``folder`` or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(), with_ids=False)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's target."""
    mix = mixing.mixed(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "taken", "virtual_finish")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the learned rules keep it."""
    judged = quality.judged(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return described(personal.personal_spans(table(spark, folder, "documents")), "doc_id", personal.KINDS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there."""
    rows = sharding.sharded(table(spark, folder, "documents"), SHARDS, run_folder(spark, "slot-maps"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "virtual_slot")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score and toxic spans, learned without the held-out fifth."""
    docs, held = table(spark, folder, "documents"), toxicity.held_out(F.col("doc_id"))
    field = toxicity.learned_field(docs, table(spark, folder, "labels").where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), toxicity.toxicity(F.col("text"), field).alias("toxicity"))
    return scored.select(
        "doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.spans"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    found = table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("spans"))
    return described(found, "doc_id", secrets.BASE_KINDS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the least doc_id of its group of near-copies."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes that they decode to."""
    ranks = tokenizer_file(name=BYTE_RANKS)
    ids = table(spark, folder, "documents").select("doc_id", bytepairs.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bytepairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code, what is lost by it, and the loss over all embeddings of its label."""
    vectors = vectorcodes.usable(table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    books = vectorcodes.learned_codebooks(vectors)
    codes = reliable_checkpoint(vectorcodes.coded(vectors, books))
    out = vectorcodes.summed_over(codes, "error", "label", "label_error")
    return out.select("vec_id", "code", "error", "label_error", vectorcodes.book_digest(books).alias("codebooks_sha256"))
