"""Jobs over the stored text tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import (
    decontamination,
    exact_dedup,
    importance,
    mixing,
    near_dedup,
    personal_data,
    sharding,
    suffix_tree,
    token_grammar,
    toxicity,
    warc,
)
from eventloom.llm import secret_scan as secrets
from eventloom.sources.tables import read_table

DOCUMENTS, PAGES, BENCHMARK, LABELS = "documents", "pages", "benchmark", "labels"
SHARDS = 40
TOXIC = 0.7


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text"))

    def count(rank: int):
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    base = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, DOCUMENTS))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of each document by the mix of all sources."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).select("row.doc_id", "size", "source_size", "target",
                                           (F.col("copies") * F.col("size")).alias("taken"))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, in shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, tables_dir, DOCUMENTS), SHARDS, carry=["doc_id"])
    return placed.select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of similar texts that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, DOCUMENTS)).drop("text_key")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is never learned from."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, LABELS), learn_from=third != 1)
    return docs.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"),
                       toxicity.toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and test item that it holds a copy of."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    found = decontamination.find_benchmark_items(docs, read_table(spark, tables_dir, BENCHMARK))
    return found.select("doc_id", F.inline("matches"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, DOCUMENTS))

    def count(rank: int):
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(personal_data.KINDS)]
    exact = F.filter("spans", lambda s: s["rank"] < len(personal_data.KINDS))
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(exact), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of the ids is never learned from."""
    tenth = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return suffix_tree.score_texts(read_table(spark, tables_dir, DOCUMENTS), tenth)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the web archives say of every page after writing and reading them."""
    def page(name: str):
        return F.regexp_extract(name, "^<urn:page:([0-9-]+)>$", 1).try_cast("long")

    return warc.archive_pages(read_table(spark, tables_dir, PAGES)).select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the compressed shards.

    ``tokenizer_file`` defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = token_grammar.token_table(read_table(spark, tables_dir, DOCUMENTS), file)
    return table.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for the words of the benchmark, and the tenth that is drawn by it."""
    return importance.resample(read_table(spark, tables_dir, DOCUMENTS), read_table(spark, tables_dir, BENCHMARK), percent=10)
