"""Turns the stored documents into shards of training text.

Each stage takes all documents that the one before it kept, and its decisions
are final: toxic documents go, one document of each group of near copies
stays, documents that hold a benchmark item go, sources are mixed to their
weights (so a document may repeat), and the mix is dealt into shards.

Documents keep all their columns, whatever these are called. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.decontamination import find_benchmark_items
from eventloom.llm.mixing import mix_sources, word_count
from eventloom.llm.near_dedup import near_duplicates
from eventloom.llm.queries import BENCHMARK, DOCUMENTS, LABELS, SHARDS, TOXIC
from eventloom.llm.sharding import shard_by_bytes
from eventloom.llm.toxicity import fit_toxicity, toxicity_score
from eventloom.session import materialize
from eventloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit; null and empty texts hold no marker and stay."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, LABELS))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and every document without one.

    Texts without words have no near copies. Of rows that repeat both id and
    text, a null text being empty, one stays.
    """
    found = near_duplicates(docs).where("kept").groupBy("doc_id", "text_key").agg(F.count("*").alias("n"))
    kept = materialize(found, "kept_documents").alias("k")
    rows = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), F.struct("*").alias("row")).alias("d")
    rows = rows.join(kept, F.expr("d.text_key = k.text_key AND d.doc_id <=> k.doc_id")).select("d.*", "k.n")
    # Only rows that are stored more than once need to meet.
    repeated = rows.where("n > 1").dropDuplicates(["doc_id", "text_key"])
    return rows.where("n = 1").unionByName(repeated).select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item; null and empty texts hold none."""
    found = find_benchmark_items(docs.select(F.struct("*").alias("row")), read_table(spark, sf_dir, BENCHMARK), text="row.text")
    return found.where("size(matches) = 0").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a null source is one of its own, a null text has no words."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    taken = mix_sources(sized).where("copies > 0")
    return taken.select("row.document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it, ``slot``; these replace columns of the same names."""
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return shard_by_bytes(docs, SHARDS, carry=own).select("row.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
