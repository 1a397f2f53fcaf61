"""Exact duplicates by counting quotient filters over text fingerprints.

Each partition turns the 64-bit fingerprints of its texts into a counting
quotient filter: the top bits choose a quotient, and each quotient keeps its
sorted remainders with their counts. Filters merge without loss, quotient by
quotient, by merging the sorted remainders. A fingerprint seen once belongs
to a text without a copy; only texts whose fingerprint was seen more often are
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.session import materialize

RUN = "quotient int, remainders array<long>, counts array<long>"
CHUNK = 2_000_000


def filter_runs(fingerprints: np.ndarray, counts: np.ndarray, quotient_bits: int) -> pa.RecordBatch:
    """The filter of these fingerprints: a run of sorted remainders per quotient in use."""
    values, where = np.unique(fingerprints.astype(np.uint64), return_inverse=True)
    totals = np.bincount(where, weights=counts, minlength=len(values)).astype(np.int64)
    shift = np.uint64(64 - quotient_bits)
    quotients, starts = np.unique(values >> shift, return_index=True)
    remainders = (values & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    offsets = pa.array(np.append(starts, len(values)).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array(quotients.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(remainders)),
        pa.ListArray.from_arrays(offsets, pa.array(totals)),
    ], ["quotient", "remainders", "counts"])


def _build(quotient_bits: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            if sum(map(len, held)) >= CHUNK:
                yield filter_runs(whole := np.concatenate(held), np.ones(len(whole)), quotient_bits)
                held = []
        if held:
            yield filter_runs(whole := np.concatenate(held), np.ones(len(whole)), quotient_bits)
    return build


def _merge(quotient_bits: int):
    """Merges runs that arrive sorted by quotient; holds one batch and the last quotient."""
    shift = np.uint64(64 - quotient_bits)

    def repeated(values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        totals = np.add.reduceat(counts, starts) if len(starts := _starts(values)) else counts
        more = totals > 1
        return pa.RecordBatch.from_arrays([pa.array(values[starts][more].view(np.int64)), pa.array(totals[more])],
                                          ["fingerprint", "rows"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            runs = batch.column(1)
            sizes = np.diff(runs.offsets.to_numpy())
            tops = np.repeat(batch.column(0).to_numpy().astype(np.uint64), sizes) << shift
            values = np.concatenate([values, tops | runs.flatten().to_numpy().astype(np.uint64)])
            counts = np.concatenate([counts, batch.column(2).flatten().to_numpy()])
            order = np.argsort(values, kind="stable")  # sorted runs: the merge sort finds them
            values, counts = values[order], counts[order]
            if len(values):
                split = int(np.searchsorted(values, (values[-1] >> shift) << shift))
                yield repeated(values[:split], counts[:split])
                values, counts = values[split:], counts[split:]
        yield repeated(values, counts)
    return merge


def _starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int = 16) -> DataFrame:
    """(fingerprint, rows) of the values of a one-column table that occur more than once."""
    runs = fingerprints.mapInArrow(_build(quotient_bits), RUN)
    return runs.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(
        _merge(quotient_bits), "fingerprint long, rows long")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     quotient_bits: int = 16) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; null counts as the empty text. The
    largest doc_id of a group stays. Rows that repeat both id and text are one
    document stored twice and share its decision; a null id stays only in a
    group that has no other.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    repeated = materialize(repeated_fingerprints(texts.select("fingerprint"), quotient_bits), "repeated_texts")
    groups = (
        texts.join(repeated.select("fingerprint"), "fingerprint", "left_semi")
        .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return rows.join(materialize(groups, "text_groups"), "text_sha256", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")
