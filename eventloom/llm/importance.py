"""Importance resampling: draws the documents whose words look most like a target corpus.

Words are found in UTF-8 bytes: a table of 256 entries lower-cases A-Z and
blanks ASCII separators, so a translate and a split give them. A feature is a
run of words; its checksum goes on from that of the shorter run, so no joined
string is built. Features fall into a fixed number of buckets, and a bucket's
gain says how much commoner it is in the target than in the corpus.

Documents are drawn by their mean gain plus Gumbel noise from their id, which
samples without replacement in proportion to the importance weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import materialize

# Letters and digits of ASCII, lower-cased, and all other characters' bytes stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20


def features(text: bytes | None, longest: int = LONGEST_RUN) -> tuple[int, Counter[int]]:
    """How many words a text has, and how often each run of up to ``longest`` words occurs, by checksum."""
    words = (text or b"").translate(WORD_BYTES).split()
    sums = list(map(crc32, words))
    counts = Counter(sums)
    for size in range(1, longest):
        sums = [crc32(b" " + word, start) for start, word in zip(sums, words[size:])]
        counts.update(sums)
    return len(words), counts


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """Occurrences of features per bucket over all rows; ``buckets`` numbers whatever the size of the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                _, found = features(value, longest)
                np.add.at(total, np.fromiter(found, np.int64, len(found)) % buckets, np.fromiter(found.values(), np.int64, len(found)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    buckets, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * float(in_corpus + buckets) / ((s + 1) * float(in_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id."""
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((hashed.cast("long") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int, doc_id: str = "doc_id", text: str = "text",
             target_text: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS,
             least_words: int = LEAST_WORDS, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    ``rank`` counts the drawn documents from 1 by falling score, then by
    rising id; it is null for the others. ``percent`` of the documents with at
    least ``least_words`` words are drawn. Null and empty texts have no
    features and weight 0, a null id counts as an empty one, and rows that
    repeat an id are drawn each on its own. Other columns are ignored. An
    empty target only smooths: rare words then weigh more.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1).to_pylist():
                words, found = features(value, longest)
                n = found.total()
                at = np.fromiter(found, np.int64, len(found)) % buckets
                rows.append((words, n, int(gains[at] @ np.fromiter(found.values(), np.int64, len(found))) // max(n, 1)))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    weighed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary")).mapInArrow(
        weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "importance_scores")

    # Scores are whole numbers in a range that gains and noise bound, so this table stays small, and no score has many rows.
    able = F.col("n_words") >= least_words
    per_score = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    starts = per_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"), drawn.alias("drawn")).where(
        "before < drawn")
    placed = scored.join(F.broadcast(starts), "score", "left")
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    reached = able & F.col("before").isNotNull()
    return placed.where(reached).select(*columns, F.when(rank <= F.col("drawn"), rank).cast("long").alias("rank")).unionByName(
        placed.where(~reached).select(*columns, F.lit(None).cast("long").alias("rank")))
