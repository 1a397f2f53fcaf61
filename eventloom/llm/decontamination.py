"""Benchmark decontamination: rare word trigrams find passages, alignment scores them.

The trigrams of the test items are counted over the whole corpus. In every run
of a few trigrams of an item the rarest is a seed, so that each part of an item
has one, however common its words are. Where a document holds a seed, the
stretch around it is aligned with the item (Smith-Waterman over words), which
also scores edited and paraphrased copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

WORD = re.compile(r"[^\W_]+")
GRAM = 3
# Of this many neighbouring trigrams the rarest is a seed.
SPAN = 3
MATCH, MISS, GAP = 2, -1, -1
# Least share of the score that a full copy of the item would get.
SIMILAR = 0.5
# Items sent to the workers at once; a larger benchmark takes more blocks.
BLOCK_BYTES = 4_000_000
BITS = 21
MATCHES = ArrayType(StructType().add("item_id", "long").add("similarity", "double")
                    .add("first_word", "integer").add("last_word", "integer"))


class Items(NamedTuple):
    """A block of test items: word codes (from 1), and where each known trigram occurs."""

    codes: dict[str, int]
    ids: list[int]
    words: list[np.ndarray]
    grams: np.ndarray
    places: list[list[tuple[int, int]]]


def _grams(words: np.ndarray) -> np.ndarray:
    """One number per trigram, 0 if any of its words is unknown."""
    if len(words) < GRAM:
        return np.empty(0, np.int64)
    a, b, c = words[:-2], words[1:-1], words[2:]
    return np.where((a > 0) & (b > 0) & (c > 0), (a << (2 * BITS)) | (b << BITS) | c, 0)


def _coded(text: str | None, codes: dict[str, int]) -> np.ndarray:
    words = WORD.findall(text.lower()) if text else []
    return np.fromiter((codes.get(w, 0) for w in words), np.int64, len(words))


def read_items(rows) -> Items:
    """Items from (item_id, text) rows; one of fewer than three words has no trigram and is never found."""
    codes: dict[str, int] = {}
    ids, words, places = [], [], {}
    for item_id, text in rows:
        ids.append(item_id)
        words.append(np.array([codes.setdefault(w, len(codes) + 1) for w in WORD.findall((text or "").lower())], np.int64))
        for at, gram in enumerate(_grams(words[-1]).tolist()):
            places.setdefault(gram, []).append((len(ids) - 1, at))
    grams = np.array(sorted(places), np.int64)
    return Items(codes, ids, words, grams, [places[g] for g in grams.tolist()])


def _known(grams: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions in ``grams``, positions in the sorted ``known``) of the trigrams in both."""
    at = np.flatnonzero(grams)
    if not len(known) or not len(at):
        return at[:0], at[:0]
    where = np.minimum(np.searchsorted(known, grams[at]), len(known) - 1)
    hit = known[where] == grams[at]
    return at[hit], where[hit]


def rare_seeds(items: Items, counts: np.ndarray) -> Items:
    """``items`` with only the seeds among its trigrams; ``counts`` are their numbers in the corpus."""
    keep: dict[int, set[tuple[int, int]]] = {}
    for item, words in enumerate(items.words):
        grams = _grams(words)
        where = np.searchsorted(items.grams, grams)
        for start in range(max(1, len(grams) - SPAN + 1)) if len(grams) else ():
            span = where[start:start + SPAN]
            at = int(np.lexsort((span, counts[span]))[0])
            keep.setdefault(int(span[at]), set()).add((item, start + at))
    order = sorted(keep)
    return items._replace(grams=items.grams[order], places=[sorted(keep[k]) for k in order])


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: (score, first, last) with places in ``words``."""
    size = len(words)
    steps = GAP * np.arange(size + 1)
    above, from_above = np.zeros(size + 1, np.int64), np.arange(size + 1)
    best = (0, 0, -1)
    for word in item:
        row, start = np.zeros(size + 1, np.int64), np.arange(size + 1)
        # Unknown words are 0 and match nothing.
        diagonal = above[:-1] + np.where(words == word, MATCH, MISS)
        up = above[1:] + GAP
        better = np.maximum(diagonal, up)
        taken = better > 0
        row[1:][taken] = better[taken]
        start[1:][taken] = np.where(diagonal >= up, np.where(above[:-1] > 0, from_above[:-1], np.arange(size)),
                                    from_above[1:])[taken]
        # Gaps in the item: the best earlier cell, less a penalty per step, as one running maximum.
        raised = row - steps
        lead = np.maximum.accumulate(raised)
        source = np.maximum.accumulate(np.where(raised == lead, np.arange(size + 1), 0))
        above, from_above = lead + steps, start[source]
        end = int(above.argmax())
        if above[end] > best[0]:
            best = (int(above[end]), int(from_above[end]), end - 1)
    return best


def item_matches(text: str | None, seeds: Items) -> list[tuple[int, float, int, int]]:
    """(item_id, similarity, first word, last word) of each item that ``text`` holds, best place each."""
    words = _coded(text, seeds.codes)
    stretches: dict[int, list[list[int]]] = {}
    for at, gram in zip(*(x.tolist() for x in _known(_grams(words), seeds.grams))):
        for item, place in seeds.places[gram]:
            size = len(seeds.words[item])
            slack = size // 4 + 2
            low, high = max(0, at - place - slack), at - place + size + slack
            known = stretches.setdefault(item, [])
            if known and low <= known[-1][1] and known[-1][1] - known[-1][0] < 4 * size + 64:
                known[-1][1] = max(known[-1][1], high)
                known[-1][0] = min(known[-1][0], low)
            else:
                known.append([low, high])
    found = []
    for item, places in stretches.items():
        full = MATCH * len(seeds.words[item])
        score, first, last = max((s, low + a, low + b) for low, high in places
                                 for s, a, b in [align(seeds.words[item], words[low:high])])
        if score >= SIMILAR * full:
            found.append((seeds.ids[item], score / full, first, last))
    return sorted(found)


def _corpus_counts(docs: DataFrame, text: str, items: Items) -> np.ndarray:
    """How often each trigram of the block occurs in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        counts = np.zeros(len(block.grams), np.int64)
        for batch in batches:
            for body in batch.column(0).to_pylist():
                np.add.at(counts, _known(_grams(_coded(body, block.codes)), block.grams)[1], 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["gram", "n"])

    counts = np.zeros(len(items.grams), np.int64)
    for gram, n in docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    return counts


def _matcher(seeds: Broadcast):
    @F.pandas_udf(MATCHES)
    def matches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(("item_id", "similarity", "first_word", "last_word"), m))
                              for m in item_matches(t, seeds.value)] for t in batch], dtype=object)
    return matches


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "matches") -> DataFrame:
    """``docs`` with the array ``into`` of the test items that each text holds.

    ``benchmark`` has item_id and text. It is worked through in blocks of
    bounded size, each against all documents, so its size is not limited by a
    worker's memory. Null and empty texts hold nothing.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = docs.withColumn(into, F.array().cast(MATCHES))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = read_items(rows.select("item_id", "text").orderBy("item_id", "text").collect())
        if not len(items.grams):
            continue
        seeds = docs.sparkSession.sparkContext.broadcast(rare_seeds(items, _corpus_counts(docs, text, items)))
        found = found.withColumn(into, F.concat(into, _matcher(seeds)(docs[text])))
    return found
