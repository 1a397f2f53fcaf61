"""Toxicity scores of texts whose disguised words have been restored.

The features are whole words and word beginnings. Those that mark toxic rows
more often than chance would, given how many were tried, enter a regularised
logistic regression; a document's score is its probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from eventloom.llm.deobfuscation import DISGUISED, STANDS_FOR, character_model, joined, restore
from eventloom.session import materialize

LETTERS = re.compile(r"[^\W\d_]+")
EDGES = "".join(map(chr, (*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127))))
# Punctuation that stands for no letter.
PLAIN_EDGES = "".join(c for c in EDGES if c not in STANDS_FOR)
BEGINNINGS = (4, 5, 6, 7)
# The classifier is fitted on at most this many labelled rows of each class, drawn by a hash of the id.
SAMPLE = 20_000
# Expected share of toxic rows among those that hold a marker of toxicity.
PURITY = 0.97
LEAST_EVIDENCE = -4.0
PENALTY, TOXIC_WEIGHT = 0.1, 3.0
# A task remembers what so many tokens hold, and passes its feature counts on when it holds so many.
REMEMBERED, HELD_FEATURES = 200_000, 200_000


class ToxicityModel(NamedTuple):
    characters: np.ndarray
    weights: dict[str, float]
    intercept: float


def token_features(token: str, characters: np.ndarray) -> set[str]:
    """Words and word beginnings of a token, after restoring it if it looks disguised.

    A symbol at its edge may be punctuation or stand for a letter: both readings count.
    """
    out = set()
    for reading in {token.strip(EDGES), token.strip(PLAIN_EDGES)}:
        if DISGUISED.search(reading):
            reading = restore(reading, characters)
        for word in LETTERS.findall(reading.lower()):
            out.add(word + "$")
            out.update(word[:k] for k in BEGINNINGS if len(word) >= k)
    return out


def _known_features(characters: np.ndarray, known) -> Callable[[str | None], set[str]]:
    """Features of a text that are in ``known``; remembers what recent tokens hold."""
    seen: dict[str, tuple[str, ...]] = {}

    def of(text: str | None) -> set[str]:
        found: set[str] = set()
        for token in set(joined(text or "").split()):
            hits = seen.get(token)
            if hits is None:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                hits = seen[token] = tuple(f for f in token_features(token, characters) if f in known)
            found.update(hits)
        return found
    return of


def _counts(characters: np.ndarray):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()

        def held() -> pd.DataFrame:
            names = list(toxic.keys() | clean.keys())
            return pd.DataFrame({"feature": names, "toxic": [toxic[f] for f in names], "clean": [clean[f] for f in names]})

        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"]):
                features = set()
                for token in set(joined(text or "").split()):
                    features |= token_features(token, characters)
                (toxic if label else clean).update(features)
                if len(toxic) + len(clean) > HELD_FEATURES:
                    yield held()
                    toxic.clear()
                    clean.clear()
        yield held()
    return count


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 learn_from: Column | None = None) -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic) and the texts of ``docs``.

    ``learn_from`` is a condition on the label rows that may be learned from.
    The character model reads all texts. Without rows of both classes every
    document scores the share of toxic rows, 0 if there are none.
    """
    characters = character_model(docs, text)
    usable = labels.where("toxic IN (0, 1)") if learn_from is None else labels.where(learn_from).where("toxic IN (0, 1)")
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for k in (0, 1)]
    sample = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")  # at most 2 * SAMPLE ids
        .groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity_sample")
    n_toxic, n = sample.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    if n_toxic in (0, n):
        return ToxicityModel(characters, {}, np.inf if n_toxic else -np.inf)

    counts = materialize(
        sample.mapInPandas(_counts(characters), "feature string, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 1"),
        "toxicity_features")
    tried, share = max(counts.count(), 1), n_toxic / n
    evidence = (F.col("toxic") * float(np.log(PURITY / share)) + F.col("clean") * float(np.log((1 - PURITY) / (1 - share)))
                - float(np.log(tried)))
    features = [r.feature for r in counts.where(evidence > LEAST_EVIDENCE)
                .orderBy(evidence.desc(), "feature").collect()]  # the sample bounds them
    if not features:
        return ToxicityModel(characters, {}, float(np.log(share / (1 - share))))

    known = frozenset(features)

    @F.pandas_udf(ArrayType(StringType()))
    def active(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = _known_features(characters, known)
        for batch in texts:
            yield pd.Series([sorted(of(t)) for t in batch], dtype=object)

    rows = materialize(sample.select(F.col("toxic").cast("double").alias("label"), active("text").alias("active"),
                                     F.when(F.col("toxic") == 1, TOXIC_WEIGHT).otherwise(1.0).alias("weight")),
                       "toxicity_rows")
    vectors = CountVectorizerModel.from_vocabulary(features, "active", "features").transform(rows).coalesce(4).cache()
    fitted = LogisticRegression(weightCol="weight", standardization=False, maxIter=60,
                                regParam=PENALTY / (n + (TOXIC_WEIGHT - 1) * n_toxic)).fit(vectors)
    vectors.unpersist()
    return ToxicityModel(characters, dict(zip(features, map(float, fitted.coefficients.toArray()))), fitted.intercept)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without any marker."""

    @F.pandas_udf(DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of, weights = _known_features(model.characters, model.weights), model.weights
        for batch in texts:
            logits = np.array([model.intercept + sum(weights[f] for f in sorted(of(t))) for t in batch], float)
            yield pd.Series(np.exp(-np.logaddexp(0, -logits)))

    return score(text)
