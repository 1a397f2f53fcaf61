"""Near duplicates: one-permutation hashing, banded buckets, stars, then rare shared differences.

One hash pass gives every distinct shingle set a signature: the smallest hash
per bin, with empty bins filled from bins that a random order picks (optimal
densification). Documents that agree in a whole band of bins share a bucket.
In a bucket every member is first compared with one centre only, so a group of
thousands of copies costs thousands of comparisons, not millions.

Members of buckets that then still hold several components may have similar
partners that the centre did not link them with. Two sets differ from each other
exactly where their differences from the centre differ, so what a group of copies has in
common cancels out. Two similar sets that the centre did not link must share one of the
rarest of these differences, so each member meets the others with which it does: again
first one per difference, then all that are still in other components. That
leaves out only pairs that share no bucket, cannot be similar or are linked already. Every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from eventloom.llm.components import connected_components
from eventloom.llm.shingles import mixed, shingle_set
from eventloom.session import materialize

# At similarity 0.75 a pair misses all 32 bands of 4 bins once in 200,000 times.
BINS, BAND = 128, 4
SIMILAR = 75  # percent
# Sets of n and m shingles are similar if at most UNLIKE * (n + m) / ALIKE shingles are in one of them only.
UNLIKE, ALIKE = 100 - SIMILAR, 100 + SIMILAR
# Sets in neighbouring size classes meet; each class reaches to so many times its smallest size.
SIZE_CLASS = 1.4
SHIFT = np.uint64(64 - BINS.bit_length() + 1)
DONORS = np.random.default_rng(3).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
BAND_KEYS = np.random.default_rng(4).integers(1, 1 << 63, (BINS // BAND, BAND), dtype=np.uint64) | np.uint64(1)
SHINGLED = (StructType().add("n_shingles", "long").add("set_key", "binary").add("bands", ArrayType(LongType())))
DIFFERENCE = StructType().add("n", "long").add("n_centre", "long").add("shingles", ArrayType(LongType()))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest hash per bin of a sorted, non-empty set; empty bins borrow from filled ones."""
    bins = (hashes >> SHIFT).astype(np.int64)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    out, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    out[bins[first]], filled[bins[first]] = hashes[first], True
    if not filled.all():
        empty = np.flatnonzero(~filled)
        donors = DONORS[empty]
        out[empty] = out[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return out


def band_hashes(hashes: np.ndarray) -> np.ndarray:
    """One bucket key per band of the signature."""
    return mixed((signature(hashes).reshape(-1, BAND) * BAND_KEYS).sum(axis=1, dtype=np.uint64)
                 + BAND_KEYS[:, 0]).view(np.int64)


@F.pandas_udf(SHINGLED)
def _shingled(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            hashes = shingle_set(text)
            rows.append((len(hashes), hashlib.blake2b(hashes, digest_size=16).digest(), band_hashes(hashes))
                        if len(hashes) else (0, None, None))
        yield pd.DataFrame(rows, columns=SHINGLED.names)


@F.pandas_udf(BooleanType())
def _similar(texts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    last, centre = None, None
    for nodes, ones, others in texts:
        out = []
        for node, one, other in zip(nodes, ones, others):
            if node != last:
                last, centre = node, shingle_set(one)
            member = shingle_set(other)
            common = len(np.intersect1d(centre, member, assume_unique=True))
            out.append(100 * common >= SIMILAR * (len(centre) + len(member) - common))
        yield pd.Series(out, dtype=bool)


@F.pandas_udf(DIFFERENCE)
def _difference(texts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """The shingles that only one of centre and member has, and the sizes of both sets."""
    last, centre = None, None
    for nodes, ones, others in texts:
        rows = []
        for node, one, other in zip(nodes, ones, others):
            if node != last:
                last, centre = node, shingle_set(one)
            member = shingle_set(other)
            rows.append((len(member), len(centre), np.setxor1d(centre, member, assume_unique=True).view(np.int64)))
        yield pd.DataFrame(rows, columns=DIFFERENCE.names)


def _sizes_allow(one: Column, other: Column) -> Column:
    return F.least(one, other) * 100 >= F.greatest(one, other) * SIMILAR


def _compared(pairs: DataFrame, texts: DataFrame, compare: Callable[..., Column]) -> tuple[DataFrame, Column]:
    """The (a, b) pairs with both texts, and what ``compare`` finds for them. Each pair carries one text, then meets the other."""
    one = texts.select(F.col("node").alias("a"), F.col("text").alias("one"))
    other = texts.select(F.col("node").alias("b"), F.col("text").alias("other"))
    return pairs.join(other, "b").join(one, "a"), compare("a", F.col("one").cast("binary"), F.col("other").cast("binary"))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (a, b) pairs whose full sets are similar."""
    met, similar = _compared(pairs, texts, _similar)
    return materialize(met.where(similar).select("a", "b"), "near_links")


def _open_members(shared: DataFrame, components: DataFrame) -> DataFrame:
    """(a, b): the centre and each other node of the buckets in which components are left that may not have met.

    The centre of a bucket has met all its members, so it does not count.
    """
    labelled = shared.where("node <> centre").join(components, "node", "left").select(
        "bucket", "centre", "node", F.coalesce("component", "node").alias("component"))
    several = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return materialize(labelled.join(several, "bucket").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct(),
                       "open_members")


def _rare_differences(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(centre, node, n, n_centre, excess, shingle, left): each set's differences from its centre that others share.

    All differences from one centre have one order, rarest first; ``left``
    counts those of the set from this one on. Two sets share at most as many as
    are left from their first common one. Similar sets share at least half the
    sum of their excesses: ``excess`` / ALIKE is the number of differences less
    the set's part of those that similar sets may have from each other.
    Differences with too few left for any similar set are not listed.
    """
    met, difference = _compared(members, texts, _difference)
    sets = materialize(met.select(F.col("a").alias("centre"), F.col("b").alias("node"), difference.alias("d"))
                       .select("centre", "node", "d.*"), "open_sets")
    each = sets.select("centre", "node", "n", "n_centre", (F.size("shingles") * ALIKE - F.col("n") * UNLIKE).alias("excess"),
                       F.explode("shingles").alias("shingle"))
    held = each.groupBy("centre", "shingle").agg(F.count("*").alias("held")).where("held > 1")
    # Differences that only one set has come first and meet nothing.
    own = ["centre", "node", "n", "n_centre", "excess"]
    common = each.join(held, ["centre", "shingle"]).groupBy(*own).agg(
        F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("common"))
    placed = common.select(*own, F.size("common").alias("size"), F.posexplode("common").alias("at", "one")).select(
        *own, "one.shingle", (F.col("size") - F.col("at")).alias("left"))
    return materialize(placed.where(_may_be_nearer() | _may_be_farther()), "rare_differences")


def _may_be_nearer() -> Column:
    """Whether enough is left for a similar set with a larger excess that the centre did not link."""
    return F.col("left") * 2 * ALIKE >= F.col("excess") + F.greatest(F.col("excess"), F.col("n_centre") * UNLIKE)


def _may_be_farther() -> Column:
    """Whether the centre did not link the set, and enough is left for a similar one with a smaller excess."""
    return (F.col("excess") > F.col("n_centre") * UNLIKE) & (
        F.col("left") * ALIKE * SIMILAR >= F.col("excess") * SIMILAR - F.col("n") * UNLIKE * 100)


def _rare_pairs(rare: DataFrame, components: DataFrame, stars: bool) -> DataFrame:
    """The (a, b) pairs in different components that can be similar; with ``stars``, those of one set per difference."""
    labelled = rare.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    near, far = labelled.where(_may_be_nearer()), labelled.where(_may_be_farther())
    if stars:
        near = near.groupBy("centre", "shingle").agg(F.min(F.struct("excess", "node", "n", "component", "left")).alias("first")).select(
            "centre", "shingle", "first.*")
    near, far = (side.select("centre", "shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("excess", "node", "n", "component", "left")))
                 for side, name in ((near, "n"), (far, "f")))
    return near.join(far, ["centre", "shingle"]).where(
        (F.col("component_n") != F.col("component_f")) & (F.struct("excess_n", "node_n") < F.struct("excess_f", "node_f"))
        & _sizes_allow(F.col("n_n"), F.col("n_f"))
        & (F.least("left_n", "left_f") * 2 * ALIKE >= F.col("excess_n") + F.col("excess_f"))).select(
        F.least("node_n", "node_f").alias("a"), F.greatest("node_n", "node_f").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_shingles, component_id, kept.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; a component is named by its smallest doc_id,
    and that document stays. Texts without words link with nothing and stay.
    Null ids never name a component that has others. ``text_key`` is the MD5
    of the text (null: of the empty text), which tells rows of one id apart.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.md5("text"))
    features = materialize(
        texts.select("doc_id", "text_key", _shingled(F.col("text").cast("binary")).alias("f"))
        .select(F.monotonically_increasing_id().alias("node"), "doc_id", "text_key", "f.*"), "shingle_features")

    # Equal sets are one node, carried by one of their rows.
    sets = materialize(features.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("node").alias("node"), F.min("doc_id").alias("lowest")), "shingle_sets")
    carriers = features.join(sets.select("node"), "node", "left_semi")
    # A bucket holds sets of like sizes, so that no centre is much larger than the others.
    size = F.floor(F.log(SIZE_CLASS, F.col("n_shingles")))
    members = carriers.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"), size.alias("size")).select(
        F.explode(F.array(F.xxhash64("band", "size"), F.xxhash64("band", F.col("size") + 1))).alias("bucket"), "node", "n")
    several = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = materialize(members.join(several, "bucket"), "large_buckets")
    # The text that a group's copies were made from meets more of them than any copy does, so it is the best centre.
    popular = met.groupBy("node").agg(F.sum("size").alias("meets"))
    centres = met.join(popular, "node").groupBy("bucket").agg(F.max(F.struct("meets", "node"))["node"].alias("centre"))
    shared = materialize(met.select("bucket", "node", "n").join(centres, "bucket"), "shared_buckets")

    candidates = carriers.join(shared.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "text_key")
    candidates = materialize(candidates, "near_candidates")
    bodies = materialize(texts.alias("t").join(
        candidates.alias("c"), F.expr("t.text_key = c.text_key AND t.doc_id <=> c.doc_id"))
        .select("node", "text").dropDuplicates(["node"]), "near_texts")

    sizes = candidates.join(features.select("node", "n_shingles"), "node").select(
        F.col("node").alias("centre"), F.col("n_shingles").alias("n_centre"))
    stars = shared.where("node <> centre").select("centre", "node", "n").distinct().join(sizes, "centre").where(
        _sizes_allow(F.col("n"), F.col("n_centre"))).select(F.col("centre").alias("a"), F.col("node").alias("b"))
    links = _confirmed(stars, bodies)
    components = connected_components(links)
    rare = _rare_differences(_open_members(shared, components), bodies)
    for stars in (True, False):
        more = _confirmed(_rare_pairs(rare, components, stars), bodies)
        if not more.isEmpty():
            components = connected_components(
                components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = sets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = materialize(named.join(lowest, "component").select("set_key", "component_id"), "near_components")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return features.join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"))
