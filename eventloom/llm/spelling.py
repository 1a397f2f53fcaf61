"""Spelling variants: words that differ by one letter, found through pairs of trie nodes.

Every beginning of a word is a node of a trie, every ending a node of the trie
of reversed words. A word without its letter at some position is the pair of
the node before and the node after it; a gap between two letters is such a
pair too. Two words that share a pair differ by exactly one replaced letter
(both leave one out) or one inserted letter (one leaves it out where the other
has a gap), and all such words share one. Pairs are two integers, however long
the words are.

The tries are numbered without being held in one place. Some words of the
vocabulary split its sorted order into ranges. Nodes on the paths of these
split words are numbered once and known to all tasks; every other node lies in
one range only, and the task of that range numbers it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import count
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import materialize

# Latin letters by their code, A-Z lower-cased; all else separates words. Codes beyond 255 become question marks first.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
LEAST_LETTERS, LEAST_SEEN = 5, 3
# Words of a range of the sorted vocabulary, on average. Numbers hold their range above this many bits.
RANGE_WORDS = 10_000
RANGE_BITS = 40
ROOT = 0
# A task passes its word counts on when it holds this many words.
HELD_WORDS = 500_000


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of Latin letters, A-Z in lower case, one byte per letter."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_seen: int = LEAST_SEEN) -> DataFrame:
    """(word, n) of all words with enough letters and occurrences; null texts have none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in held]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0).to_pylist():
                held.update(w for w in letter_runs(value) if len(w) >= least_letters)
                if len(held) >= HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    found = docs.select(text).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_seen)


class TrieNumbers:
    """Numbers the trie nodes on the paths of words that come in sorted order.

    Nodes on the paths of ``known`` words keep their numbers, others take the next of ``fresh``.
    """

    def __init__(self, fresh: Iterator[int], known: list[tuple[str, list[int]]]):
        self.fresh, self.known = fresh, known
        self.word, self.nodes = "", [ROOT]

    def path(self, word: str) -> list[int]:
        """Nodes of the beginnings of ``word``, from the empty one to the whole word."""
        nodes = self.nodes[:len(commonprefix((self.word, word))) + 1]
        for other, numbered in self.known:
            nodes += numbered[len(nodes):len(commonprefix((other, word))) + 1]
        nodes += [next(self.fresh) for _ in range(len(word) + 1 - len(nodes))]
        self.word, self.nodes = word, nodes
        return nodes


def number_trie(vocabulary: DataFrame, word: str, range_words: int = RANGE_WORDS) -> DataFrame:
    """Distinct words with ``nodes``, those of their beginnings, and ``place``, which rises with the word."""
    split = F.pmod(F.xxhash64(word), F.lit(range_words)) == 0
    splits = sorted(r[0] for r in vocabulary.where(split).select(word).collect())  # one word in range_words
    numbers = TrieNumbers(count(ROOT + 1), [])
    known = [(s, numbers.path(s)) for s in splits]

    @F.pandas_udf("int")
    def range_of(words: pd.Series) -> pd.Series:
        return words.map(lambda w: bisect_right(splits, w)).astype("int32")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            nodes, places = [], []
            for at, value in zip(*(batch.column(name).to_pylist() for name in ("range", word))):
                if at != current:
                    current, place = at, count(at << RANGE_BITS)
                    trie = TrieNumbers(count((at + 1) << RANGE_BITS), known[max(0, at - 1):at + 1])
                nodes.append(trie.path(value))
                places.append(next(place))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.list_(pa.int64())), pa.array(places, pa.int64())],
                                             [*batch.schema.names, "nodes", "place"])

    ranged = vocabulary.withColumn("range", range_of(word)).repartition("range").sortWithinPartitions("range", word)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranged.schema)
    return ranged.mapInArrow(numbered, f"{columns}, nodes array<long>, place long").drop("range")


def near_words(words: DataFrame, range_words: int = RANGE_WORDS) -> DataFrame:
    """(id, word, n, n_near, best) for distinct ``words`` (word, n).

    ``id`` rises with the word in code-point order, ``n_near`` counts the
    words at one edit, and ``best`` is (n, -id) of the most frequent of them,
    the smallest of equals, or null.
    """
    forward = number_trie(words, "word", range_words).withColumnsRenamed({"place": "id", "nodes": "before"})
    backward = number_trie(words.select(F.reverse("word").alias("word")), "word", range_words).select(
        F.reverse("word").alias("word"), F.reverse("nodes").alias("after"))
    tries = materialize(forward.join(backward, "word"), "word_tries")

    # At each position: the word with a gap there, and the word without its letter there.
    letters = F.slice(F.split("word", ""), 1, F.length("word"))
    places = tries.select(
        "id", "n", "before", F.col("after").alias("gap"), F.slice("after", 2, F.size("after")).alias("skip"),
        # Of equal neighbouring letters only the first counts: leaving out any of them gives the same word.
        F.zip_with(letters, F.concat(F.array(F.lit("")), letters), lambda a, b: a != b).alias("counts")).select(
        "id", "n", F.explode(F.arrays_zip("before", "gap", "skip", "counts")).alias("at"))
    gap = F.struct(F.col("at.before"), F.col("at.gap").alias("after"), F.lit(True).alias("gap"), F.lit(False).alias("counts"))
    skip = F.struct(F.col("at.before"), F.col("at.skip").alias("after"), F.lit(False).alias("gap"), F.col("at.counts"))
    pairs = places.select("id", "n", F.inline(F.array(gap, skip))).where("after IS NOT NULL")

    # A pair has one word at most with the gap, and one without the letter for each letter of the script.
    pair = Window.partitionBy("before", "after")
    ranked = pair.orderBy("gap", F.desc("n"), "id")
    own = F.struct("n", (-F.col("id")).alias("id"))
    first = F.row_number().over(ranked) == 1
    met = pairs.select(
        "id", "gap", "counts", F.count("*").over(pair).alias("words"), F.count_if("counts").over(pair).alias("longer"),
        F.max(F.when(F.col("gap"), own)).over(pair).alias("shorter"),
        F.when(first, F.lead(F.when(~F.col("gap"), own)).over(ranked)).otherwise(F.first(own).over(ranked)).alias("other"))
    found = met.where("words > 1").select(
        "id", F.when(F.col("gap"), F.col("longer")).otherwise(
            F.col("words") - 1 - F.when(F.col("shorter").isNotNull() & ~F.col("counts"), 1).otherwise(0)).alias("near"),
        F.when(F.col("gap"), F.col("other")).otherwise(F.greatest("other", "shorter")).alias("best"))
    per_word = found.groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))
    return tries.select("id", "word", "n").join(per_word, "id", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)))


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_seen: int = LEAST_SEEN,
                      times: int = 2, range_words: int = RANGE_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` with enough letters and occurrences.

    ``form`` is the most frequent word at one edit, if it occurs at least
    ``times`` (2 or more) times as often, else null; of equals the smallest in
    code-point order. ``root`` follows forms to the last. Words are runs of
    Latin letters with A-Z in lower case; null and empty texts have none, and
    repeated rows count again. Other columns are ignored.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, so that forms end")
    near = near_words(materialize(word_counts(docs, text, least_letters, least_seen), "word_counts"), range_words)
    words = materialize(near.select(
        "id", "word", "n", "n_near", F.when(F.col("best.n") >= times * F.col("n"), -F.col("best.id")).alias("form_id")), "near_words")

    # Each turn doubles the steps that a word has followed; n doubles with every step, so a few turns reach every root.
    roots = words.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id"))
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        roots = materialize(roots.select("id", "root_id").join(further, "root_id", "left").select(
            "id", F.coalesce("further", "root_id").alias("root_id"), F.col("further").isNotNull().alias("moved")), "word_roots")
        if not roots.where("moved").head(1):
            break
    forms = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    ends = roots.join(words.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").select("id", "root")
    return words.join(forms, "form_id", "left").join(ends, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
