"""Language-model scores from a probabilistic suffix tree over the bytes of texts.

A text is read as its words, A-Z lower-cased, each followed by a blank, and one
end. The next byte depends on the bytes before it, across words: on the longest
suffix of them that is a state of the tree. A context becomes a state only if
its next-byte distribution differs from the shorter contexts' by more than its
own size justifies. Each distribution is smoothed with that of the next shorter
state, so that the next bytes' probabilities always add up to one.

The tree may grow with the corpus. States of up to two bytes are few, and every
task holds them; the others are stored in slices by the last three bytes of
their context, and scoring tasks read one slice after another.

Beside it stands a baseline of smoothed word frequencies. For that, texts are
turned into counts over the word lists of bounded blocks, so that each distinct
word of a block meets the corpus vocabulary once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.session import materialize

# Longest context in bytes (a window of it and the next byte has to fit 63 bits), and least occurrences of a state.
DEPTH, LEAST_SEEN = 6, 5
# States of up to this depth are held by every task: at most 2**24 windows.
SHALLOW = 2
# Windows of a slice of the tree, and distinct windows that a task counts before it passes them on.
SLICE_WINDOWS, MOST_HELD = 500_000, 2_000_000
# Bytes of text whose windows are built at once, and that are scored in one pass over the stored tree.
PIECE, RUN = 2_000_000, 4_000_000
# A task remembers the probabilities of up to two to this power windows.
REMEMBERED_BITS = 21
# A block of word lists closes after so many words.
BLOCK_WORDS = 2_000_000
BASE_PRIOR = 0.1
TEXT_START, WORD_END, TEXT_END = bytes(DEPTH), b" ", b"\n"

TOKENS = ("block long, doc_id long, held_out boolean, score double, ids binary, counts binary, "
          "id int, word binary, n long")


class Level(NamedTuple):
    """All states of one depth, by ascending context, and the windows (context and next byte) seen after them.

    Windows are laid out by :func:`_nearest_first`, so that sorted ones meet the states of every depth nearly in order.
    """
    depth: int
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    windows: np.ndarray
    counts: np.ndarray

    def refine(self, windows: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """The next bytes' probabilities, given those under shorter contexts."""
        if not len(self.contexts):
            return shorter
        windows = windows & _mask(self.depth)
        at = _places(self.contexts, windows >> 8)
        state = np.flatnonzero(self.contexts[at] == windows >> 8)
        at, own = at[state], windows[state]
        place = _places(self.windows, own)
        seen = np.where(self.windows[place] == own, self.counts[place], 0)
        probability = shorter.copy()
        probability[state] = (seen + self.kinds[at] * shorter[state]) / (self.totals[at] + self.kinds[at])
        return probability


def _nearest_first(windows: np.ndarray) -> np.ndarray:
    """Windows with the bytes of their context turned round: the nearest to the next byte weighs most."""
    turned = windows.byteswap().view(np.uint64)  # the next byte, then the context
    turned <<= 8
    turned >>= 8
    turned |= (windows & 0xFF).view(np.uint64)
    return turned.view(np.int64)


def _mask(depth: int) -> int:
    """The next byte and the ``depth`` nearest bytes of the context."""
    return ((1 << 8 * depth) - 1 << 8 * (DEPTH + 1 - depth)) | 0xFF


def _places(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)


def grow(windows: np.ndarray, counts: np.ndarray, depths: range, shorter: list[Level], least_seen: int) -> list[Level]:
    """The states of ``depths``, from all windows that end in the same bytes and the levels above them.

    A context stays if its log-likelihood gain over the shorter states exceeds
    half the logarithm of its occurrences for every next byte it has.
    """
    levels, windows = [], _nearest_first(windows)
    for depth in depths:
        own, n = _merged(windows & _mask(depth), counts)
        contexts, first, kinds = np.unique(own >> 8, return_index=True, return_counts=True)
        if not len(own):
            break
        totals = np.add.reduceat(n, first)
        expected = np.full(len(own), 1 / 256)
        for level in [*shorter, *levels]:
            expected = level.refine(own, expected)
        gain = np.add.reduceat(n * np.log(n / np.repeat(totals, kinds) / expected), first)
        kept = (totals >= least_seen) & (gain > kinds * np.log(totals) / 2) if depth else np.ones(1, bool)
        below = np.repeat(kept, kinds)
        levels.append(Level(depth, contexts[kept], totals[kept], kinds[kept], own[below], n[below]))
    return levels


def _symbols(words: list[bytes]) -> bytes:
    return TEXT_START + WORD_END.join([*words, TEXT_END])


def _windows(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(place, windows) of every byte but the first DEPTH, in pieces."""
    for start in range(DEPTH, len(symbols), PIECE):
        stop = min(start + PIECE, len(symbols))
        windows = np.zeros(stop - start, np.int64)
        for back in range(DEPTH, -1, -1):
            windows <<= 8
            windows |= symbols[start - back:stop - back]
        yield start, windows


def _runs(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts of RUN bytes and more together."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= RUN:
            yield run
            run, size = [], 0
    if run:
        yield run


def _merged(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows in order, with their summed counts."""
    order = np.argsort(windows)
    windows = windows[order]
    first = np.flatnonzero(np.r_[True, windows[1:] != windows[:-1]][:len(windows)])
    return windows[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows and how often they occur; few come more than once."""
    texts = (_symbols((text.as_py() or b"").lower().split()) for batch in batches for text in batch.column(0))
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    held, size = [nothing], 0

    def merge() -> pa.RecordBatch:
        windows, counts = (np.concatenate(part) for part in zip(*held))
        held.clear()
        held.append(_merged(windows, counts))
        return pa.RecordBatch.from_arrays([pa.array(v) for v in held[0]], ["window", "n"])

    for run in _runs(texts):
        symbols = np.frombuffer(b"".join(run), np.uint8)
        # The filling before a text is context only.
        inside = np.ones(len(symbols), bool)
        for back in range(DEPTH):
            inside[np.cumsum([0, *map(len, run[:-1])]) + back] = False
        for start, windows in _windows(symbols):
            held.append(np.unique(windows[inside[start:start + len(windows)]], return_counts=True))
            size += len(held[-1][0])
            if size > MOST_HELD // 2:
                merged, size = merge(), 0
                if merged.num_rows > MOST_HELD:
                    held = [nothing]
                    yield merged
    yield merge()


class Remembered:
    """log10 probabilities of windows met before, each at the one place that its hash names; later ones replace earlier ones."""

    def __init__(self):
        self.windows = np.full(1 << REMEMBERED_BITS, -1, np.int64)
        self.logs = np.zeros(1 << REMEMBERED_BITS)

    @staticmethod
    def _places(windows: np.ndarray) -> np.ndarray:
        mixed = windows.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed >>= np.uint64(64 - REMEMBERED_BITS)
        return mixed.view(np.int64)

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows' values, and where in ``windows`` those stand that have none yet."""
        places = self._places(windows)
        return self.logs[places], np.flatnonzero(self.windows[places] != windows).astype(np.int32)

    def add(self, windows: np.ndarray, logs: np.ndarray) -> None:
        places = self._places(windows)
        self.windows[places] = windows
        stay = self.windows[places] == windows
        self.logs[places[stay]] = logs[stay]


class SuffixTree(NamedTuple):
    """The shallow levels, and the files that hold the others in ``slices`` slices."""
    shallow: list[Level]
    slices: int
    files: list[str]

    def deep(self) -> Iterator[tuple[int, Level]]:
        """(slice, level) of the stored levels, the shorter contexts of a slice first."""
        for file in self.files:
            system, path = fs.FileSystem.from_uri(file)
            with system.open_input_file(path) as source:
                for batch in pq.ParquetFile(source).iter_batches(batch_size=1):
                    for row in batch.to_pylist():
                        yield row["slice"], Level(row["depth"], *(np.frombuffer(row[k], np.int64) for k in Level._fields[1:]))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of the next byte of each window, nearest bytes first, after its context."""
        found = np.full(len(windows), 1 / 256)
        for level in self.shallow:
            found = level.refine(windows, found)
        nearest = (windows >> 8 * (DEPTH - 2)).astype(np.int32)
        slices = (nearest >> 16 | nearest & 0xFF00 | (nearest & 0xFF) << 16) % self.slices
        del nearest
        bounds = np.append(0, np.cumsum(np.bincount(slices, minlength=self.slices)))
        order = np.argsort(slices.astype(np.min_scalar_type(self.slices)), kind="stable")  # fast for small types
        del slices
        for number, level in self.deep():
            own = order[bounds[number]:bounds[number + 1]]
            found[own] = level.refine(windows[own], found[own])
        return found

    def scores(self, texts: list[bytes], remembered: Remembered | None = None) -> np.ndarray:
        """log10 probability of each text, given as its symbols. Only windows that are not ``remembered`` are looked up."""
        remembered = remembered or Remembered()
        symbols = np.frombuffer(b"".join(texts), np.uint8)
        pieces, unknown = [], []
        for start, windows in _windows(symbols):
            windows = _nearest_first(windows)
            values, new = remembered.find(windows)
            own, inverse = np.unique(windows[new], return_inverse=True)
            pieces.append((start, values, new, len(own), inverse.astype(np.int32)))
            unknown.append(own)
        del windows, own, inverse
        joined = np.concatenate(unknown)
        unknown.clear()
        distinct, place = np.unique(joined, return_inverse=True)
        del joined
        logs = np.log10(self.probabilities(distinct))
        remembered.add(distinct, logs)
        logs = logs[place]
        del distinct, place
        ends = np.cumsum([len(t) for t in texts])
        firsts, total, used = np.r_[0, ends[:-1]] + DEPTH, np.zeros(len(texts)), 0
        for start, values, new, size, inverse in pieces:
            values[new] = logs[used:used + size][inverse]
            used += size
            stop = start + len(values)
            here = np.flatnonzero((ends > start) & (firsts < stop))
            # Each text's part of the piece, and the filling after it.
            cuts = np.column_stack([np.maximum(firsts[here], start), np.minimum(ends[here], stop)]).ravel() - start
            total[here] += np.add.reduceat(np.append(values, 0.0), cuts)[::2]
        return total


def fit_tree(texts: DataFrame, depth: int = DEPTH, least_seen: int = LEAST_SEEN) -> SuffixTree:
    """The tree of a table of one binary column of texts, with contexts of up to ``depth`` bytes.

    Every context that passes the test of :func:`grow` is kept.
    """
    windows = materialize(texts.mapInArrow(_counted, "window long, n long").groupBy("window").agg(F.sum("n").alias("n")),
                          "text_windows")
    ends = windows.groupBy(F.col("window").bitwiseAND((1 << 8 * (SHALLOW + 1)) - 1).alias("window")).agg(F.sum("n").alias("n"))
    few = ends.toArrow()  # at most 2**24 rows
    shallow = grow(few.column("window").to_numpy(), few.column("n").to_numpy(), range(min(depth, SHALLOW) + 1), [], least_seen)
    slices = 1 + windows.count() // SLICE_WINDOWS
    fields = Level._fields[1:]
    shared = texts.sparkSession.sparkContext.broadcast(shallow)

    def branches(key: tuple, own: pa.Table) -> pa.Table:
        levels = grow(own.column("window").to_numpy(), own.column("n").to_numpy(), range(SHALLOW + 1, depth + 1),
                      shared.value, least_seen)
        return pa.table({"slice": pa.array([key[0].as_py()] * len(levels), pa.int64()),
                         "depth": pa.array([level.depth for level in levels], pa.int32()),
                         **{f: pa.array([getattr(level, f).astype(np.int64).tobytes() for level in levels], pa.binary())
                            for f in fields}})

    # The last three bytes of the context decide.
    stored = windows.withColumn("slice", F.expr(f"(shiftright(window, 8) & {0xFFFFFF}) % {slices}")).groupBy("slice").applyInArrow(
        branches, "slice long, depth int, " + ", ".join(f"{f} binary" for f in fields))
    return SuffixTree(shallow, slices, materialize(stored, "suffix_tree").inputFiles())


def _tokenised(learned: Callable[[], SuffixTree]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of two kinds: documents with their score as counts over their block's words, and those words."""
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()),
                        ("ids", pa.binary()), ("counts", pa.binary()), ("id", pa.int32()), ("word", pa.binary()), ("n", pa.int64())])

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbers() -> defaultdict[bytes, int]:
            return defaultdict(count().__next__)  # each new word gets the next number

        tree, remembered = learned(), Remembered()
        block, size, places, learnt = TaskContext.get().partitionId() << 32, 0, numbers(), np.zeros(1 << 16, np.int64)

        def word_list() -> pa.RecordBatch:
            return rows(len(places), block=[block] * len(places), id=np.arange(len(places), dtype=np.int32),
                        word=list(places), n=learnt[:len(places)])

        for batch in batches:
            if not batch.num_rows:
                continue
            blocks, ids, counts, lists = [], [], [], []
            texts = (_symbols((text.as_py() or b"").lower().split()) for text in batch.column(2))
            scored = np.concatenate([tree.scores(run, remembered) for run in _runs(texts)])
            for held_out, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = (text.as_py() or b"").lower().split()
                own, times = np.unique(np.fromiter(map(places.__getitem__, words), np.int32, len(words)),
                                       return_counts=True)
                while len(places) > len(learnt):
                    learnt = np.append(learnt, np.zeros_like(learnt))
                if not held_out:
                    learnt[own] += times
                blocks.append(block)
                ids.append(own.tobytes())
                counts.append(times.astype(np.int32).tobytes())
                size += len(words)
                if size >= BLOCK_WORDS:
                    lists.append(word_list())
                    block, size, places, learnt = block + 1, 0, numbers(), np.zeros(1 << 16, np.int64)
            yield from lists
            yield rows(batch.num_rows, block=blocks, doc_id=batch.column(0), held_out=batch.column(1), score=scored,
                       ids=ids, counts=counts)
        yield word_list()
    return run


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its scores under models learned from the rows not held out.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (those seen
    in learning), train_tokens, base_score (log10 probability under smoothed
    word frequencies) and score (under the suffix tree). Null texts count as
    empty and hold only their end. Other columns are not read.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), held_out.alias("held_out"),
                        F.col(text).cast("binary").alias("text"))
    tree = docs.sparkSession.sparkContext.broadcast(fit_tree(texts.where("NOT held_out").select("text")))
    tokens = materialize(texts.mapInArrow(_tokenised(lambda: tree.value), TOKENS), "text_tokens")
    words = tokens.where("word IS NOT NULL").select("block", "id", "word", "n")
    texts = tokens.where("word IS NULL")
    vocabulary = materialize(words.groupBy("word").agg(F.sum("n").alias("total")).where("total > 0"), "vocabulary")
    ended = texts.where("NOT held_out").count()
    known, learnt = vocabulary.agg(F.count("*"), F.coalesce(F.sum("total"), F.lit(0))).first()
    known, learnt = known + (ended > 0), learnt + ended
    floor = log10(learnt + BASE_PRIOR * (known + 1))
    returned = words.select("block", "id", "word").join(vocabulary, "word").select(
        F.col("block").alias("list"), F.col("id").alias("place"), "total")

    def summed(documents: pa.Table, own: pa.Table) -> pa.Table:
        lists = [np.frombuffer(ids, np.int32) for ids in documents.column("ids").to_pylist()]
        seen = np.zeros(1 + max((int(ids[-1]) for ids in lists if len(ids)), default=0), np.int64)
        seen[own.column("place").to_numpy()] = own.column("total").to_numpy()
        out = []
        for ids, counts in zip(lists, documents.column("counts").to_pylist()):
            found, times = seen[ids], np.frombuffer(counts, np.int32)
            out.append((int(times.sum()) + 1, int(times[found > 0].sum()) + (ended > 0),
                        float(times @ (np.log10(found + BASE_PRIOR) - floor)) + log10(ended + BASE_PRIOR) - floor))
        n_tokens, n_known, base_score = zip(*out) if out else ((), (), ())
        return pa.table({"doc_id": documents.column("doc_id"), "held_out": documents.column("held_out"),
                         "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
                         "train_tokens": pa.array([learnt] * len(out), pa.int64()),
                         "base_score": pa.array(base_score, pa.float64()), "score": documents.column("score")})

    return texts.select("block", "doc_id", "held_out", "score", "ids", "counts").groupBy("block").cogroup(
        returned.groupBy("list")).applyInArrow(
        summed, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
