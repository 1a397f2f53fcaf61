"""Token ids of texts in grammar-compressed shards that can be entered anywhere.

Texts are encoded with a given tokenizer and laid end to end in the order of
their ids. The run of token ids is cut into shards of bounded length, and each
shard is compressed alone in the way of Re-Pair: frequent pairs of neighbouring
symbols are replaced by a new symbol, again and again, until few pairs repeat.
A shard stores its rules, the length each symbol expands to and the remaining
sequence. The lengths tell where a document's ids lie, so only the symbols that
cover it need expanding.

The file format is a Parquet folder with one row per shard, written and read by
Spark, so lost tasks are repeated without leaving halves behind.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventloom.session import scratch_path

END = 0  # the id that ends every document
SHARD_IDS = 1 << 20
# Pairs are counted among this many most frequent symbols. A round replaces pairs seen at least so often, and
# rounds end when one shortens the sequence by less than this share.
PAIRED, LEAST_PAIRS, LEAST_SAVED = 1024, 64, 0.01
# A worker encodes so many texts at a time and remembers the ids of so many pieces of them.
TEXTS, REMEMBERED = 500, 500_000
WHITE_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() or c == "\u180e"]
PIECE = re.compile(r" (?=[^\s\u180e])")

SHARDS = ("part int, part_ids long, n_ids long, doc_ids array<long>, doc_ends array<long>, symbols int, "
          "rules binary, lengths binary, sequence binary")


class Grammar(NamedTuple):
    """Symbols below ``symbols`` are token ids; rule k makes symbol ``symbols + k`` from two earlier ones."""
    symbols: int
    rules: np.ndarray
    lengths: np.ndarray  # ids that each rule expands to
    sequence: np.ndarray


class PieceEncoder:
    """Encodes texts piece by piece, remembering pieces.

    No token spans the point before a space that a visible character follows,
    so the ids of the pieces between such points are the ids of the text.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.ids: dict[str, bytes] = {}

    @staticmethod
    def pieces(text: str) -> list[str]:
        """Pieces without the space before them; the first piece, which has none, is marked by one."""
        plain = not text.endswith(" ") and not any(" " + c in text for c in WHITE_SPACE)
        out = text.split(" ") if plain and not text.startswith(" ") else PIECE.split(text)
        out[0] = " " + out[0]
        return out

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for at in range(0, len(texts), TEXTS):
            cut = [self.pieces(text or "") for text in texts[at:at + TEXTS]]
            if len(self.ids) > REMEMBERED:  # common pieces were met early, so the later half goes
                self.ids = dict(islice(self.ids.items(), REMEMBERED // 2))
            unseen = list(set(chain.from_iterable(cut)).difference(self.ids))
            written = [piece[1:] if piece[0] == " " else " " + piece for piece in unseen]
            for piece, found in zip(unseen, self.tokenizer.encode_batch_fast(written, add_special_tokens=False)):
                self.ids[piece] = array("I", found.ids).tobytes()
            for pieces in cut:
                yield b"".join(map(self.ids.__getitem__, pieces))


@cache
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of a worker process, which its tasks share one after the other."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return PieceEncoder(Tokenizer.from_file(tokenizer_file))


def compress(ids: np.ndarray) -> Grammar:
    """A grammar whose sequence expands to ``ids``."""
    sequence = ids.astype(np.int64)
    symbols = int(sequence.max(initial=-1)) + 1
    rules, lengths = [np.empty((0, 2), np.int64)], np.ones(symbols, np.int64)
    while len(sequence) > 1:
        uses = np.bincount(sequence, minlength=len(lengths))
        common = np.argsort(-uses, kind="stable")[:PAIRED]
        rank = np.full(len(lengths), -1)
        rank[common] = np.arange(len(common))
        left, right = rank[sequence[:-1]], rank[sequence[1:]]
        pair = np.where((left >= 0) & (right >= 0), left * PAIRED + right, PAIRED * PAIRED)
        times = np.bincount(pair, minlength=PAIRED * PAIRED)[:-1]
        # Commonest first; no symbol may both begin a pair and end another, or their places could overlap.
        begins, ends, chosen = set(), set(), []
        frequent = np.flatnonzero(times >= LEAST_PAIRS)
        for code in frequent[np.argsort(-times[frequent], kind="stable")].tolist():
            a, b = divmod(code, PAIRED)
            if a != b and a not in ends and b not in begins:
                begins.add(a)
                ends.add(b)
                chosen.append(code)
        if not chosen or times[chosen].sum() < LEAST_SAVED * len(sequence):
            break
        made = np.full(PAIRED * PAIRED + 1, -1)
        made[chosen] = len(lengths) + np.arange(len(chosen))
        new = made[pair]
        at = np.flatnonzero(new >= 0)
        sequence[at] = new[at]
        sequence = np.delete(sequence, at + 1)
        parts = common[np.stack(np.divmod(np.array(chosen), PAIRED), axis=1)]
        rules.append(parts)
        lengths = np.append(lengths, lengths[parts].sum(axis=1))
    return Grammar(symbols, np.concatenate(rules), lengths[symbols:], sequence)


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of what the grammar stands for; only the symbols that cover them are expanded."""
    lengths = np.append(np.ones(grammar.symbols, np.int64), grammar.lengths)
    ends = np.cumsum(lengths[grammar.sequence])
    total = int(ends[-1]) if len(ends) else 0
    start, stop = min(start, total), total if stop is None else min(stop, total)
    if start >= stop:
        return np.empty(0, np.int64)
    first, last = np.searchsorted(ends, [start, stop - 1], side="right")
    symbols = grammar.sequence[first:last + 1]
    skipped = start - (int(ends[first - 1]) if first else 0)
    while (rule := symbols - grammar.symbols).max() >= 0:
        made = rule >= 0
        places = np.cumsum(1 + made) - 1 - made
        longer = np.empty(len(symbols) + int(made.sum()), np.int64)
        longer[places] = np.where(made, grammar.rules[np.where(made, rule, 0), 0], symbols)
        longer[places[made] + 1] = grammar.rules[rule[made], 1]
        symbols = longer
    return symbols[skipped:skipped + stop - start]


def _packed(values: np.ndarray) -> bytes:
    """Little-endian unsigned integers of 16 bits if all fit, else of 32; the first byte says how many bytes each takes."""
    kind = "<u2" if values.max(initial=0) < 1 << 16 else "<u4"
    return kind[2].encode() + values.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[:1].decode()}", offset=1).astype(np.int64)


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str, doc_id: str = "doc_id", text: str = "text",
                       shard_ids: int = SHARD_IDS) -> None:
    """Encodes every text and writes the ids to ``path``, in ascending order of ``doc_id``, which is a whole number.

    Each document ends with the id 0. Null texts are empty; a null id comes
    first. A shard ends with the document that fills it. Other columns are not
    stored.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        part, before = TaskContext.get().partitionId(), 0
        held, doc_ids, size, doc_ends = [], [], 0, []

        def row() -> pa.RecordBatch:
            grammar = compress(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in (
                (part, pa.int32()), (before, pa.int64()), (size, pa.int64()), (doc_ids, pa.list_(pa.int64())),
                (doc_ends, pa.list_(pa.int64())), (grammar.symbols, pa.int32()), (_packed(grammar.rules.ravel()), pa.binary()),
                (_packed(grammar.lengths), pa.binary()), (_packed(grammar.sequence), pa.binary()))],
                ["part", "part_ids", "n_ids", "doc_ids", "doc_ends", "symbols", "rules", "lengths", "sequence"])

        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for number, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                held += [ids, end]
                size += len(ids) // 4 + 1
                doc_ids.append(number)
                doc_ends.append(size)
                if size >= shard_ids:
                    yield row()
                    before += size
                    held, doc_ids, size, doc_ends = [], [], 0, []
        if doc_ids:
            yield row()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, SHARDS).write.parquet(path)


def read_token_ids(spark, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document stored in ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own
    as little-endian unsigned 32-bit integers, the end included.
    """
    stored = spark.read.schema(SHARDS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = stored.join(F.broadcast(parts), "part")  # one row per task that wrote

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows)):
            rules = _unpacked(row["rules"]).reshape(-1, 2)
            ids = expand(Grammar(row["symbols"], rules, _unpacked(row["lengths"]), _unpacked(row["sequence"]))).astype("<u4")
            ends, start = np.array(row["doc_ends"]), row["before"] + row["part_ids"]
            begins = np.append(0, ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(start + begins),
                 pa.array([ids[b:e].tobytes() for b, e in zip(begins, ends)], pa.binary())], ["doc_id", "start", "ids"])

    return placed.mapInArrow(documents, "doc_id long, start long, ids binary")


def token_table(docs: DataFrame, tokenizer_file: str, path: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the token ids of ``docs`` to ``path`` and reads them back (see write_token_shards and read_token_ids)."""
    path = path or scratch_path(docs.sparkSession, "token_shards")
    write_token_shards(docs, tokenizer_file, path, doc_id, text)
    return read_token_ids(docs.sparkSession, path)

