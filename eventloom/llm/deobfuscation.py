"""Restores disguised words by decoding character lattices under a language model.

A token with signs of disguise (digits or symbols between letters, spaced-out
letters, a letter three times in a row) is read as a noisy version of a word.
Every character offers the letters it may stand for, separators may vanish and
repeats may collapse; the Viterbi path that a character trigram model likes
best is the word. Other tokens have a single path and stay as they are.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that a symbol may stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
SEPARATORS = ".-_*"
DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+(.\-_*]+[^\W\d_]|^[0-9@$!|+(]+[^\W\d_]{2}|([^\W\d_])\1\1")
SPACED = re.compile(r" [^\W_](?: [^\W_]){2,}(?= )")

# Symbols of the model: 0 is anything between words, 1 to 26 the letters a to z, 27 any other letter.
SYMBOLS = 28
CODES = bytes(
    b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 192 else 0 for b in range(256))
CHUNK = 1_000_000
SUBSTITUTED, COLLAPSED = math.log(0.3), math.log(0.5)


def encoded(text: str) -> bytes:
    return text.encode("latin-1", "replace").translate(CODES)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS ** 3, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for at in range(0, len(text or ""), CHUNK):
                codes = np.frombuffer(encoded(" " + text[at:at + CHUNK] + " "), np.uint8).astype(np.int32)
                counts += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["trigram", "n"])


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probabilities of a symbol after two others, from all texts; 28**3 values at any corpus size."""
    rows = docs.select(text).mapInArrow(_count, "trigram int, n long").groupBy("trigram").agg(F.sum("n")).collect()
    counts = np.full(SYMBOLS ** 3, 0.1)
    for trigram, n in rows:
        counts[trigram] += n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised token, in lower case."""
    # State: the last two symbols and the last letter; value: score and letters so far, as a linked list.
    states: dict[tuple[int, int, str], tuple[float, tuple | None]] = {(0, 0, ""): (0.0, None)}
    for c in token.lower():
        after: dict[tuple[int, int, str], tuple[float, tuple | None]] = {}

        def offer(key, score, path):
            if key not in after or score > after[key][0]:
                after[key] = (score, path)

        for (a, b, last), (score, path) in states.items():
            if c in SEPARATORS:
                offer((a, b, last), score, path)
                continue
            for letter in STANDS_FOR.get(c, c):
                cost = score + (SUBSTITUTED if letter != c else 0.0)
                code = encoded(letter)[0]
                offer((b, code, letter), cost + model[a, b, code], (path, letter))
                if letter == last:
                    offer((a, b, last), cost + COLLAPSED, path)
        states = after
    path = max(((score + model[a, b, 0], path) for (a, b, _), (score, path) in states.items()), key=lambda x: x[0])[1]
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def joined(text: str) -> str:
    """``text`` with runs of three or more spaced-out letters closed up."""
    return SPACED.sub(lambda m: " " + m[0].replace(" ", ""), f" {text} ")
