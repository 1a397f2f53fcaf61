"""Sets of hashed word shingles, computed on whole arrays of bytes."""

from __future__ import annotations

from functools import cache

import numpy as np

WORDS = 5
# Words hashed at once, so that very long texts need bounded memory.
CHUNK = 100_000
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
EMPTY = np.empty(0, np.uint64)


@cache
def _powers(base: int, digits: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, 2**digits of them."""
    out = np.full(1 << digits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashed(words: list[bytes], width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words: differences of one running polynomial sum."""
    line = np.frombuffer(b" ".join(words), np.uint8)
    size = len(line)
    digits = max(12, size.bit_length())
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[line] * _powers(BASE, digits)[:size], out=sums[1:])
    gaps = np.flatnonzero(line == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, size)
    starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
    return mixed((sums[ends] - sums[starts]) * _powers(INVERSE, digits)[starts])


def shingle_set(text: bytes | None, width: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a UTF-8 text, A-Z lower-cased.

    Words lie between ASCII white space. A text with fewer words than a
    shingle has its whole word sequence as the only one; without words the
    set is empty.
    """
    words = text.lower().split() if text else []
    if not words:
        return EMPTY
    if len(words) <= CHUNK:
        return np.unique(_hashed(words, min(width, len(words))))
    parts = [np.unique(_hashed(words[i:i + CHUNK + width - 1], width)) for i in range(0, len(words) - width + 1, CHUNK)]
    return np.unique(np.concatenate(parts))
