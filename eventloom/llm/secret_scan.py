"""Secret scan: keyword automaton first, anchored patterns near its hits, then checksums.

One Aho-Corasick automaton walks each text once. Only where it reports a
keyword is a pattern tried, anchored at that place, so prose without keywords
costs one pass. Token formats that embed a checksum count only if it holds.

All patterns are ASCII, so the scan runs over the UTF-8 bytes; reported
positions are code points with an exclusive end. A null text counts as empty
and yields no spans.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Order in which spans that start at the same place are listed.
KINDS = ("assign", "access", "hex", "github", "npm", "xprv")
SPANS = ArrayType(StructType().add("start", "integer").add("rank", "integer").add("end", "integer"))

ASSIGNED = re.compile(rb"""(?:[pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(rb"[0-9a-f]+")
GITHUB = re.compile(rb"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(rb"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
XPRV = re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])")

MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access", "npm_": "npm", "xprv": "xprv",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
}
# Every hex digit becomes "h", anything else ".": a long enough run is then a keyword too.
HEX_SHAPE = bytes(ord("h") if chr(b) in "0123456789abcdef" else ord(".") for b in range(256))
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


@cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    words, shape = ahocorasick.Automaton(), ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        words.add_word(word, (len(word), kind))
    shape.add_word("h" * MIN_HEX, (MIN_HEX, "hex"))
    words.make_automaton()
    shape.make_automaton()
    return words, shape


def crc_suffix_holds(body: bytes, suffix: bytes) -> bool:
    """The last six characters are the base-62 CRC-32 of the thirty before them."""
    number, digits = zlib.crc32(body), bytearray()
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits.insert(0, BASE62[digit])
    return bytes(digits) == suffix


def base58_check_holds(key: bytes) -> bool:
    """The last four decoded bytes are the double SHA-256 of the 78 before them."""
    number = 0
    for c in key:
        number = number * 58 + BASE58.index(c)
    raw = number.to_bytes(90, "big")[-82:]
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _accepted(kind: str, m: re.Match) -> bool:
    if kind == "assign":
        return len(m[1]) >= MIN_ASSIGNED
    if kind in ("github", "npm"):
        return crc_suffix_holds(m[1], m[2])
    if kind == "xprv":
        return base58_check_holds(m[0])
    return m.end() - m.start() >= (MIN_ACCESS if kind == "access" else MIN_HEX)


PATTERNS = {"assign": ASSIGNED, "access": ACCESS_KEY, "hex": HEX_RUN, "github": GITHUB, "npm": NPM, "xprv": XPRV}


def secret_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of each secret in UTF-8 ``text``, in code points.

    Per kind, matches are taken from the left and never overlap; a match that
    fails its length or checksum test is dropped but still uses up its text.
    """
    words, shape = _automata()
    done = dict.fromkeys(KINDS, 0)
    found = []
    views = ((words, text.lower()), (shape, text.translate(HEX_SHAPE)))
    for automaton, view in views:
        for last, (length, kind) in automaton.iter(view.decode("latin-1")):
            at = last - length + 1
            if at < done[kind]:
                continue
            if m := PATTERNS[kind].match(text, at):
                done[kind] = m.end()
                if _accepted(kind, m):
                    found.append((at, KINDS.index(kind), m.end()))
    found.sort()
    if text.isascii() or not found:
        return found
    places = sorted({p for start, _, end in found for p in (start, end)})
    points, before, count = {}, 0, 0
    for p in places:
        count += len(text[before:p].decode("utf-8", "replace"))
        points[p], before = count, p
    return [(points[start], rank, points[end]) for start, rank, end in found]


@F.pandas_udf(SPANS)
def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[{"start": s, "rank": k, "end": e} for s, k, e in secret_spans(t or b"")] for t in batch],
                        dtype=object)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the array ``into`` of ``(start, rank, end)``; ``rank`` counts in KINDS.

    Every row stays, in its own partition; a column already named ``into`` is replaced.
    """
    return docs.withColumn(into, _scan(F.col(text).cast("binary")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
