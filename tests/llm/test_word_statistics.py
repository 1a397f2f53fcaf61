"""Importance resampling, spelling variants and token shards against plain versions; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventloom.llm import importance, spelling, token_grammar

COLUMNS = "doc_id long, text string, n string, word string, score string, ids string, part string"
SYLLABLES = ["ba", "lo", "mi", "ré", "tu", "ÀÉ", "ss", "Ke"]


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(2, 5))) for _ in range(60)]
    for word in words[:40]:
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1:], word[:at] + "e" + word[at:], word[:at] + "o" + word[at + 1:], word[:at] + word[at] + word[at:]]
    made = [" ".join(rng.choices(words, weights=[1 + 9 / (1 + k % 7) for k in range(len(words))], k=rng.randrange(1, 90))) for _ in range(60)]
    return [None, "", "  \t\n", "one", "x" * 5000, "日本 Ελλάδα 12 it's a-b_c d", "a" * 30 + " " + "b a " * 3000, *made, made[0], made[0]]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, *["clash"] * 5) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_ranks_documents_by_weight_and_noise(spark, rows, docs, empty, longest):
    target = [(1, "balo mitu one"), (2, None), (3, "one One it s")]
    buckets = 50

    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = (Counter(b for _, text, *_ in table for b in found(text)[1]) for table in (rows, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    want, able = {}, []
    for i, text, *_ in rows:
        words, hit = found(text)
        weight = sum(gain[b] for b in hit) // len(hit) if hit else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(hit), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
        if words >= 20:
            able.append((-want[i][2], i))
    drawn = [i for _, i in sorted(able)[:30 * len(able) // 100]]
    benchmark = spark.createDataFrame(target, "item_id long, text string")
    got = importance.resample(docs, benchmark, percent=30, longest=longest, buckets=buckets).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: (*want[i], drawn.index(i) + 1 if i in drawn else None) for i in want}
    assert len(got) == len(rows) and drawn
    assert importance.resample(empty, benchmark, percent=30).count() == 0
    assert importance.resample(docs.withColumn("doc_id", F.lit(None).cast("long")), benchmark.limit(0), 100).count() == len(rows)


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("range_words", [7, 10_000])
def test_variants_match_a_comparison_of_all_words(rows, docs, empty, range_words):
    seen = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    seen = {w: n for w, n in seen.items() if len(w) >= 5 and n >= 3}
    form, close = {}, {w: [v for v in seen if near(v, w)] for w in seen}
    for w, others in close.items():
        best = min(others, key=lambda v: (-seen[v], v), default=None)
        form[w] = best if best and seen[best] >= 2 * seen[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.spelling_variants(docs, range_words=range_words).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((w, form[w], root(w), n, len(close[w]), seen.get(form[w])) for w, n in seen.items()), key=str)
    assert any(form.values()) and any(len(c) > 2 for c in close.values())
    assert spelling.spelling_variants(empty).count() == 0


def test_long_and_repetitive_words_have_variants(spark):
    long = "ab" * 20_000
    words = [long] * 6 + [long[:-1]] * 3 + ["aaaaaa"] * 6 + ["aaaaa"] * 3
    got = spelling.spelling_variants(spark.createDataFrame([(" ".join(words),)], "text string"), range_words=2).collect()
    assert {(r.word, r.form, r.n_near) for r in got} == {
        (long, None, 1), (long[:-1], long, 1), ("aaaaaa", None, 1), ("aaaaa", "aaaaaa", 1)}


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_encode_like_whole_texts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    spaces = [chr(c) for c in (*range(33), 0x7F, 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF)]
    rng = random.Random(1)
    odd = [f"a{x} {y}b {x}{y} c" for x in spaces for y in spaces]
    mixed = ["".join(rng.choices([*" " * 30, *spaces, "it's", "12", "é", "日本", "!?", "word", "<|endoftext|>"], k=40)) for _ in range(500)]
    all_texts = [*odd, *mixed, *(t or "" for t in texts())]
    want = [e.ids for e in tokenizer.encode_batch(all_texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in token_grammar.PieceEncoder(tokenizer).encode(all_texts)] == want


def test_grammars_expand_to_what_they_compress():
    rng = np.random.default_rng(3)
    phrase = rng.integers(0, 70_000, 300)
    for ids in (np.array([], int), np.array([5]), np.full(3000, 7), np.tile(phrase, 90), rng.zipf(1.3, 20_000) % 50_000):
        grammar = token_grammar.compress(ids)
        assert np.array_equal(token_grammar.expand(grammar), ids)
        for start, stop in ((0, 1), (3, 90), (len(ids) // 2, len(ids)), (len(ids), len(ids) + 4)):
            assert np.array_equal(token_grammar.expand(grammar, start, stop), ids[start:stop])
    assert len(token_grammar.compress(np.tile(phrase, 90)).sequence) < 27_000 / 50


@pytest.mark.parametrize("shard_ids", [40, 1 << 20])
def test_token_shards_return_every_document_in_order(rows, docs, empty, tmp_path, tokenizer_file, shard_ids):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_grammar.write_token_shards(docs, tokenizer_file, str(tmp_path / "ids"), shard_ids=shard_ids)
    got = token_grammar.read_token_ids(docs.sparkSession, str(tmp_path / "ids")).orderBy("start").collect()
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t, *_ in rows]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == list(enumerate(ids))
    assert all(b.start - a.start == len(a.ids) // 4 for a, b in pairwise(got)) and got[0].start == 0
    assert token_grammar.token_table(empty, tokenizer_file).count() == 0
