"""Each text operator against a brute-force version on small rows, odd ones included.

All texts, credentials and personal data below are made up for these tests.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventloom.llm import (
    decontamination,
    exact_dedup,
    mixing,
    near_dedup,
    personal_data,
    queries,
    secret_scan,
    sharding,
    suffix_tree,
    toxicity,
    warc,
)

COLUMNS = "doc_id long, text string, source string, size string, shard string"
WORDS = ["river", "stone", "été", "window", "paper", "Straße", "cloud", "garden", "letter", "music", "bread", "night"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", str(rng.randrange(90))]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    edited = prose(3, 60).split()
    edited[30] = "changed"
    texts = [None, "", " \t\n", "one two", "ONE  two", prose(1, 40), prose(1, 40), prose(2, 3000), prose(3, 60),
             " ".join(edited), prose(4, 5), "x" * 5000, prose(1, 40)]
    out = [(i, t, [None, "a", "b", "c"][i % 4], "clash", "clash") for i, t in enumerate(texts)]
    return [*out, out[5], (None, prose(9, 12), "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_secrets_match_the_plain_patterns(spark, empty):
    body = "abcdefghijklmnopqrstuvwxyz0123"
    number, suffix = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        suffix = secret_scan.BASE62.decode()[digit] + suffix
    texts = [None, "", 'é PassWord = "hunter22" token: abc', "api_key='0123456789abcdef0123456789abcdef'", "tokentoken=abcdef=x",
             "AKIA" + "B" * 16 + " AKIASHORT", f"ghp_{body}{suffix} ghp_{body}AAAAAA"]
    found = secret_scan.find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string"))
    kinds = [(re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
              lambda m: len(m[2]) >= 6), (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
             (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    for row in found.collect():
        want = sorted((m.start(), rank, m.end()) for rank, (p, ok) in enumerate(kinds)
                      for m in p.finditer(row.text or "") if ok(m))
        assert [tuple(s) for s in row.secrets if s["rank"] < 3] == want
    added = [tuple(s) for s in found.where("doc_id = 6").first().secrets if s["rank"] == 3]
    assert added == [(0, 3, 40)]  # the second token's checksum does not hold
    assert secret_scan.find_secrets(empty).count() == 0


def test_exact_duplicates_match_grouping_by_text(rows, docs, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        want[doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs, quotient_bits=3).collect())) == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_personal_data_matches_the_plain_patterns(spark, empty):
    texts = [None, "", "é a@b.co%d@e.fr x@y", "1.2.3.4.5 999.1.1.1 007.1.2.3", "card 4111 1111-1111 1111, 4111 1111 1111 1112",
             "+1 (201) 555-0100 or +12", "a.b@" + "c." * 9000 + "d"]
    found = personal_data.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string"))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}

    def digits(value):
        return [int(c) for c in value if c in "0123456789"]

    def luhn(value):
        return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits(value)))) % 10 == 0

    plain = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(v)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)]
    for i, text in enumerate(texts):
        want = [(rank, m.start(), m.end()) for rank, (p, ok) in enumerate(plain) for m in re.finditer(p, text or "") if ok(m[0])]
        assert [s for s in got[i] if s[0] < 4] == want
    assert len(got[2]) == len(got[3]) == 2 and len(got[4]) == len(got[6]) == 1
    assert personal_data.find_personal_data(empty).count() == 0


def test_trusted_words_reveal_identifiers_without_a_pattern(spark):
    texts = [f"phone +1 (201) 555-01{i:02d} now" for i in range(20)] + ["phone 2015550199 now", "page 2015550199123 now"]
    found = personal_data.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string"))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in found.where("doc_id >= 20").collect()}
    assert got == {20: [(7, 6, 16)], 21: []}


def test_discovered_identifiers_reveal_further_ones(spark):
    texts = [f"phone +1 (201) 555-01{i:02d} now" for i in range(40)] * 200
    texts += [f"phone 20155502{i:02d} now" for i in range(40)] * 10 + [f"dial 20155502{i:02d} now" for i in range(40)]
    texts += ["dial 2015550999 now", "page 2015550998 now"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in found.where(f"doc_id >= {len(texts) - 2}").collect()}
    assert got == {len(texts) - 2: [(7, 5, 15)], len(texts) - 1: []}


def test_benchmark_copies_are_found_exact_and_edited(spark, docs, empty):
    item = prose(50, 30)
    edited = item.split()
    edited[7], edited[19] = "other", "words"
    benchmark = spark.createDataFrame([(1, item), (2, prose(51, 30)), (3, None), (4, "two words")], "item_id long, text string")
    texts = [f"{prose(60, 50)} {item.replace(' ', ', ')} {prose(61, 50)}", f"{prose(62, 9)} {' '.join(edited)}", prose(63, 400), None]
    pages = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = decontamination.find_benchmark_items(pages, benchmark).select("doc_id", F.inline("matches")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1)}
    assert next(r for r in found if r.doc_id == 0)[2:] == (1.0, 50, 79)
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).where("size(matches) > 0").count() == 0
    assert decontamination.find_benchmark_items(empty, benchmark).count() == 0


def test_toxicity_learns_markers_and_reads_disguised_words(spark, empty):
    marked = ["villain", "scoundrel"]
    texts = [(i, f"{prose(i, 40)} {marked[i % 2] if i % 4 < 2 else 'neighbour'} {prose(i + 500, 10)}", int(i % 4 < 2)) for i in range(240)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.drop("text"), learn_from=F.col("doc_id") < 160)
    tests = [(1000, "you v1ll4in"), (1001, "you v i l l a i n here"), (1002, "scoundreeeel"), (1003, None), (1004, ""), (1005, prose(7, 50)),
             (1006, "you $coundrel"), (1007, "you (villain)"), (1008, "my (neighbour)")]
    asked = table.where("doc_id >= 160").select("doc_id", "text").union(spark.createDataFrame(tests, "doc_id long, text string"))
    score = {r.doc_id: r.score for r in asked.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("score")).collect()}
    assert all((score[i] >= 0.7) == bool(toxic) for i, _, toxic in texts[160:])
    assert min(score[1000], score[1001], score[1002]) >= 0.7 > max(score[1003], score[1004], score[1005])
    assert min(score[1006], score[1007]) >= 0.7 > score[1008]
    nothing = toxicity.fit_toxicity(empty, table.drop("text").limit(0))
    assert table.limit(1).select(toxicity.toxicity_score(nothing, F.col("text"))).first()[0] == 0


def test_text_scores_count_words_as_stated(rows, docs, empty):
    from math import log10
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    got = suffix_tree.score_texts(docs, held_out).collect()
    words = [((t or "").encode().lower().split(), bool(i is not None and i % 5 == 0)) for i, t, *_ in rows]
    seen = Counter(w for ws, held in words if not held for w in [*ws, None])
    total, kinds = sum(seen.values()), len(seen)
    base = sorted(round(sum(log10((seen[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in [*ws, None]), 6) for ws, _ in words)
    assert sorted(round(r.base_score, 6) for r in got) == base
    assert all(r.train_tokens == total and r.score < 0 and r.n_known <= r.n_tokens for r in got)
    assert suffix_tree.score_texts(empty, held_out).count() == 0


def likelihood(learnt: list[str], text: str, least_seen: int, depth: int) -> float:
    """log10 probability of a text by the definition of the suffix tree, one context at a time."""
    from math import log, log10

    def symbols(t: str) -> bytes:
        return bytes(depth) + b"".join(w + b" " for w in t.encode().lower().split()) + b"\n"

    seen = defaultdict(Counter)
    for line in map(symbols, learnt):
        for at in range(depth, len(line)):
            for k in range(depth + 1):
                seen[line[at - k:at]][line[at]] += 1

    def smoothed(context: bytes, byte: int) -> float:
        shorter = smoothed(context[1:], byte) if context else 1 / 256
        if not is_state(context):
            return shorter
        own = seen[context]
        return (own[byte] + len(own) * shorter) / (own.total() + len(own))

    @functools.cache
    def is_state(context: bytes) -> bool:
        own, total = seen[context], seen[context].total()
        if not context or total < least_seen:
            return not context
        return sum(n * log(n / total / smoothed(context[1:], c)) for c, n in own.items()) > len(own) * log(total) / 2

    line = symbols(text)
    return sum(log10(smoothed(line[at - depth:at], line[at])) for at in range(depth, len(line)))


def test_suffix_tree_scores_equal_their_definition(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "SLICE_WINDOWS", 300)
    monkeypatch.setattr(suffix_tree, "PIECE", 1000)
    texts = [prose(seed, 60) for seed in range(30)] + ["", "a\x00b", "river"]
    table = spark.createDataFrame([(t.encode(),) for t in texts], "text binary").repartition(3)
    tree = suffix_tree.fit_tree(table, least_seen=5)
    asked = [prose(99, 200), "", "stone river stone", "river stone stone", "\x00", "ÿ zzz"]
    got = tree.scores([suffix_tree._symbols(t.encode().lower().split()) for t in asked])
    assert tree.slices > 1 and len(set(got[2:4])) == 2  # the order of words counts
    assert list(got) == pytest.approx([likelihood(texts, t, 5, suffix_tree.DEPTH) for t in asked])


def test_suffix_tree_scores_large_texts_in_bounded_memory():
    rng = np.random.default_rng(1)
    texts = [suffix_tree.TEXT_START + rng.integers(97, 123, 50_000, np.uint8).tobytes() for _ in range(200)]
    tree = suffix_tree.SuffixTree([], 50, [])
    tracemalloc.start()
    scores = np.concatenate([tree.scores(run) for run in suffix_tree._runs(iter(texts))])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores == pytest.approx(np.full(200, -50_000 * np.log10(256)))
    assert peak < 400e6, peak


def test_windows_are_looked_up_once(monkeypatch):
    looked_up = []
    monkeypatch.setattr(suffix_tree.SuffixTree, "probabilities",
                        lambda self, windows: looked_up.append(len(windows)) or np.full(len(windows), 0.1))
    tree, remembered = suffix_tree.SuffixTree([], 1, []), suffix_tree.Remembered()
    texts = [suffix_tree._symbols(words) for words in ([b"\0"], [b"one", b"two", b"one", b"two"])]
    expected = [-(len(text) - suffix_tree.DEPTH) for text in texts]
    assert list(tree.scores(texts, remembered)) == list(tree.scores(texts, remembered)) == pytest.approx(expected)
    # 20 bytes and 6 between the texts, less 2 after a repeated context; then none
    assert looked_up == [24, 0]


def test_suffix_tree_beats_word_frequencies_on_texts_not_learned(spark, sf_dir):
    got = queries.text_likelihoods(spark, sf_dir).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]


def test_personal_data_places_thousands_of_matches(spark):
    text = " ".join(f"é a{i}@b.com or +1 555 {i:07d}" for i in range(3000))  # made up
    spans = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    for rank, pattern in ((0, r"a\d+@b\.com"), (3, r"\+1 555 \d+")):
        assert [(s.start, s.end) for s in spans if s["rank"] == rank] == [m.span() for m in re.finditer(pattern, text)]


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (6, "x", long)]
    read = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), str(tmp_path / "w"))
    got = {int(r.record_id[10:-1]): r for r in read.collect()}
    for page_id, _, html in pages:
        body, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (row.type, row.payload) == (("revisit", None) if page_id in (1, 2) else ("response", body))
        assert row.refers_to == ("<urn:page:6>" if page_id in (1, 2) else None)
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none")).count() == 0


def test_near_duplicates_match_all_pairs(rows, docs, empty):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    ids = {i: shingles(t) for i, t, *_ in rows if i is not None}
    lowest = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if ids[a] and 100 * len(ids[a] & ids[b]) >= 75 * len(ids[a] | ids[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(ids[r.doc_id]), lowest[r.doc_id], lowest[r.doc_id] == r.doc_id)
    assert lowest[9] == 8 and near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_are_found_among_texts_that_share_a_passage(spark):
    passage = " ".join(f"common{k}" for k in range(170))

    def text(i: int) -> str:  # at 0.71 to all others, but 100 to 139 at 0.754 to one neighbour each
        own = [f"own{i}x{k}" for k in range(34)]
        return " ".join([passage, *([f"pair{i // 2}x{k}" for k in range(6)] if 100 <= i < 140 else own[:6]), *own[6:]])

    table = spark.createDataFrame([(i, text(i)) for i in range(500)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table).collect()}
    assert got == {i: i - i % 2 if 100 <= i < 140 else i for i in range(500)}


def test_near_duplicates_compare_few_pairs_of_a_large_group_of_copies(spark, monkeypatch):
    original, rng = [f"w{k}" for k in range(150)], random.Random(5)

    def copy(i: int) -> str:  # most copies stay below the limit to each other, a few pairs share their changes
        own = random.Random(i // 2 if i % 40 < 2 else -i)
        changed = {k: f"new{own.random()}" for k in own.sample(range(150), own.randint(4, 14) if i else 0)}
        changed[rng.randrange(150)] = f"last{i}"
        return " ".join(changed.get(k, word) for k, word in enumerate(original))

    texts, compared, confirmed = [copy(i) for i in range(400)], [], near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "_confirmed", lambda pairs, t: (compared.append(pairs.count()), confirmed(pairs, t))[1])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table).collect()}
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    lowest = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and lowest[a] != lowest[b]:
                low, high = sorted((lowest[a], lowest[b]))
                lowest = [low if one == high else one for one in lowest]
    assert got == dict(enumerate(lowest)) and 100 < len(set(lowest)) < 390
    assert sum(compared) < 10 * len(texts), compared


def test_mix_meets_targets_and_agrees_with_itself(spark, empty):
    sizes = [(i, "big" if i % 3 else ["a", "b", None][i % 9 // 3], 5 + i * 7 % 40) for i in range(3000)]
    table = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    runs = [mixing.mix_sources(t).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
            for t in (table, table.repartition(5))]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    taken, target, size = Counter(), {}, {}
    for r in runs[0]:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source], size[r.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(sum(s for *_, s in sizes))
    for source in target:
        assert target[source] <= 3 * size[source] + 1e-6
        assert taken[source] == pytest.approx(target[source], rel=0.02)
    assert mixing.mix_sources(empty.withColumn("size", F.lit(1))).count() == 0


def test_shards_are_balanced_and_gapless(spark, rows, docs, empty):
    table = spark.createDataFrame([(i, prose(i % 50, 20)) for i in range(2000)], "doc_id long, text string")
    size, slots = Counter(), defaultdict(list)
    for r in sharding.shard_by_bytes(table, 8).collect():
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        assert r.text_crc32 == zlib.crc32(r.row.text.encode())
    assert len(size) == 8 and max(size.values()) - min(size.values()) < 600
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(docs, 3).count() == len(rows)
    assert sharding.shard_by_bytes(empty, 3).count() == 0


def test_windows_are_merged_only_when_many_wait(monkeypatch):
    merged, merges = suffix_tree._merged, []
    monkeypatch.setattr(suffix_tree, "_merged", lambda *held: merges.append(1) or merged(*held))
    monkeypatch.setattr(suffix_tree, "PIECE", 100)
    texts = [b"to be or not to be"] * 200
    found = {}
    for batch in suffix_tree._counted(iter([pa.record_batch([pa.array(texts)], ["text"])])):
        for window, n in zip(*(column.to_pylist() for column in batch)):
            found[window] = found.get(window, 0) + n
    symbols = suffix_tree._symbols(texts[0].split())
    plain = Counter(int.from_bytes(symbols[k - suffix_tree.DEPTH:k + 1]) for k in range(suffix_tree.DEPTH, len(symbols)))
    assert found == {window: 200 * n for window, n in plain.items()}
    assert len(merges) == 1
