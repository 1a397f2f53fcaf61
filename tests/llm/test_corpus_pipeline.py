"""The corpus pipeline on small tables with planted cases; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "lo", "mi", "re", "tu") for b in ("ra", "n", "s", "ti") for c in ("do", "ke", "pla", "vu", "x")]
SCHEMA = ("doc_id long, text string, source string, n string, shard string, Slot string, text_key string, matches string, "
          "size string, `row` string, copies string")
CLASH = ["n", "shard", "slot", "key", "match", "size", "row", "copies"]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def write(spark, folder, docs, labels, benchmark):
    for name, rows, schema in (("documents", docs, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The ids that each stage returns."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i) for i in range(300)}
    toxic = set(range(0, 120, 2))
    for i in toxic:
        texts[i] += " villain"
    edited = texts[201].split()
    edited[9] = "other"
    texts |= {300: texts[201], 301: " ".join(edited), 302: f"{texts[203]} {prose(900, 30)} {prose(901, 30)}", 303: None, 304: "", 305: prose(7, 9000)}
    docs = [(i, t, [None, "a", "b"][i % 3], *CLASH) for i, t in texts.items()]
    docs += [docs[205], docs[205], (None, prose(950), None, *CLASH)]
    write(spark, folder, docs, [(i, 1, int(i in toxic)) for i in range(200)], [(1, prose(900, 30)), (2, None)])
    found, table = {}, corpus_pipeline.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        table = corpus_pipeline.materialize(stage(spark, table, folder), name.replace(" ", "_"))
        found[name] = table.collect()
    return found, toxic, {d[0]: d for d in docs}


def test_stages_drop_what_they_should_and_no_more(stages):
    found, toxic, docs = stages
    ids = {name: Counter(r.doc_id for r in rows) for name, rows in found.items()}
    assert ids["toxicity"] == Counter({i: 1 for i in docs if i not in toxic}) + Counter({205: 2})
    assert ids["near duplicates"] == Counter({i: 1 for i in docs if i not in toxic | {300, 301}})
    assert ids["near duplicates"] - ids["benchmark decontamination"] == Counter({302: 1})
    assert max(ids["source mix"].values()) <= 3 and ids["shards"] == ids["source mix"]


def test_columns_survive_clashing_names(stages):
    found, _, docs = stages
    for name, rows in found.items():
        for r in rows:
            if name == "shards":
                assert r.asDict().keys() == {"doc_id", "text", "source", "n", "text_key", "matches", "size", "row", "copies", "shard", "slot"}
                assert (r.text, r.source, r.n, r.text_key, r["size"]) == (*docs[r.doc_id][1:4], "key", "size")
            else:
                assert tuple(r) == docs[r.doc_id]
    slots = defaultdict(list)
    for r in found["shards"]:
        slots[r.shard].append(r.slot)
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    write(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
