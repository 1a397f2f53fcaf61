"""Checks of queries whose rows SQL cannot state exactly: bounded-error
estimates, keyword scoring examples, free-text lookups and fitted models
compared with a brute-force fit."""

import datetime as dt

import numpy as np
import pandas as pd
from eventloom.operators import taxonomy as TX
from eventloom.plans import dashboard as D
from eventloom.plans import funnels as PF
from tests.conftest import duck


def test_approx_daily_users_within_bound(spark, sf_dir):
    got = {(r.project_id, r.date): r.approx_users for r in D.run_approx_daily_active_users(spark, sf_dir).collect()}
    exact = duck(sf_dir).execute(
        "SELECT project_id, CAST(timezone('UTC', timestamp) AS DATE), count(DISTINCT user_id) FROM event_log GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for p, d, n in exact:
        assert abs(got[(p, d)] - n) <= max(2, 0.05 * n)


def test_categories_follow_the_words_of_stored_mappings(spark):
    known = [("purchase", "conversion"), ("plan_upgraded", "conversion"), ("$pageview", "discovery"), ("add_to_cart", "purchase_intent"),
             ("remove_from_cart", "purchase_intent"), ("CheckoutStarted", "checkout"), ("trial started", "conversion"), ("login", "authentication"),
             ("odd", "unknown"), ("odd", "no category"), ("odd", None)]
    mappings = spark.createDataFrame(known, "event_name string, category string")
    names = ["Purchase", "pageview", "cart", "checkout_started", "  Login  ", "login zzzzz", "zzz", "odd", "", None]
    rows = spark.createDataFrame([(p, n) for p in (1, 2) for n in names], "project_id long, event_name string")
    got = TX.categorize_events(rows, mappings).collect()
    out = {r.event_name: (r.category, r.confidence) for r in got}
    assert len(got) == 20 and len({tuple(r)[1:] for r in got}) == 10
    assert out == {"Purchase": ("conversion", 1.0), "pageview": ("discovery", 1.0), "cart": ("purchase_intent", 1.0),
                   "checkout_started": ("checkout", 0.85), "  Login  ": ("authentication", 1.0), "login zzzzz": ("authentication", 0.5),
                   "zzz": ("unknown", 0.0), "odd": ("unknown", 0.0), "": ("unknown", 0.0), None: ("unknown", 0.0)}
    assert {r.category for r in TX.categorize_events(rows, mappings.limit(0)).collect()} == {"unknown"}


def test_taxonomy_refresh_is_stable_and_feeds_the_funnels(spark, sf_dir, tmp_path):
    out = str(tmp_path / "refreshed")
    rows = PF.run_taxonomy_refresh(spark, sf_dir, out_dir=out).collect()
    key = ["project_id", "event_name"]
    mappings = spark.read.parquet(f"{sf_dir}/event_mappings.parquet")
    stored = {(r.project_id, r.event_name): (r.category, r.used_in_funnel, r.is_auto_detected) for r in mappings.collect()}
    logged = {tuple(r) for r in spark.read.parquet(f"{sf_dir}/event_log.parquet").select(*key).distinct().collect()}
    got = {(r.project_id, r.event_name): r for r in rows}
    assert got.keys() == stored.keys() | logged and len(rows) == len(got)
    for k, r in got.items():
        assert (r.origin == "stored") == (k in stored)
        if not r.edited and k in stored:
            assert (r.category, r.used_in_funnel, r.is_auto_detected) == stored[k]
    edited = {tuple(r) for r in PF.run_apply_mapping_edits(spark, sf_dir).select(*key, "category", "used_in_funnel", "edited").collect()}
    assert edited <= {(*k, r.category, r.used_in_funnel, r.edited) for k, r in got.items()}
    again = TX.detect_mappings(spark.read.parquet(f"{sf_dir}/event_log.parquet"), spark.read.parquet(f"{out}/event_mappings"))
    assert again.count() == 0
    assert spark.read.parquet(f"{out}/funnel_runs").where("date = DATE'2024-06-30'").count() > 0


def test_confident_guesses_are_stored(spark, sf_dir, tmp_path):
    found = PF.run_detect_mappings(spark, sf_dir, out_path=str(tmp_path / "mappings"))
    stored = spark.read.parquet(f"{sf_dir}/event_mappings.parquet")
    table = spark.read.parquet(str(tmp_path / "mappings"))
    assert table.columns == stored.columns
    assert table.count() == stored.count() + found.where("status = 'auto_mapped'").count()


def test_detect_mappings_only_unmapped_names(spark, sf_dir):
    rows = PF.run_detect_mappings(spark, sf_dir)
    mapped = spark.read.parquet(f"{sf_dir}/event_mappings.parquet").select("project_id", "event_name")
    assert rows.join(mapped, ["project_id", "event_name"], "left_semi").count() == 0
    for r in rows.collect():
        assert (r.status == "auto_mapped") == (r.confidence >= 0.7)
        assert r.category == (r.suggested_category if r.status == "auto_mapped" else "unknown")


def test_approx_active_users_by_period_within_bound(spark, sf_dir):
    got = {(r.project_id, r.grain, r.period_start): r.approx_users
           for r in D.run_approx_active_users(spark, sf_dir).collect()}
    exact = {(r.project_id, r.grain, r.period_start): r["count"] for r in D.run_active_users(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(2, 0.05 * n), k
