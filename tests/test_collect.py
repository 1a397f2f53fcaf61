"""The path from track requests to daily figures, and compaction of versioned rollups."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from eventloom.streaming import compaction as CP


def plain_figures(accepted):
    """Figures per project and date from accepted requests, by a plain loop."""
    days = defaultdict(lambda: [0, set(), Decimal(0), Decimal(0), 0])
    for r in accepted:
        day = days[r.project_id, r.timestamp.date()]
        day[0] += 1
        day[1].add(r.user_id)
        properties = json.loads(r.properties, parse_float=Decimal, parse_int=Decimal)
        properties = properties if isinstance(properties, dict) else {}
        amount, kind = properties.get("$revenue"), properties.get("$revenue_type")
        if isinstance(amount, Decimal) and kind in ("one_time", "subscription", "upgrade", "refund"):
            day[2] += -amount if kind == "refund" else amount
            day[3] += amount if kind == "subscription" else 0
            day[4] += 1
    return {k: (n, len(users), round(float(total), 2), round(float(mrr), 2), count) for k, (n, users, total, mrr, count) in days.items()}


def figures(rows):
    return {(r.project_id, r.date): (r.events, r.active_users, float(r.total_revenue), float(r.mrr), r.transaction_count) for r in rows}


def test_compacting_again_changes_nothing_and_unfinished_work_stays_unseen(spark, sf_dir, tmp_path):
    log, path = spark.read.parquet(f"{sf_dir}/rollup_log.parquet"), str(tmp_path / "rollups")
    half = F.pmod(F.xxhash64(*log.columns), F.lit(2))
    CP.compact_rollups(log.where(half == 0), path)
    first = sorted(map(str, CP.compact_rollups(log, path).collect()))
    assert sorted(map(str, CP.latest_versions(log).collect())) == first
    (tmp_path / "rollups" / "generation-000000007").mkdir()  # as a stopped job leaves it
    assert sorted(map(str, CP.read_compacted(spark, path).select(*log.columns).collect())) == first
    assert sorted(map(str, CP.compact_rollups(log, path).collect())) == first
    day = next(p for p in (tmp_path / "rollups" / "generation-000000001").iterdir() if p.name.startswith("date="))
    assert dt.date.fromisoformat(day.name[5:]) and len(list(day.glob("*.parquet"))) == 1
