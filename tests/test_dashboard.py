import pytest

from eventloom.plans import dashboard as D

CASES = [
    ("event_scan", D.run_event_scan),
    ("dedup_event_log", D.run_dedup_event_log),
    ("overview", D.run_overview),
    ("event_trends", D.run_event_trends),
    ("event_trend_matrix", D.run_event_trend_matrix),
    ("active_users", D.run_active_users),
    ("live_activity", D.run_live_activity),
    ("retention", D.run_retention),
    ("retention_summary", D.run_retention_summary),
    ("top_pages", D.run_top_pages),
    ("country_breakdown", D.run_country_breakdown),
    ("device_breakdown", D.run_device_breakdown),
    ("enrich_events", D.run_enrich_events),
    ("calendar_features", D.run_calendar_features),
    ("session_table", D.run_session_table),
    ("session_summary", D.run_session_summary),
    ("session_features", D.run_session_features),
    ("sessionize", D.run_sessionize),
]


def test_deduplicated_table_gives_the_same_metrics(spark, sf_dir, tmp_path):
    from eventloom.operators import metrics as M
    from eventloom.sources import events as E
    path = str(tmp_path / "events")
    D.store_deduplicated_events(spark, sf_dir, path)
    clean = E.clean_events(spark.read.parquet(path), deduplicated=True)
    raw = E.clean_events(spark.read.parquet(f"{sf_dir}/event_log.parquet"))
    a = sorted(map(tuple, M.overview(clean, "2024-06-30").collect()))
    b = sorted(map(tuple, M.overview(raw, "2024-06-30").collect()))
    assert a == b


def test_trend_matrix_zero_fills_and_drops_exit(spark):
    from eventloom.operators import metrics as M
    trends = spark.createDataFrame([(1, "2024-01-01", "a", 3), (1, "2024-01-02", "b", 2), (1, "2024-01-02", "exit", 9)],
                                   "project_id long, date string, event_name string, count long")
    rows = {r.date: r.counts for r in M.event_trend_matrix(trends).collect()}
    assert rows == {"2024-01-01": {"a": 3, "b": 0}, "2024-01-02": {"a": 0, "b": 2}}


def test_trend_matrix_keeps_days_with_only_exits(spark):
    from eventloom.operators import metrics as M
    trends = spark.createDataFrame([(1, "2024-01-01", "exit", 3)], "project_id long, date string, event_name string, count long")
    assert [r.counts for r in M.event_trend_matrix(trends).collect()] == [{}]


def test_date_partitions_are_pruned(spark, tmp_path, capsys):
    import datetime as dt
    from eventloom.sources import events as E
    log = spark.createDataFrame([("e", 1, "u", "n", "{}", dt.datetime(2024, 1, d), dt.datetime(2024, 1, d)) for d in (1, 2, 3)],
                                "event_id string, project_id long, user_id string, event_name string, properties string, "
                                "timestamp timestamp, created_at timestamp")
    E.write_events(log, str(tmp_path / "events"))
    day = dt.date(2024, 1, 2)
    pruned = E.clean_events(spark.read.parquet(str(tmp_path / "events")), day, day, deduplicated=True)
    assert pruned.count() == 1
    pruned.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(event_date" in plan and "Exchange" not in plan


def test_trends_and_pages_of_a_date_range(spark, sf_dir):
    last_week = D.run_event_trends(spark, sf_dir)
    same = D.run_event_trends(spark, sf_dir, start="2024-06-23", end="2024-06-30")
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, last_week.collect()))
    days = {str(r.date) for r in D.run_event_trends(spark, sf_dir, start="2024-03-01", end="2024-03-02").collect()}
    assert days == {"2024-03-01", "2024-03-02"}
    assert D.run_top_pages(spark, sf_dir, start="2024-03-01", end="2024-03-02").count() > 0


def test_refreshed_metrics_equal_their_own_queries(spark, sf_dir, tmp_path, capsys):
    out = str(tmp_path / "dashboard")
    rows = {r.project_id: r.asDict() for r in D.run_dashboard_refresh(spark, sf_dir, out_dir=out).collect()}
    wanted = {r.project_id: r.asDict() for r in D.run_overview(spark, sf_dir).collect()}
    for r in D.run_session_summary(spark, sf_dir).collect():
        wanted[r.project_id] |= r.asDict()
    for r in D.run_retention_summary(spark, sf_dir).collect():
        wanted[r.project_id][f"day{r.period}_retention"] = r.avg_pct
    assert rows.keys() == wanted.keys()
    for project, row in rows.items():
        assert {k: wanted[project].get(k) for k in row} == row
    for name, job in {"event_trends": D.run_event_trends, "active_users": D.run_active_users, "top_pages": D.run_top_pages,
                      "country_breakdown": D.run_country_breakdown, "device_breakdown": D.run_device_breakdown}.items():
        stored = spark.read.parquet(f"{out}/{name}").drop("day")
        assert sorted(map(str, stored.collect())) == sorted(map(str, job(spark, sf_dir).select(*stored.columns).collect()))
    D.events_between(spark, out, None, None).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_a_second_refresh_replaces_only_its_own_day(spark, odd_dir, tmp_path):
    out = str(tmp_path / "dashboard")
    for as_of in ("2024-06-29", "2024-06-30", "2024-06-30"):
        count = D.run_dashboard_refresh(spark, odd_dir, as_of, out).count()
    days = spark.read.parquet(f"{out}/headline").groupBy("day").count().collect()
    assert {str(r.day): r["count"] for r in days} == {"2024-06-29": count, "2024-06-30": count}
