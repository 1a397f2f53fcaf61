"""Dashboard jobs: headline metrics, trends, retention, pages, locales,
devices, sessions and per-event enrichment.

Metrics made only of distinct users (active users, retention, device users)
read the raw event log: repeated rows cannot change a distinct count, so they
skip the deduplication shuffle. Counts of events read deduplicated events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import metrics as M
from eventloom.operators import sessions as S
from eventloom.plans.common import CLEAN_EVENTS, LIVE_AS_OF, REPORT_AS_OF, events_between, events_last, stored_events
from eventloom.session import ensure_utc, scratch_path
from eventloom.sources import events as E
from eventloom.sources.tables import EVENT_LOG, read_table, table_path


def raw_events(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Stored events in [start, end] with ``date``, repeats kept where there is no clean table."""
    ensure_utc(spark)
    log, _ = stored_events(spark, tables_dir)
    return (log.where(E.in_dates(F.col("timestamp"), start, end))
            .withColumn("date", F.to_date("timestamp")))


def active_projects(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Projects with any stored event in [start, end]."""
    return raw_events(spark, tables_dir, start, end).select("project_id").distinct()


def run_event_scan(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                   days: int | None = 90) -> DataFrame:
    """The entry scan over the last 90 days."""
    ensure_utc(spark)
    return E.event_scan(read_table(spark, tables_dir, EVENT_LOG), as_of, days)


def deduplicated_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log with repeats and re-inserts collapsed (latest insert wins)."""
    ensure_utc(spark)
    return E.dedup_events(read_table(spark, tables_dir, EVENT_LOG)).select(*E.EVENT_COLUMNS)


def store_deduplicated_events(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Writes the deduplicated event log as a new table partitioned by event
    date (never over the table it reads) and returns the written table."""
    E.write_events(deduplicated_log(spark, tables_dir), out_path, mode="overwrite")
    return spark.read.parquet(out_path).select(*E.EVENT_COLUMNS)


def run_dedup_event_log(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Deduplicates the event log into a new date-partitioned table (in the
    shared folder unless a path is given) and returns that table."""
    return store_deduplicated_events(spark, tables_dir, out_path or scratch_path(spark, "event_log_clean"))


def run_overview(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return M.overview(events_between(spark, tables_dir, None, None), as_of)


def run_event_trends(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                     days: int = 7, start=None, end=None) -> DataFrame:
    """Event counts of the last ``days`` days, or of the dates from ``start`` to ``end``."""
    return M.event_trends(events_last(spark, tables_dir, as_of, days, start, end))


def run_event_trend_matrix(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Zero-filled event counts per project and date, for the trend chart."""
    return M.event_trend_matrix(run_event_trends(spark, tables_dir, as_of, days))


def run_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.active_users(raw_events(spark, tables_dir))


def run_approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_active_users(raw_events(spark, tables_dir))


def run_approx_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per project by day, ISO week and month,
    merged from daily HLL sketches (written once to the shared folder)."""
    from eventloom.session import materialize
    sketches = materialize(M.daily_user_sketches(raw_events(spark, tables_dir)), "daily_user_sketches")
    return M.approx_active_users_by_period(sketches)


def run_live_activity(spark: SparkSession, tables_dir: str, as_of=LIVE_AS_OF,
                      minutes: int = 5) -> DataFrame:
    """Users and events of the five minutes up to the given moment. Only the
    window's rows are deduplicated; the project list is a pruned scan."""
    end = E.as_timestamp(as_of)
    start = end - dt.timedelta(minutes=minutes)
    ensure_utc(spark)
    log = read_table(spark, tables_dir, EVENT_LOG)
    window = (log.where((F.col("timestamp") >= E.ts_literal(start))
                        & (F.col("timestamp") <= E.ts_literal(end)))
              .drop("created_at").dropDuplicates(E.EVENT_KEY))
    projects = log.select("project_id").distinct()
    live = M.live_activity(window, end, minutes)
    return (projects.join(live, "project_id", "left")
            .select("project_id",
                    F.coalesce("online_users", F.lit(0)).cast("bigint").alias("online_users"),
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))


def run_retention(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                  periods=(1, 7, 30), days: int = 90) -> DataFrame:
    start, end = E.date_window(as_of, days)
    return M.retention(raw_events(spark, tables_dir, start, end), as_of, periods, days)


def run_retention_summary(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return M.retention_summary(run_retention(spark, tables_dir, **kw))


def run_top_pages(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF, days: int = 7,
                  k: int = 20, start=None, end=None) -> DataFrame:
    """Most viewed pages of the last ``days`` days, or of the dates from ``start`` to ``end``."""
    return M.top_pages(events_last(spark, tables_dir, as_of, days, start, end), k)


def run_country_breakdown(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                          days: int = 30) -> DataFrame:
    return M.country_breakdown(events_last(spark, tables_dir, as_of, days))


def run_device_breakdown(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                         days: int = 30) -> DataFrame:
    start, end = E.date_window(as_of, days)
    return M.device_breakdown(raw_events(spark, tables_dir, start, end))


def run_dashboard_refresh(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Cleans the event table once and computes every dashboard metric from it.

    ``out_dir`` receives the clean table, which later jobs over that folder
    read too, and under each metric's name its rows as ``day=<as_of>``; a
    rerun replaces that day's rows only. Returns the headline, one row per
    project with any event.
    """
    base, day = out_dir or scratch_path(spark, "dashboard"), E.as_date(as_of)
    store_deduplicated_events(spark, tables_dir, table_path(base, CLEAN_EVENTS))

    def stored(name: str, rows: DataFrame) -> DataFrame:
        path = f"{base}/{name}/day={day}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    trends = stored("event_trends", run_event_trends(spark, base, as_of))
    stored("event_trend_matrix", M.event_trend_matrix(trends))
    stored("active_users", run_active_users(spark, base))
    retained = M.retention_summary(stored("retention", run_retention(spark, base, as_of)))
    stored("top_pages", run_top_pages(spark, base, as_of))
    stored("country_breakdown", run_country_breakdown(spark, base, as_of))
    stored("device_breakdown", run_device_breakdown(spark, base, as_of))
    returned = retained.groupBy("project_id").agg(
        *(F.max(F.when(F.col("period") == n, F.col("avg_pct"))).alias(f"day{n}_retention") for n in (1, 7, 30)))
    headline = (run_overview(spark, base, as_of).join(run_session_summary(spark, base, as_of), "project_id", "left")
                .join(returned, "project_id", "left"))
    return stored("headline", headline.select(
        "project_id", "dau", "total_events", "total_users", "total_sessions", "avg_duration_seconds", "bounce_rate",
        "sessions_today", "day1_retention", "day7_retention", "day30_retention"))


def run_enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.enrich_events(events_between(spark, tables_dir, None, None))


def run_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    log = read_table(spark, tables_dir, EVENT_LOG).select("event_id", "timestamp")
    return M.calendar_features(log.dropDuplicates(["event_id"]))


def run_session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_table(events_between(spark, tables_dir, None, None))


def run_session_summary(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                        days: int = 30) -> DataFrame:
    return S.session_summary(events_last(spark, tables_dir, as_of, days),
                             active_projects(spark, tables_dir), as_of)


def run_session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_features(events_between(spark, tables_dir, None, None))


def run_sessionize(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    ev = events_between(spark, tables_dir, None, None, by_user_day=True).select(
        "event_id", "project_id", "user_id", "timestamp", "date", "session_id")
    return S.sessionize(ev, gap_seconds).select(
        "event_id", "project_id", "user_id", "timestamp", "session_id", "gap_seconds",
        "session_seq")
