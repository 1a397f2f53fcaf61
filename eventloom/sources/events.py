"""The stored event table: deduplication, the entry scan, and the writer.

Every analysis starts from :func:`event_scan` (or :func:`clean_events` for all
history). The scan

* filters on the raw ``timestamp`` column so the date range reaches the
  Parquet reader as a pushed filter (and prunes ``event_date`` partitions of a
  table written by :func:`write_events`),
* parses ``properties`` once per row into typed columns, and
* collapses repeated and re-inserted rows to one per event key with a
  map-side partial aggregate, so copies never cross the network twice.

Because parsing happens before the aggregate, Catalyst prunes the property
columns a query does not use from the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions import locales as LC
from eventloom.functions import properties as P

EVENT_KEY = ["project_id", "user_id", "timestamp", "event_id"]

EVENT_COLUMNS = ["event_id", "project_id", "user_id", "event_name", "properties",
                 "ip_address", "user_agent", "timestamp", "created_at"]

SCAN_COLUMNS = ["event_id", "project_id", "user_id", "event_name", "timestamp", "date",
                "session_id", "language", "url", "device", "browser", "revenue",
                "revenue_type", "billing_period", "user_agent", "ip_address"]


def as_date(value) -> dt.date:
    """A date from a date, a datetime or ISO text (its UTC date)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc)
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip().replace("Z", "+00:00")
    return as_date(dt.datetime.fromisoformat(text))


def as_timestamp(value) -> dt.datetime:
    """A UTC datetime from a datetime, a date (its midnight) or ISO text."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    return as_timestamp(dt.datetime.fromisoformat(text))


def ts_literal(value) -> Column:
    """A timestamp literal for a UTC instant (microsecond precision)."""
    t = as_timestamp(value)
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_window(as_of, days: int | None) -> tuple[dt.date | None, dt.date]:
    """Inclusive date range [today - days, today]; no start for ``days=None``."""
    today = as_date(as_of)
    return (None if days is None else today - dt.timedelta(days=days)), today


def in_dates(ts: Column, start: dt.date | None, end: dt.date | None) -> Column:
    """``start <= to_date(ts) <= end`` written on the raw timestamp so that it
    is pushed down to the file scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ts_literal(start))
    if end is not None:
        cond = cond & (ts < ts_literal(end + dt.timedelta(days=1)))
    return cond


def parsed_columns(events: DataFrame) -> DataFrame:
    """Adds ``date`` and the known property keys as typed columns.

    String keys are '' unless the value is a JSON string; ``revenue`` is a
    double only for a JSON number; text that is not a JSON object gives ''
    and null throughout.
    """
    v = P.parse_properties("properties")
    return (events
            .withColumn("_props", v)
            .withColumn("date", F.to_date("timestamp"))
            .withColumn("session_id", P.string_prop(F.col("_props"), "$session_id"))
            .withColumn("language", P.string_prop(F.col("_props"), "$language"))
            .withColumn("url", P.string_prop(F.col("_props"), "url"))
            .withColumn("referrer", P.string_prop(F.col("_props"), "referrer"))
            .withColumn("device", P.string_prop(F.col("_props"), "device"))
            .withColumn("browser", P.string_prop(F.col("_props"), "browser"))
            .withColumn("revenue", P.number_prop(F.col("_props"), "$revenue"))
            .withColumn("revenue_amount", P.decimal_prop(F.col("_props"), "$revenue"))
            .withColumn("revenue_type", P.string_prop(F.col("_props"), "$revenue_type"))
            .withColumn("billing_period", P.string_prop(F.col("_props"), "$billing_period"))
            .withColumn("has_session_key", P.has_key(F.col("_props"), "$session_id"))
            .drop("_props"))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per (project_id, user_id, timestamp, event_id): the row with
    the latest ``created_at``. Exact copies collapse; nothing else changes."""
    others = [c for c in events.columns if c not in EVENT_KEY]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("created_at"))
    return (events.groupBy(*EVENT_KEY).agg(latest.alias("_row"))
            .select(*EVENT_KEY, *[F.col("_row")[c].alias(c) for c in others]))


def clean_events(event_log: DataFrame, start: dt.date | None = None,
                 end: dt.date | None = None, projects=None, by_user_day: bool = False,
                 deduplicated: bool = False) -> DataFrame:
    """Deduplicated, parsed events with UTC date in [start, end].

    Copies of an event carry the same values except ``created_at``, so the
    key-level ``dropDuplicates`` keeps any copy; it runs as a partial
    aggregate (duplicates are merged before the shuffle). ``event_name`` and
    ``date`` are fixed by the key, so grouping on them too changes nothing but
    lets name and date filters of later operators reach the scan.

    ``by_user_day`` hash-partitions the rows by (project, user, date) before
    deduplicating: per-user operators that work in day buckets (sessions,
    sequences) then reuse that one shuffle instead of a second one. It also
    adds ``country`` and ``page_type``, which are shorter than the language and
    URL they come from, so that those need not be moved.

    ``deduplicated=True`` skips the deduplication for a table already written
    by the deduplication job (see ``write_events``): analyses then cost a
    pruned scan with no shuffle of their own.
    """
    df = event_log.where(in_dates(F.col("timestamp"), start, end))
    if "event_date" in df.columns:  # the partition column of a table from ``write_events``
        if start is not None:
            df = df.where(F.col("event_date") >= F.lit(start))
        if end is not None:
            df = df.where(F.col("event_date") <= F.lit(end))
    if projects is not None:
        df = df.where(F.col("project_id").isin(list(projects)))
    parsed = parsed_columns(df.drop(*[c for c in ("created_at", "event_date") if c in df.columns]))
    if by_user_day:
        parsed = parsed.withColumns({"country": LC.country_code_of(F.col("language")), "page_type": LC.page_type_of(F.col("url"))})
        parsed = parsed.repartition("project_id", "user_id", "date")
    if deduplicated:
        return parsed
    return parsed.dropDuplicates(EVENT_KEY + ["event_name", "date"])


def event_scan(event_log: DataFrame, as_of, days: int | None = 90, projects=None) -> DataFrame:
    """The entry scan: deduplicated events over a lookback window of ``days``
    (both ends included; ``None`` reads all history) with ``date`` and the
    known properties as typed columns."""
    start, end = date_window(as_of, days)
    return clean_events(event_log, start, end, projects).select(*SCAN_COLUMNS)


def write_events(events: DataFrame, path: str, mode: str = "append") -> None:
    """Writes events partitioned by ``event_date`` and clustered by project,
    user and time inside each file, so scans prune by date and per-user
    windows read nearly sorted input.

    Range partitioning on (date, project, user, time) samples the key
    distribution, so a project or user holding a large share of a day is
    split over several tasks and files instead of one.
    """
    (events.withColumn("event_date", F.to_date("timestamp"))
     .repartitionByRange("event_date", "project_id", "user_id", "timestamp")
     .sortWithinPartitions("event_date", "project_id", "user_id", "timestamp", "event_id")
     .write.mode(mode).partitionBy("event_date").parquet(path))
