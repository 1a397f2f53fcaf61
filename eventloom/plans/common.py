"""Shared defaults and readers of the job runners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventloom.session import ensure_utc
from eventloom.sources import events as E
from eventloom.sources.tables import EVENT_LOG, path_exists, read_table, table_path

# Reporting moment of the stored data set: the end of its last UTC day.
REPORT_AS_OF = "2024-06-30T23:59:59.999999Z"
# Moment the live panel is evaluated at.
LIVE_AS_OF = "2024-06-30T12:00:00Z"


# The event table without repeats, as the nightly dashboard job writes it.
CLEAN_EVENTS = "clean_events"


def stored_events(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, bool]:
    """The clean event table where the deployment keeps one, else the event log; and whether it is the clean one."""
    clean = path_exists(spark, table_path(tables_dir, CLEAN_EVENTS))
    return read_table(spark, tables_dir, CLEAN_EVENTS if clean else EVENT_LOG), clean


def events_between(spark: SparkSession, tables_dir: str, start: dt.date | None,
                   end: dt.date | None, by_user_day: bool = False) -> DataFrame:
    """Deduplicated, parsed events with UTC date in [start, end] (``None`` =
    unbounded), from the clean event table without a shuffle where there is one."""
    ensure_utc(spark)
    events, clean = stored_events(spark, tables_dir)
    return E.clean_events(events, start, end, by_user_day=by_user_day, deduplicated=clean)


def events_last(spark: SparkSession, tables_dir: str, as_of, days: int | None, start=None, end=None) -> DataFrame:
    """Events of the last ``days`` days up to ``as_of``, or of the dates from
    ``start`` to ``end`` where either is given (both ends included)."""
    if start is None and end is None:
        start, end = E.date_window(as_of, days)
    return events_between(spark, tables_dir, *(None if day is None else E.as_date(day) for day in (start, end)))
