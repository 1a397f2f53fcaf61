"""Funnel jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators import funnels as FN
from eventloom.plans.common import REPORT_AS_OF, events_last


def run_window_funnel(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                      days: int = 30, steps=FN.DEFAULT_STEPS,
                      window_seconds: int = 86400) -> DataFrame:
    """Ordered funnel ($pageview -> signup -> purchase within a day) over the
    last 30 days."""
    return FN.window_funnel(events_last(spark, tables_dir, as_of, days), steps, window_seconds)


def run_funnel_dropoff(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Drop-off report of the ordered funnel."""
    return FN.funnel_dropoff(run_window_funnel(spark, tables_dir, **kw))


def _stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from eventloom.session import ensure_utc
    from eventloom.sources.tables import read_table
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def category_funnel_rows(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                         days: int = 30) -> DataFrame:
    """Unordered category funnel of every stored definition over 30 days."""
    return FN.category_funnel(events_last(spark, tables_dir, as_of, days),
                              _stored(spark, tables_dir, "event_mappings"),
                              _stored(spark, tables_dir, "funnel_definitions"))


def run_category_funnel(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF, days: int = 30,
                        out_path: str | None = None) -> DataFrame:
    """Computes today's category funnels once (written to the shared folder),
    stores them dated today -- replacing each refreshed funnel's stored rows
    of the lookback period, in a new copy of the funnel results -- and
    returns today's rows."""
    from eventloom.session import materialize, scratch_path
    from eventloom.sources.events import date_window
    start, today = date_window(as_of, days)
    fresh = materialize(category_funnel_rows(spark, tables_dir, as_of, days), "category_funnel")
    merged = FN.merge_funnel_runs(_stored(spark, tables_dir, "funnel_runs"), fresh, today, start)
    merged.write.mode("overwrite").parquet(out_path or scratch_path(spark, "funnel_runs"))
    return fresh


def merged_funnel_history(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                          days: int = 30) -> DataFrame:
    """The stored funnel results with today's fresh category-funnel run
    replacing each refreshed funnel's rows of the lookback period."""
    from eventloom.sources.events import date_window
    start, today = date_window(as_of, days)
    fresh = category_funnel_rows(spark, tables_dir, as_of, days)
    return FN.merge_funnel_runs(_stored(spark, tables_dir, "funnel_runs"), fresh, today, start)


def run_funnel_history(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF, days: int = 30,
                       out_path: str | None = None) -> DataFrame:
    """Upserts a fresh category-funnel run into the stored funnel results,
    writes the merged table to a new location (never over the table being
    read) and returns it in (project, funnel, date, step) order."""
    from eventloom.session import scratch_path
    merged = merged_funnel_history(spark, tables_dir, as_of, days)
    path = out_path or scratch_path(spark, "funnel_runs")
    merged.write.mode("overwrite").parquet(path)
    return (spark.read.parquet(path)
            .orderBy("project_id", "funnel_id", "date", "step_order"))


def run_apply_mapping_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored taxonomy with the user edits applied."""
    from eventloom.operators import taxonomy as TX
    return TX.apply_mapping_edits(_stored(spark, tables_dir, "event_mappings"),
                                  _stored(spark, tables_dir, "mapping_edits"))


def run_detect_mappings(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Guessed taxonomy rows for event names that have no mapping. Writes a
    new mappings table with the stored mappings and the confident guesses."""
    from eventloom.operators import taxonomy as TX
    from eventloom.plans.dashboard import raw_events
    from eventloom.session import materialize, scratch_path
    mappings = _stored(spark, tables_dir, "event_mappings")
    detected = materialize(TX.detect_mappings(raw_events(spark, tables_dir), mappings), "detected_mappings")
    TX.with_guesses(mappings, detected).write.mode("overwrite").parquet(
        out_path or scratch_path(spark, "event_mappings"))
    return detected


def run_taxonomy_refresh(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF, days: int = 30,
                         out_dir: str | None = None) -> DataFrame:
    """Maps new event names, applies user edits, and recomputes the funnels with the result.

    Writes the taxonomy to ``<out_dir>/event_mappings`` and the funnel results,
    with today's run merged in, to ``<out_dir>/funnel_runs``; the tables read
    stay as they are. Returns the taxonomy.
    """
    import os

    from eventloom.operators import taxonomy as TX
    from eventloom.plans.dashboard import raw_events
    from eventloom.session import materialize, scratch_path
    from eventloom.sources.events import date_window
    base = out_dir or scratch_path(spark, "taxonomy_refresh")
    path = os.path.join(base, "event_mappings")
    TX.refreshed_taxonomy(raw_events(spark, tables_dir), _stored(spark, tables_dir, "event_mappings"),
                          _stored(spark, tables_dir, "mapping_edits")).write.mode("overwrite").parquet(path)
    taxonomy = spark.read.parquet(path)
    start, today = date_window(as_of, days)
    fresh = materialize(FN.category_funnel(events_last(spark, tables_dir, as_of, days), taxonomy,
                                           _stored(spark, tables_dir, "funnel_definitions")), "category_funnel")
    FN.merge_funnel_runs(_stored(spark, tables_dir, "funnel_runs"), fresh, today, start).write.mode("overwrite").parquet(
        os.path.join(base, "funnel_runs"))
    return taxonomy
