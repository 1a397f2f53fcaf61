"""Per-user features, churn labels and training sets, and column encoders.

User-level aggregates are grouped by (project_id, user_id) with partial
aggregation, so the anonymous user -- one very large group -- is reduced
inside each task before the shuffle. Where consecutive events matter (return
gaps), the work is done on per-day summaries, whose count per user is bounded
by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import agents as UA
from eventloom.operators.ranking import exact_rank
from eventloom.sources.events import ts_literal

USER = ["project_id", "user_id"]
DAY_MICROS = 86_400_000_000


def _contains_any(col: Column, parts: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in parts:
        cond = cond | col.contains(p)
    return cond


def _user_aggregates(events: DataFrame, until: Column, purchase_parts: Sequence[str]) -> DataFrame:
    """The shared per-user activity columns; recency runs to ``until`` (a
    column or literal timestamp)."""
    lname = F.lower(F.col("event_name"))
    agg = events.groupBy(*USER).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("event_name").alias("unique_event_types"),
        F.count_distinct("date").alias("days_active"),
        F.count_distinct(F.when(F.col("session_id") != "", F.col("session_id"))).alias("session_count"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("_last"),
        F.count_if(lname.contains("pageview")).alias("_pv"),
        F.count_if(_contains_any(lname, purchase_parts)).alias("purchase_count"))
    span_days = F.floor((F.unix_micros("_last") - F.unix_micros("first_seen")) / DAY_MICROS) + 1
    return agg.select(
        *USER, "total_events", "unique_event_types", "days_active", "session_count", "first_seen",
        F.round(F.col("total_events") / span_days, 4).alias("event_density"),
        F.round((F.unix_micros(until) - F.unix_micros("_last")) / 3.6e9, 1).alias("hours_since_last_event"),
        F.round(F.col("_pv") / F.col("total_events"), 4).alias("pageview_ratio"),
        "purchase_count", (F.col("purchase_count") > 0).cast("int").alias("is_purchaser"))


def user_features(events: DataFrame, as_of) -> DataFrame:
    """Per user over all given events: volume, distinct names, active days,
    sessions, first seen, density (events per whole-day span + 1), hours
    since the last event (1 dp), pageview share and purchases."""
    return _user_aggregates(events, ts_literal(as_of), ("purchase", "buy", "order"))


def _user_days(events: DataFrame) -> DataFrame:
    """Events, first and last moment per user and active day."""
    return events.groupBy(*USER, "date").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_f"), F.max("timestamp").alias("_l"))


def churn_labels(events: DataFrame, data_end, obs_days: int = 30, gap_days: int = 30,
                 min_events: int = 3) -> DataFrame:
    """Churn label per user: observation = [first event, + obs_days]; churned
    when no event falls in (obs_end, obs_end + gap_days]; users with under
    ``min_events`` observed events are left out; ``label_mature`` tells
    whether the gap period has ended by ``data_end``."""
    obs = F.expr(f"INTERVAL {int(obs_days)} DAYS")
    gap = F.expr(f"INTERVAL {int(gap_days)} DAYS")
    dated = events.select(*USER, "timestamp", F.to_date("timestamp").alias("date"))
    days = _user_days(dated)
    first = days.groupBy(*USER).agg(F.min("_f").alias("first_ts")).withColumn("obs_end", F.col("first_ts") + obs)
    days = days.join(first, USER)
    # Only a day that the window's end cuts in two is counted event by event.
    cut = days.where((F.col("_f") <= F.col("obs_end")) & (F.col("_l") > F.col("obs_end")))
    before_cut = dated.join(cut.select(*USER, "date", "obs_end"), [*USER, "date"]).where(
        F.col("timestamp") <= F.col("obs_end")).groupBy(*USER).agg(F.count(F.lit(1)).alias("_cut"))
    later = (F.col("_l") > F.col("obs_end")) & (F.col("_f") <= F.col("obs_end") + gap) & F.lit(gap_days > 0)
    agg = days.groupBy(*USER, "first_ts", "obs_end").agg(
        F.sum(F.when(F.col("_l") <= F.col("obs_end"), F.col("_n")).otherwise(0)).alias("_whole"),
        F.count_if(later).alias("_later"))
    agg = agg.join(before_cut, USER, "left").withColumn("obs_events", F.col("_whole") + F.coalesce("_cut", F.lit(0)))
    return agg.where(F.col("obs_events") >= min_events).select(
        *USER, "first_ts", "obs_end", "obs_events",
        (F.col("_later") == 0).cast("int").alias("churned"),
        (F.col("obs_end") + gap <= ts_literal(data_end)).alias("label_mature"))


def _return_gaps(events: DataFrame, days: int = 30) -> DataFrame:
    """Per user: whether two consecutive events are ``days`` or more apart.
    Gaps inside one UTC day are shorter than a day, so only gaps between
    consecutive active days are checked, on a per-user-day table."""
    per_day = _user_days(events)
    w = Window.partitionBy(*USER).orderBy("date")
    gap = F.unix_micros("_f") - F.unix_micros(F.lag("_l").over(w))
    per_day = per_day.withColumn("_gap", gap)
    return per_day.groupBy(*USER).agg(
        F.coalesce(F.max(F.col("_gap") >= days * DAY_MICROS), F.lit(False)).alias("has_returned"))


def churn_training_set(events: DataFrame, data_end, obs_days: int = 30, gap_days: int = 30,
                       min_events: int = 3, labels: DataFrame | None = None) -> DataFrame:
    """One row per labelled user: the label plus features measured inside the
    observation window (recency runs to the window's end; purchases also
    match ``success``), bot flag of the first event's agent, night and
    weekend shares, hour deviation, deviation of gaps between session starts
    in hours, events per session and ``has_returned`` (any 30-day gap over all
    history; for analysis, not for models). ``labels``: the users'
    :func:`churn_labels`, if already written."""
    if labels is None:
        labels = churn_labels(events, data_end, obs_days, gap_days, min_events)
    # Joined by user and day, so that the events of a very active user are spread over its days.
    observed = _user_days(events).join(labels.select(*USER, "obs_end"), USER).where(F.col("_f") <= F.col("obs_end"))
    inside = (events.join(observed.select(*USER, "date", "obs_end"), [*USER, "date"])
              .where(F.col("timestamp") <= F.col("obs_end")))
    lname = F.lower(F.col("event_name"))
    hour = F.hour("timestamp")
    agg = inside.groupBy(*USER, "obs_end").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("event_name").alias("unique_event_types"),
        F.count_distinct("date").alias("days_active"),
        F.count_distinct(F.when(F.col("session_id") != "", F.col("session_id"))).alias("session_count"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
        F.count_if(lname.contains("pageview")).alias("_pv"),
        F.count_if(_contains_any(lname, ("purchase", "buy", "order", "success"))).alias("purchase_count"),
        F.min_by("user_agent", F.struct("timestamp", "event_id")).alias("_first_agent"),
        F.count_if(hour < 6).alias("_night"),
        F.count_if(F.weekday("timestamp") >= 5).alias("_weekend"),
        F.stddev_samp(hour).alias("_hour_std"))
    span_days = F.floor((F.unix_micros("_last") - F.unix_micros("_first")) / DAY_MICROS) + 1
    starts = (inside.where(F.col("session_id") != "").groupBy(*USER, "session_id")
              .agg(F.min("timestamp").alias("_start")))
    sw = Window.partitionBy(*USER).orderBy("_start", "session_id")
    starts = starts.withColumn("_g", (F.unix_micros("_start") - F.unix_micros(F.lag("_start").over(sw))) / 3.6e9)
    gap_std = starts.groupBy(*USER).agg(F.stddev_samp("_g").alias("_gstd"))
    out = (agg.join(labels.select(*USER, "churned", "label_mature"), USER)
           .join(gap_std, USER, "left").join(_return_gaps(events), USER, "left"))
    n = F.col("total_events")
    return out.select(
        *USER, "churned", "label_mature", "total_events", "unique_event_types", "days_active",
        "session_count", F.round(n / span_days, 4).alias("event_density"),
        F.round((F.unix_micros(F.col("obs_end")) - F.unix_micros("_last")) / 3.6e9, 1).alias("hours_since_last_event"),
        F.round(F.col("_pv") / n, 4).alias("pageview_ratio"), "purchase_count",
        UA.is_bot(F.col("_first_agent")).alias("is_bot"),
        (F.col("_night") / n).alias("night_ratio"), (F.col("_weekend") / n).alias("weekend_ratio"),
        F.coalesce(F.col("_hour_std"), F.lit(0.0)).alias("hour_std"),
        F.coalesce(F.nanvl(F.col("_gstd"), F.lit(0.0)), F.lit(0.0)).alias("session_gap_std_hours"),
        (n / F.greatest(F.col("session_count"), F.lit(1))).alias("events_per_session"),
        F.coalesce(F.col("has_returned"), F.lit(False)).alias("has_returned"))


def minmax_scale(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Scales columns by their fitted min and max over the whole frame,
    unclipped; a constant column becomes 0. The fitted statistics are one
    row, joined as a broadcast."""
    stats = df.agg(*[F.min(c).cast("double").alias(f"_min_{c}") for c in columns],
                   *[F.max(c).cast("double").alias(f"_max_{c}") for c in columns])
    j = df.crossJoin(F.broadcast(stats))
    out = []
    for c in columns:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        out.append(F.when(hi > lo, (F.col(c).cast("double") - lo) / (hi - lo)).otherwise(0.0).alias(c))
    return j.select(*keys, *out)


def frequency_codes(fit_rows: DataFrame, column: str) -> DataFrame:
    """Value -> code: 0 for the most frequent value, ties by value ascending.
    Ranking uses range buckets, so a column with many distinct values (user
    agents) is not sorted in one task."""
    counts = fit_rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).withColumn("_all", F.lit(0))
    ranked = exact_rank(counts, ["_all"], F.col("_n"), [column], name="_code", descending=True)
    return ranked.select(column, (F.col("_code") - 1).cast("int").alias(f"{column}_code"))


def frequency_encode(apply_rows: DataFrame, fit_rows: DataFrame, columns: Sequence[str],
                     keys: Sequence[str]) -> DataFrame:
    """Ordinal codes fitted on ``fit_rows`` (0 = most frequent); values not
    seen in the fit, or null, give -1."""
    out = apply_rows.select(*keys, *columns)
    for c in columns:
        out = out.join(frequency_codes(fit_rows, c), c, "left")
    return out.select(*keys, *[F.coalesce(F.col(f"{c}_code"), F.lit(-1)).alias(f"{c}_code") for c in columns])
