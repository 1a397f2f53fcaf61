"""Dashboard product metrics over deduplicated events.

Every function takes an event frame from :func:`eventloom.sources.events.clean_events`
(already limited to the wanted date range where the metric has one) and
returns one row per project and metric key. Distinct counts are exact unless
the name says otherwise; the anonymous user ``''`` counts as one user.

Distinct counts are written as two aggregates (first by project and user,
then by project) so that each level runs with map-side partial aggregation;
a hot user collapses to one row per task before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import agents as UA
from eventloom.functions import locales as LC
from eventloom.sources.events import ts_literal


def overview(events: DataFrame, as_of) -> DataFrame:
    """Users active on ``as_of``'s date; events and users over all history."""
    today = F.lit(_date(as_of))
    per_user = events.groupBy("project_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("date") == today).cast("int")).alias("today"))
    return per_user.groupBy("project_id").agg(
        F.sum("today").cast("bigint").alias("dau"),
        F.sum("n").cast("bigint").alias("total_events"),
        F.count(F.lit(1)).alias("total_users"))


def event_trends(events: DataFrame) -> DataFrame:
    """Events per project, date and exact event name (absent pairs not filled)."""
    return (events.groupBy("project_id", "date", "event_name")
            .agg(F.count(F.lit(1)).alias("count")))


def event_trend_matrix(trends: DataFrame) -> DataFrame:
    """The trend chart's table: per project and date a count for every event
    name that the project has on any of the dates, 0 where the date has none.
    ``exit`` and missing names get no entry; dates with only those keep a row."""
    charted = F.when(F.col("event_name") != "exit", F.struct("event_name", "count"))
    days = trends.groupBy("project_id", "date").agg(F.map_from_entries(F.collect_list(charted)).alias("found"))
    names = trends.groupBy("project_id").agg(F.sort_array(F.collect_set(charted["event_name"])).alias("names"))
    counts = F.map_from_arrays("names", F.transform("names", lambda name: F.coalesce(F.col("found")[name], F.lit(0))))
    same = days["project_id"].eqNullSafe(names["project_id"])
    return days.join(names, same).select(days["project_id"], "date", counts.alias("counts"))


def active_users(events: DataFrame, grains: Sequence[str] = ("day", "week", "month")) -> DataFrame:
    """Distinct users per project and period for each grain (day, ISO week
    starting Monday, month)."""
    starts = {"day": F.col("date"),
              "week": F.date_trunc("week", F.col("date")).cast("date"),
              "month": F.trunc(F.col("date"), "month")}
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start"))
                        for g in grains])
    user_days = events.select("project_id", "user_id", "date").distinct()
    per = (user_days.select("project_id", "user_id", F.inline(periods))
           .distinct())
    return per.groupBy("project_id", "grain", "period_start").agg(
        F.count(F.lit(1)).alias("count"))


def approx_active_users(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per project and date from mergeable HLL
    sketches (relative standard error about 0.8% at ``lg_config_k=14``;
    small days are counted exactly in the sketch's list mode)."""
    return (events.groupBy("project_id", "date")
            .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
            .select("project_id", "date",
                    F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_users")))


def daily_user_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per project and date, a serialized HLL sketch of the day's users. The
    sketches are small and mergeable (``hll_union_agg``), so weekly, monthly or
    any-range users are estimated from stored days without rescanning."""
    return (events.groupBy("project_id", "date")
            .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("user_sketch")))


def approx_active_users_by_period(sketches: DataFrame,
                                  grains: Sequence[str] = ("day", "week", "month")) -> DataFrame:
    """Estimated distinct users per project and period (day, ISO week,
    month) from stored daily sketches: each period unions its days' sketches
    (``hll_union_agg``), so weeks and months never rescan events and cost one
    small row per project-day."""
    starts = {"day": F.col("date"),
              "week": F.date_trunc("week", F.col("date")).cast("date"),
              "month": F.trunc(F.col("date"), "month")}
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start")) for g in grains])
    per_day = sketches.select("project_id", "user_sketch", F.inline(periods))
    return (per_day.groupBy("project_id", "grain", "period_start")
            .agg(F.hll_union_agg("user_sketch").alias("_s"))
            .select("project_id", "grain", "period_start",
                    F.hll_sketch_estimate("_s").cast("bigint").alias("approx_users")))


def live_activity(events: DataFrame, as_of, minutes: int = 5) -> DataFrame:
    """Users and events in [as_of - minutes, as_of], per project with any
    event (0 when the window is empty)."""
    end = ts_literal(as_of)
    start = end - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    inside = (F.col("timestamp") >= start) & (F.col("timestamp") <= end)
    per_user = events.groupBy("project_id", "user_id").agg(
        F.count_if(inside).alias("n"))
    return per_user.groupBy("project_id").agg(
        F.count_if(F.col("n") > 0).alias("online_users"),
        F.sum("n").cast("bigint").alias("events"))


def retention(events: DataFrame, as_of, periods: Sequence[int] = (1, 7, 30),
              days: int = 90) -> DataFrame:
    """Day-N retention of daily activity cohorts.

    A cohort is everyone active on a date in [today - days, today]; retained
    users are cohort members active on exactly date + N (cohorts whose target
    is after today get 0). ``events`` must cover the cohort dates plus the
    largest period.
    """
    today = _date(as_of)
    first = today - dt.timedelta(days=days)
    user_days = events.select("project_id", "user_id", "date").distinct()
    cohorts = (user_days.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(today)))
               .withColumn("period", F.explode(F.array(*[F.lit(int(p)) for p in periods])))
               .withColumn("target", F.date_add("date", F.col("period"))))
    later = user_days.select("project_id", "user_id", F.col("date").alias("target"),
                             F.lit(1).alias("hit"))
    joined = cohorts.join(later, ["project_id", "user_id", "target"], "left")
    out = joined.groupBy("project_id", F.col("date").alias("cohort_date"), "period").agg(
        F.count_if(F.col("hit").isNotNull() & (F.col("target") <= F.lit(today))).alias("retained_users"),
        F.count(F.lit(1)).alias("total_users"))
    return out.select("project_id", "cohort_date", F.col("period").cast("int"),
                      "retained_users", "total_users",
                      F.round(F.col("retained_users") / F.col("total_users"), 4).alias("rate"))


def retention_summary(retention_rows: DataFrame) -> DataFrame:
    """Unweighted mean of cohort rates per period, as a percent to 1 dp."""
    return retention_rows.groupBy("project_id", "period").agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.round(F.avg("rate") * 100, 1).alias("avg_pct"))


def top_pages(events: DataFrame, k: int = 20) -> DataFrame:
    """The k URLs with most events per project (non-empty string ``url``,
    any event name), with distinct visitors; ties by URL."""
    pages = events.where(F.col("url") != "")
    per_user = pages.groupBy("project_id", "url", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_page = per_user.groupBy("project_id", F.col("url").alias("page")).agg(
        F.sum("n").cast("bigint").alias("views"),
        F.count(F.lit(1)).alias("unique_visitors"))
    return _top_k(per_page, ["project_id"], [F.desc("views"), F.asc("page")], k).select(
        "project_id", "rank", "page", "views", "unique_visitors")


def country_breakdown(events: DataFrame) -> DataFrame:
    """Users and events per country (exact language-tag lookup; unknown tags
    give their part before '-'), with the country's most used tag."""
    tagged = (events.where(F.col("language") != "")
              .select("project_id", "user_id", F.col("language").alias("lang"),
                      LC.country_name_of(F.col("language")).alias("country")))
    per_user_tag = tagged.groupBy("project_id", "country", "lang", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_user = per_user_tag.groupBy("project_id", "country", "user_id").agg(
        F.sum("n").alias("n"))
    per_country = per_user.groupBy("project_id", "country").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("events"))
    per_tag = per_user_tag.groupBy("project_id", "country", "lang").agg(
        F.count(F.lit(1)).alias("tag_users"))
    best_tag = per_tag.groupBy("project_id", "country").agg(
        F.min_by("lang", F.struct(-F.col("tag_users"), F.col("lang"))).alias("lang"))
    return per_country.join(best_tag, ["project_id", "country"]).select(
        "project_id", "country", "users", "events", "lang")


def agent_dimensions(user_agent: Column) -> Column:
    """Array of (dimension, name) for browser, os and device_type."""
    return F.array(
        F.struct(F.lit("browser").alias("dimension"), UA.browser_of(user_agent).alias("name")),
        F.struct(F.lit("os").alias("dimension"), UA.os_of(user_agent).alias("name")),
        F.struct(F.lit("device_type").alias("dimension"), UA.device_type_of(user_agent).alias("name")))


def device_breakdown(events: DataFrame) -> DataFrame:
    """Distinct users per browser, OS and device type for non-empty agents.

    Agents are first reduced to distinct (project, user, agent) with a partial
    aggregate, so each agent string is classified once per user, not per event.
    """
    agents = (events.where(F.col("user_agent") != "")
              .select("project_id", "user_id", "user_agent").distinct())
    dims = agents.select("project_id", "user_id", F.inline(agent_dimensions(F.col("user_agent"))))
    return (dims.distinct().groupBy("project_id", "dimension", "name")
            .agg(F.count(F.lit(1)).alias("users")))


def enrich_events(events: DataFrame) -> DataFrame:
    """Browser, OS, device type, bot flag, page type, country code and domain
    per event."""
    ua = F.col("user_agent")
    return events.select(
        "event_id", "project_id",
        UA.browser_of(ua).alias("browser"), UA.os_of(ua).alias("os"),
        UA.device_type_of(ua).alias("device_type"), UA.is_bot(ua).alias("is_bot"),
        LC.page_type_of(F.col("url")).alias("page_type"),
        LC.country_code_of(F.col("language")).alias("country_code"),
        LC.domain_of(F.col("url")).alias("domain"))


def calendar_features(events: DataFrame, column: str = "timestamp") -> DataFrame:
    """Hour, weekday (Monday 0), day of month, month, weekend and business
    hours (9 to 17 inclusive) of a timestamp column, in UTC."""
    ts = F.col(column)
    hour = F.hour(ts)
    weekday = F.weekday(ts)
    return events.select(
        "event_id", hour.alias("hour"), weekday.alias("weekday"),
        F.dayofmonth(ts).alias("day_of_month"), F.month(ts).alias("month"),
        (weekday >= 5).alias("is_weekend"),
        ((hour >= 9) & (hour <= 17)).alias("is_business_hours"))


def _top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """Rows ranked 1..k per partition; the rank filter becomes a group limit
    that trims each task's rows before the shuffle."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _date(value) -> dt.date:
    from eventloom.sources.events import as_date
    return as_date(value)
