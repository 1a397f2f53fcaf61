"""Conversion funnels.

* :func:`window_funnel` -- ordered funnel: steps in order within a time window
  of the first step (the columnar-database ``windowFunnel`` aggregate).
* :func:`funnel_dropoff` -- per-step share and loss, with the biggest drop.
* :func:`category_funnel` -- unordered funnel over event categories of the
  stored taxonomy, one per stored funnel definition.
* :func:`merge_funnel_runs` -- upsert a fresh category-funnel run into the
  stored history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_STEPS = ("$pageview", "signup", "purchase")


def _funnel_levels(step_events: DataFrame, n_steps: int, window_seconds: int,
                   chunk_seconds: int) -> DataFrame:
    """Per (project_id, user_id): the deepest funnel level reached.

    Input rows are (project_id, user_id, t, step) with ``t`` in whole seconds
    and ``step`` the 1-based step index. For each user the rows are scanned in
    (t, step) order keeping, per level k, the latest start time ``s_k`` of a
    chain that reaches level k; a step-k row extends level k-1 when
    ``t <= s_{k-1} + window``. Keeping the latest start is optimal because it
    leaves the most time for later steps. All levels share one window
    specification, so the plan has one sort per partition and no per-user
    array.

    A chain spans at most ``window`` seconds, so it lies inside some interval
    ``[c*L, (c+1)*L + window)`` with L = ``chunk_seconds``. Each event is
    copied to every chunk whose interval holds it, and the scan runs per
    (user, chunk). A very active user -- the anonymous user of a large
    project -- is thereby spread over many tasks instead of one.
    """
    span = chunk_seconds
    overlap = -(-window_seconds // span)  # chunks reaching back to cover the window
    chunk = F.floor(F.col("t") / span)
    copies = F.sequence(chunk - overlap, chunk)
    rows = (step_events
            .withColumn("chunk", F.explode(copies))
            .where(F.col("t") < (F.col("chunk") + 1) * span + window_seconds))
    w = (Window.partitionBy("project_id", "user_id", "chunk")
         .orderBy("t", "step").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("s1", F.max(F.when(F.col("step") == 1, F.col("t"))).over(w))
    for k in range(2, n_steps + 1):
        prev = F.col(f"s{k - 1}")
        extend = (F.col("step") == k) & (F.col("t") <= prev + window_seconds)
        rows = rows.withColumn(f"s{k}", F.max(F.when(extend, prev)).over(w))
    level = F.lit(0)
    for k in range(1, n_steps + 1):
        level = F.when(F.col(f"s{k}").isNotNull(), F.lit(k)).otherwise(level)
    return (rows.groupBy("project_id", "user_id")
            .agg(F.max(level).alias("level")))


def window_funnel(events: DataFrame, steps: Sequence[str] = DEFAULT_STEPS,
                  window_seconds: int = 86400,
                  chunk_seconds: int | None = None) -> DataFrame:
    """Ordered funnel per project.

    ``events`` is a deduplicated event frame (``event_scan``) already limited
    to the date range. A user reaches level k with k distinct events named
    steps 1..k, at non-decreasing whole-second times, all within
    ``window_seconds`` of the first. One row per project with any event and
    per step: ``count`` (users at level >= step), ``stopped_here`` (users at
    exactly that level) and ``conversion_rate`` (percent of step 1, 2 dp).

    Step names must be distinct, so that one event satisfies one step.
    """
    steps = list(steps)
    if len(set(steps)) != len(steps):
        raise ValueError("window_funnel steps must be distinct event names")
    n = len(steps)
    step_index = F.create_map(*[F.lit(x) for i, s in enumerate(steps) for x in (s, i + 1)])
    step_events = (events.where(F.col("event_name").isin(steps))
                   .select("project_id", "user_id",
                           F.unix_seconds("timestamp").alias("t"),
                           step_index[F.col("event_name")].alias("step")))
    levels = _funnel_levels(step_events, n, window_seconds,
                            chunk_seconds or max(window_seconds, 3600))
    per_project = levels.groupBy("project_id").agg(
        *[F.count_if(F.col("level") >= k).alias(f"reach{k}") for k in range(1, n + 1)],
        *[F.count_if(F.col("level") == k).alias(f"stop{k}") for k in range(1, n + 1)])
    projects = events.select("project_id").distinct()
    rows = projects.join(per_project, "project_id", "left")
    step_structs = F.array(*[
        F.struct(F.lit(i).alias("step_order"), F.lit(s).alias("step_name"),
                 F.coalesce(F.col(f"reach{i + 1}"), F.lit(0)).cast("bigint").alias("count"),
                 F.coalesce(F.col(f"stop{i + 1}"), F.lit(0)).cast("bigint").alias("stopped_here"))
        for i, s in enumerate(steps)])
    exploded = rows.select("project_id", F.col("reach1").alias("first"),
                           F.inline(step_structs))
    first = F.coalesce(F.col("first"), F.lit(0))
    rate = (F.when(F.col("step_order") == 0, F.lit(100.0))
            .when(first == 0, F.lit(0.0))
            .otherwise(F.round(F.col("count") * 100.0 / first, 2)))
    return exploded.select("project_id", F.col("step_order").cast("int"), "step_name",
                           "count", "stopped_here", rate.alias("conversion_rate"))


def funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Per step: share of step 0, loss from the previous step with a level
    (low < 15, medium <= 35, else high), the first largest positive drop of the
    project, and whether the last step keeps >= 99% of the one before."""
    w = Window.partitionBy("project_id").orderBy("step_order")
    whole = Window.partitionBy("project_id")
    first = F.first("count").over(w.rowsBetween(Window.unboundedPreceding, 0))
    prev = F.lag("count").over(w)
    df = (funnel.select("project_id", "step_order", "step_name", "count")
          .withColumn("_first", first).withColumn("_prev", prev))
    pct_of_first = F.when(F.col("_first") != 0, F.col("count") * 100.0 / F.col("_first"))
    drop_pct = F.when(F.col("_prev").isNotNull() & (F.col("_prev") != 0),
                      (F.col("_prev") - F.col("count")) * 100.0 / F.col("_prev"))
    df = df.withColumn("pct_of_first", pct_of_first).withColumn("drop_pct", drop_pct)
    level = (F.when(F.col("drop_pct").isNull(), F.lit(None).cast("string"))
             .when(F.col("drop_pct") < 15, "low")
             .when(F.col("drop_pct") <= 35, "medium").otherwise("high"))
    positive = F.when(F.col("drop_pct") > 0, F.col("drop_pct"))
    df = df.withColumn("_best", F.max(positive).over(whole))
    first_best = F.min(F.when(positive == F.col("_best"), F.col("step_order"))).over(whole)
    n_steps = F.count(F.lit(1)).over(whole)
    df = (df.withColumn("_last_order", F.max("step_order").over(whole))
          .withColumn("_last", F.max(F.when(F.col("step_order") == F.col("_last_order"),
                                            F.col("count"))).over(whole))
          .withColumn("_second_last", F.max(F.when(F.col("step_order") == F.col("_last_order") - 1,
                                                   F.col("count"))).over(whole)))
    full = ((n_steps >= 2) & (F.col("_second_last") > 0)
            & (F.col("_last") / F.col("_second_last") >= 0.99))
    return df.select("project_id", "step_order", "step_name", "count", "pct_of_first",
                     "drop_pct", level.alias("drop_level"),
                     F.coalesce(F.col("step_order") == first_best, F.lit(False)).alias("is_biggest_drop"),
                     F.coalesce(full, F.lit(False)).alias("last_step_full"))


def category_funnel(events: DataFrame, mappings: DataFrame, definitions: DataFrame) -> DataFrame:
    """Unordered funnel over event categories for every stored definition.

    A category's names are mapped names with ``used_in_funnel`` and that exact
    category (never ``unknown``). Step n keeps the users of step n-1 who have
    any event of its names; a step whose category has no names passes users
    through (none on step 0). Anonymous users are left out; projects without
    mappings give no rows. ``conversion_rate`` is against the previous step
    (1 dp), ``overall_rate`` is last / first.

    Plan: events join the mappings (a fixed-size table) to give distinct
    (project, user, category); that joins the exploded funnel steps on
    (project, category). Per (funnel, user) the satisfied step orders give the
    user's depth = the first named step it misses. Counts per step are then
    sums over depths -- no per-step passes over the events.
    """
    named = mappings.where(F.col("used_in_funnel") & (F.col("category") != "unknown")).select(
        "project_id", "event_name", "category")
    user_cats = (events.where(F.col("user_id") != "")
                 .select("project_id", "user_id", "event_name").distinct()
                 .join(named, ["project_id", "event_name"])
                 .select("project_id", "user_id", "category").distinct())
    mapped_projects = mappings.select("project_id").distinct()
    steps = (definitions.join(mapped_projects, "project_id", "left_semi")
             .select("project_id", "funnel_id", F.posexplode("steps").alias("step_order", "step_name")))
    project_cats = named.select("project_id", F.col("category").alias("step_name")).distinct() \
        .withColumn("has_names", F.lit(True))
    steps = (steps.join(project_cats, ["project_id", "step_name"], "left")
             .withColumn("has_names", F.coalesce("has_names", F.lit(False))))
    n_steps = steps.groupBy("funnel_id").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.sort_array(F.collect_list(F.when(F.col("has_names"), F.col("step_order")))).alias("named"),
        F.max(F.when(F.col("step_order") == 0, F.col("has_names"))).alias("first_named"))
    hits = (steps.where("has_names")
            .join(user_cats.withColumnRenamed("category", "step_name"), ["project_id", "step_name"])
            .groupBy("funnel_id", "user_id").agg(F.collect_set("step_order").alias("done")))
    depth = (hits.join(n_steps, "funnel_id")
             .where(F.col("first_named"))
             .select("funnel_id", F.coalesce(
                 F.array_min(F.filter("named", lambda s: ~F.array_contains(F.col("done"), s))),
                 F.col("n_steps")).alias("depth")))
    per_depth = depth.groupBy("funnel_id", "depth").agg(F.count(F.lit(1)).alias("users"))
    grid = steps.select("project_id", "funnel_id", "step_order", "step_name")
    counted = (grid.join(per_depth, "funnel_id", "left")
               .groupBy("project_id", "funnel_id", "step_order", "step_name")
               .agg(F.coalesce(F.sum(F.when(F.col("depth") > F.col("step_order"), F.col("users"))),
                               F.lit(0)).cast("bigint").alias("count")))
    w = Window.partitionBy("funnel_id").orderBy("step_order")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.coalesce(F.lag("count").over(w), F.col("count"))
    first = F.first("count").over(whole)
    last = F.last("count").over(whole)
    conv = F.when(prev == 0, F.lit(0.0)).otherwise(F.round(F.col("count") * 100.0 / prev, 1))
    overall = F.when(first == 0, F.lit(0.0)).otherwise(F.round(last * 100.0 / first, 1))
    return counted.select("project_id", "funnel_id", F.col("step_order").cast("int"), "step_name",
                          "count", conv.alias("conversion_rate"), overall.alias("overall_rate"))


def merge_funnel_runs(stored: DataFrame, fresh: DataFrame, run_date, since) -> DataFrame:
    """Stored funnel results with a fresh run upserted: for each funnel in
    ``fresh``, stored rows dated ``since`` or later are replaced by the fresh
    rows dated ``run_date``; all other stored rows stay as they are."""
    new = fresh.select("project_id", "funnel_id", F.lit(run_date).cast("date").alias("date"),
                       "step_order", "step_name", "count", "conversion_rate")
    refreshed = fresh.select("funnel_id").distinct().withColumn("_refreshed", F.lit(True))
    old = stored.select("project_id", "funnel_id", "date", "step_order", "step_name", "count",
                        "conversion_rate")
    since_date = F.lit(since).cast("date")
    kept = (old.join(refreshed, "funnel_id", "left")
            .where(F.col("_refreshed").isNull() | (F.col("date") < since_date))
            .drop("_refreshed"))
    return kept.select(*new.columns).unionByName(new)
