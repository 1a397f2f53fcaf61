"""Exact ranks within large groups without sorting a whole group in one task.

``row_number()`` over ``partitionBy(project)`` sends every row of a project to
one task. :func:`exact_rank` instead cuts each group into ranges of the sort
key using approximate quantiles, ranks rows inside each range (a window per
(group, range)), and adds the number of rows in all lower ranges, taken from
a small per-range count table. The result equals ``row_number()`` over the
group ordered by (key, tie columns).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _in_ranges(df: DataFrame, group: Sequence[str], key: Column, buckets: int) -> DataFrame:
    """Adds ``_rk_key`` and the number ``_rk_bucket`` of the range it lies in."""
    df = df.withColumn("_rk_key", key.cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*group).agg(F.percentile_approx("_rk_key", probs, 1000).alias("_rk_bounds"))
    bucket = F.size(F.filter(F.array_distinct("_rk_bounds"), lambda b: b < F.col("_rk_key")))
    return df.join(bounds, list(group)).withColumn("_rk_bucket", bucket).drop("_rk_bounds")


def exact_rank(df: DataFrame, group: Sequence[str], key: Column, ties: Sequence[str],
               name: str = "rank", descending: bool = False, buckets: int = 64) -> DataFrame:
    """Adds ``name`` = 1-based position of each row within ``group`` ordered
    by ``key`` (a numeric column; descending if asked) then ``ties``
    ascending. Range boundaries come from ``percentile_approx`` per group;
    rows with equal keys always share a range, so ties are resolved inside
    one range and the rank is exact."""
    with_b = _in_ranges(df, group, key if not descending else -key, buckets)
    counts = with_b.groupBy(*group, "_rk_bucket").agg(F.count(F.lit(1)).alias("_rk_n"))
    before = Window.partitionBy(*group).orderBy("_rk_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_rk_off", F.coalesce(F.sum("_rk_n").over(before), F.lit(0))).drop("_rk_n")
    inner = Window.partitionBy(*group, "_rk_bucket").orderBy("_rk_key", *ties)
    ranked = (with_b.join(offsets, [*group, "_rk_bucket"])
              .withColumn(name, (F.row_number().over(inner) + F.col("_rk_off")).cast("long")))
    return ranked.drop("_rk_key", "_rk_bucket", "_rk_off")


def totals_before(df: DataFrame, group: Sequence[str], key: Column, totals: Mapping[str, str],
                  descending: bool = False, buckets: int = 64) -> DataFrame:
    """Adds running totals of whole-number columns: for each ``column: name``
    of ``totals``, ``name`` is the column's sum over the rows of ``group`` that
    come before this one in the order of ``key`` (0 for the first). Keys are
    distinct within a group; a null key comes first, or last if descending."""
    k = F.coalesce(-key if descending else key, F.lit(float("inf" if descending else "-inf")))
    ranged = _in_ranges(df, group, k, buckets)
    sums = ranged.groupBy(*group, "_rk_bucket").agg(*[F.sum(c).alias(f"_rk_{n}") for c, n in totals.items()])
    lower = Window.partitionBy(*group).orderBy("_rk_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*group, "_rk_bucket",
                       *[F.coalesce(F.sum(f"_rk_{n}").over(lower), F.lit(0)).alias(f"_rk_{n}") for n in totals.values()])
    inner = Window.partitionBy(*group, "_rk_bucket").orderBy("_rk_key").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(sums, [*group, "_rk_bucket"]).select(
        *df.columns, *[(F.coalesce(F.sum(c).over(inner), F.lit(0)) + F.col(f"_rk_{n}")).alias(n)
                       for c, n in totals.items()])
