"""Data quality: schema validation, outliers, profiles and fingerprints.

Every check reads its table once: per-column statistics are computed in a
single aggregate and reshaped with ``stack``/``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def validate_table(df: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """One row per problem: a missing expected column, an empty table, or a
    present column holding nulls (with their count)."""
    spark = df.sparkSession
    missing = [(c,) for c in expected_columns if c not in df.columns]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    items = F.array(
        F.struct(F.lit("empty_table").alias("problem"), F.lit(None).cast("string").alias("column"),
                 F.when(F.col("_rows") == 0, F.lit(0)).cast("bigint").alias("count")),
        *[F.struct(F.lit("nulls").alias("problem"), F.lit(c).alias("column"),
                   F.when(F.col(f"_n{i}") > 0, F.col(f"_n{i}")).cast("bigint").alias("count"))
          for i, c in enumerate(df.columns)])
    present = agg.select(F.inline(items)).where(F.col("count").isNotNull())
    schema = "problem string, column string, count bigint"
    absent = spark.createDataFrame([("missing_column", c, 0) for (c,) in missing], schema)
    return absent.unionByName(present)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def outlier_rows(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                 z: float = 3.0) -> DataFrame:
    """Rows where any numeric column lies more than ``z`` sample deviations
    from its mean (columns with zero deviation ignored): the offending
    columns in column order and the largest z."""
    cols = list(columns) if columns else [c for c in numeric_columns(df) if c not in keys]
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
                   *[F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols])
    j = df.crossJoin(F.broadcast(stats))
    zs = {c: F.when(F.col(f"_s_{c}") > 0, F.abs(F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
          for c in cols}
    flagged = F.filter(F.array(*[F.when(zs[c] > z, F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    out = j.select(*keys, flagged.alias("outlier_columns"), F.greatest(*zs.values()).alias("max_z"))
    return out.where(F.size("outlier_columns") > 0)


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: Spark type, row count, nulls, and mean, sample
    deviation, min and max for numeric columns."""
    numeric = set(numeric_columns(df))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if f.name in numeric:
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"_mean{i}"), F.stddev_samp(d).alias(f"_std{i}"),
                     F.min(d).alias(f"_min{i}"), F.max(d).alias(f"_max{i}")]
    agg = df.agg(*aggs)
    none = F.lit(None).cast("double")
    items = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col("_rows").alias("rows"), F.col(f"_null{i}").cast("bigint").alias("nulls"),
                 *[(F.col(f"_{s}{i}") if f.name in numeric else none).alias(s) for s in ("mean", "std", "min", "max")])
        for i, f in enumerate(df.schema.fields)])
    return agg.select(F.inline(items))


def dataset_fingerprint(df: DataFrame, name: str) -> DataFrame:
    """Manifest entry: name, rows, columns and a 12-hex hash of the multiset
    of rows. Each row hashes to 64 bits; the hashes are summed exactly as a
    decimal (order-independent, mergeable across partitions) and the sum and
    row count are hashed again."""
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    row_hash2 = F.hash(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash).alias("_h"), F.sum(row_hash2).alias("_h2"))
    digest = F.sha2(F.concat_ws("|", F.col("rows").cast("string"), F.coalesce(F.col("_h").cast("string"), F.lit("")),
                                F.coalesce(F.col("_h2").cast("string"), F.lit(""))), 256)
    return agg.select(F.lit(name).alias("name"), "rows", F.lit(len(df.columns)).alias("columns"),
                      F.substring(digest, 1, 12).alias("hash"))
