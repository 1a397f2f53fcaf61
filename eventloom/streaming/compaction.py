"""Compaction of versioned rollups while others go on reading them.

The streams write a new version of a row whenever a batch touches its key. A
compaction keeps the latest version of each key and writes it, with one file
set per date, as a new generation beside the earlier ones. Readers take the
newest generation that is complete, so they change over in one step and a
stopped compaction is never seen. Earlier generations stay for readers that
still use them; the storage's own retention rules can expire them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.sources.tables import complete_folders

KEY = ["store", "project_id", "date", "item"]
VERSION = ["batch_id", "written_at"]


def latest_versions(log: DataFrame, key: list[str] = KEY, version: list[str] = VERSION) -> DataFrame:
    """The row of the greatest ``version`` for each ``key``, all its columns unchanged; merged before the shuffle."""
    rest = [c for c in log.columns if c not in key]
    newest = F.max_by(F.struct(*rest), F.struct(*version)).alias("row")
    return log.groupBy(*key).agg(newest).select(*(c if c in key else f"row.{c}" for c in log.columns))


def read_compacted(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete generation in ``path``, or None."""
    generations = complete_folders(spark, path)
    return spark.read.parquet(f"{path}/{generations[-1]}") if generations else None


def compact_rollups(log: DataFrame, path: str, key: list[str] = KEY, version: list[str] = VERSION) -> DataFrame:
    """Merges ``log`` into the newest generation in ``path`` and returns the new one; ``key`` holds ``date``."""
    spark = log.sparkSession
    generations = complete_folders(spark, path)
    number = int(generations[-1].removeprefix("generation-")) + 1 if generations else 0
    current = read_compacted(spark, path)
    rows = log if current is None else log.unionByName(current.select(*log.columns))
    target = f"{path}/generation-{number:09d}"
    others = [c for c in key if c != "date"]
    (latest_versions(rows, key, version).repartitionByRange("date", *others).sortWithinPartitions("date", *others)
     .write.mode("overwrite").partitionBy("date").parquet(target))
    return spark.read.schema(log.schema).parquet(target).select(*log.columns)
