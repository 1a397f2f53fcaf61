"""Reading the stored tables of a deployment.

A deployment keeps each table as Parquet under one folder,
``<tables_dir>/<name>.parquet``. Readers declare no schema inference beyond
Parquet's own footer, so column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EVENT_LOG = "event_log"
TRACK_REQUESTS = "track_requests"
TOPIC_MESSAGES = "topic_messages"
API_KEYS = "api_keys"
EVENT_MAPPINGS = "event_mappings"
MAPPING_EDITS = "mapping_edits"
FUNNEL_DEFINITIONS = "funnel_definitions"
FUNNEL_RUNS = "funnel_runs"
REVENUE_DAYS = "revenue_days"
INCIDENTS = "incidents"
RISK_SNAPSHOTS = "risk_snapshots"
SCORED_USERS = "scored_users"
ROLLUP_LOG = "rollup_log"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def table_files(tables_dir: str, name: str) -> str:
    """A path pattern that only ``name``'s table matches. Spark streams from a plain path only if it
    is a folder; from a pattern it also takes a table that is stored as one file."""
    return os.path.join(tables_dir, f"[{name[0]}]{name[1:]}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whichever store its scheme names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that a finished Spark job wrote, in ascending order."""
    if not path_exists(spark, path):
        return []
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target)
    names = sorted(status.getPath().getName() for status in found if status.isDirectory())
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
