"""Churn jobs: user features, labels, training sets, sequences, splits,
scoring, tiers, explanations and the stored risk snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import churn as CH
from eventloom.operators import features as FE
from eventloom.operators import sequences as SQ
from eventloom.operators import splits as SP
from eventloom.plans.common import REPORT_AS_OF, events_between
from eventloom.session import ensure_utc, materialize
from eventloom.sources.tables import read_table


def all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_between(spark, tables_dir, None, None)


USER_EVENT_COLUMNS = ["event_id", "project_id", "user_id", "event_name", "timestamp", "date", "session_id",
                      "user_agent"]


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned events' per-user columns, written once to the shared
    folder. Jobs that read events in several branches (labels, window
    features, gaps, sessions) scan this narrow table instead of
    deduplicating the log once per branch."""
    return materialize(all_events(spark, tables_dir).select(*USER_EVENT_COLUMNS), "user_events")


def run_user_features(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return FE.user_features(all_events(spark, tables_dir), as_of)


def run_churn_labels(spark: SparkSession, tables_dir: str, data_end=REPORT_AS_OF, obs_days: int = 30,
                     gap_days: int = 30, min_events: int = 3) -> DataFrame:
    return FE.churn_labels(user_events(spark, tables_dir), data_end, obs_days, gap_days, min_events)


def run_churn_training_set(spark: SparkSession, tables_dir: str, data_end=REPORT_AS_OF, obs_days: int = 30,
                           gap_days: int = 30, min_events: int = 3) -> DataFrame:
    return FE.churn_training_set(user_events(spark, tables_dir), data_end, obs_days, gap_days, min_events)


def run_build_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SQ.build_vocabularies(all_events(spark, tables_dir))


def sequence_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned events (clustered by user and day) and vocabularies, written
    once to the shared folder: both the vocabulary and the token positions
    read them, so the event log is deduplicated once, not per consumer."""
    ev = materialize(events_between(spark, tables_dir, None, None, by_user_day=True).select(
        "event_id", "project_id", "user_id", "event_name", "timestamp", "date", "session_id", "device",
        "browser", "country", "page_type"), "sequence_events")
    return ev, materialize(SQ.build_vocabularies(ev), "sequence_vocabularies")


def run_event_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, vocab = sequence_inputs(spark, tables_dir)
    return SQ.event_sequences(ev, vocab)


def run_pad_sequences(spark: SparkSession, tables_dir: str, max_len: int = 200) -> DataFrame:
    ev, vocab = sequence_inputs(spark, tables_dir)
    return SQ.pad_sequences(ev, vocab, max_len)


def run_mask_tokens(spark: SparkSession, tables_dir: str, prob: float = 0.15, seed: int = 7) -> DataFrame:
    ev, vocab = sequence_inputs(spark, tables_dir)
    return SQ.mask_tokens(SQ.pad_sequences(ev, vocab), vocab, prob, seed)


def run_split_by_user(spark: SparkSession, tables_dir: str, test_ratio: float = 0.2, seed: int = 42) -> DataFrame:
    return SP.split_by_user(run_churn_labels(spark, tables_dir), test_ratio, seed)


def run_split_by_time(spark: SparkSession, tables_dir: str, test_ratio: float = 0.2) -> DataFrame:
    return SP.split_by_time(run_churn_labels(spark, tables_dir), test_ratio)


def run_split_stratified_by_time(spark: SparkSession, tables_dir: str, test_ratio: float = 0.2) -> DataFrame:
    return SP.split_stratified_by_time(run_churn_labels(spark, tables_dir), test_ratio)


def run_frequency_encode(spark: SparkSession, tables_dir: str, fit_before="2024-06-01") -> DataFrame:
    ev = all_events(spark, tables_dir).select("event_id", "event_name", "user_agent", "date")
    fit = ev.where(F.col("date") < F.lit(fit_before).cast("date"))
    return FE.frequency_encode(ev, fit, ["event_name", "user_agent"], ["event_id"])


def _table(spark, tables_dir, name):
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def run_baseline_scores(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return CH.baseline_scores(run_user_features(spark, tables_dir, as_of))


def run_user_segments(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return CH.user_segments(run_user_features(spark, tables_dir, as_of))


def run_feature_attributions(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return CH.feature_attributions(run_user_features(spark, tables_dir, as_of))


def run_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.risk_tiers(_table(spark, tables_dir, "scored_users"))


def sequence_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.risk_tiers(_table(spark, tables_dir, "scored_users").where(F.col("model") == "sequence"))


def run_churn_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.churn_overview(run_risk_tiers(spark, tables_dir))


def run_churn_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.churn_projection(run_churn_overview(spark, tables_dir))


def run_churn_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.churn_recommendations(sequence_tiers(spark, tables_dir), all_events(spark, tables_dir))


def run_user_suggestions(spark: SparkSession, tables_dir: str, data_end=REPORT_AS_OF) -> DataFrame:
    return CH.user_suggestions(sequence_tiers(spark, tables_dir), user_events(spark, tables_dir), data_end)


def _attributed(spark: SparkSession, tables_dir: str, attributions: DataFrame | None,
                model_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """The users' events, and attributions of real ones: the given ones, else those of the sequence model in
    ``model_dir``, trained if it is not there."""
    from eventloom.operators.sequences import END, MASK, START
    from eventloom.plans.models import model_events, run_event_attributions
    if attributions is None:
        ev = model_events(spark, tables_dir)
        attributions = materialize(run_event_attributions(spark, tables_dir, model_dir=model_dir, events=ev), "event_attributions")
    else:
        ev = user_events(spark, tables_dir)
    return ev, attributions.where(~F.col("event").isin(MASK, START, END))


def run_user_risk_profile(spark: SparkSession, tables_dir: str, data_end=REPORT_AS_OF,
                          attributions: DataFrame | None = None, model_dir: str | None = None) -> DataFrame:
    """Risk profile of every user that the sequence model scored; see :func:`_attributed` for ``model_dir``."""
    ev, attributed = _attributed(spark, tables_dir, attributions, model_dir)
    return CH.user_risk_profile(sequence_tiers(spark, tables_dir), ev, data_end, attributed)


def risk_snapshot_rows(spark: SparkSession, tables_dir: str, snapshot_date=REPORT_AS_OF,
                       attributions: DataFrame | None = None, model_dir: str | None = None) -> DataFrame:
    from eventloom.sources.events import as_date
    tiers = sequence_tiers(spark, tables_dir)
    ev, attributed = _attributed(spark, tables_dir, attributions, model_dir)
    profiles = CH.user_risk_profile(tiers, ev, snapshot_date, attributed)
    suggestions = CH.user_suggestions(tiers, ev, snapshot_date)
    return CH.risk_snapshot(tiers, profiles, suggestions, as_date(snapshot_date))


def write_snapshot(rows: DataFrame, path: str) -> None:
    """Stamps ``computed_at`` and overwrites only the snapshot dates present
    in ``rows`` (dynamic partition overwrite by ``snapshot_date``)."""
    (rows.withColumn("computed_at", F.current_timestamp())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path))


def run_risk_snapshot(spark: SparkSession, tables_dir: str, snapshot_date=REPORT_AS_OF,
                      out_path: str | None = None, attributions: DataFrame | None = None,
                      model_dir: str | None = None) -> DataFrame:
    """Builds the snapshot rows, writes them over the same snapshot date only
    (stamped with ``computed_at``) and returns them."""
    from eventloom.session import scratch_path
    from eventloom.sources.events import as_date
    rows = risk_snapshot_rows(spark, tables_dir, snapshot_date, attributions, model_dir)
    path = out_path or scratch_path(spark, "risk_snapshots")
    write_snapshot(rows, path)
    return (spark.read.parquet(path).where(F.col("snapshot_date") == F.lit(as_date(snapshot_date)))
            .select(*rows.columns))


def run_latest_risk(spark: SparkSession, tables_dir: str, k: int = 500, user_id: str | None = None) -> DataFrame:
    """Each project's ``k`` riskiest users in its newest snapshot, or the one user with ``user_id``."""
    snapshots = _table(spark, tables_dir, "risk_snapshots")
    if user_id is None:
        return CH.latest_risk(snapshots, k)
    return CH.latest_risk(snapshots.where(F.col("user_id") == user_id), k)
