"""Model jobs: training, scoring, attribution, the nightly churn snapshot
and the learned revenue forecast. Models are saved under ``model_dir``
(default: a fresh folder in the shared checkpoint folder)."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.operators import churn as CH
from eventloom.operators import evaluation as EV
from eventloom.operators import features as FE
from eventloom.operators import forecast as FC
from eventloom.operators import models as ML
from eventloom.operators import revenue as RV
from eventloom.operators import sequences as SQ
from eventloom.operators import splits as SP
from eventloom.operators.sessions import outer_events
from eventloom.plans.churn import USER_EVENT_COLUMNS, user_events
from eventloom.plans.common import REPORT_AS_OF, events_between
from eventloom.session import ensure_utc, materialize, scratch_path
from eventloom.sources.events import as_date
from eventloom.sources.tables import path_exists, read_table

USER = ["project_id", "user_id"]


def _dir(spark, model_dir, name):
    return os.path.join(model_dir or scratch_path(spark, "models"), name)


def run_train_churn_model(spark: SparkSession, tables_dir: str, data_end=REPORT_AS_OF,
                          model_dir: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Gradient-boosted churn classifier on users whose outcome is known, trained
    on the oldest 80% of them by first event; returns the scored others. The
    fitted pipeline (scaler included) is saved for scoring."""
    ev = events if events is not None else user_events(spark, tables_dir)
    known = materialize(FE.churn_labels(ev, data_end).where("label_mature"), "churn_known")
    training = FE.churn_training_set(ev, data_end, labels=known)
    split = SP.split_by_time(known).join(known.select(*USER, "first_ts"), USER)
    _, rows = ML.train_churn_model(training, split, _dir(spark, model_dir, "churn_gbt"))
    return rows


def first_event_calendar(events: DataFrame) -> DataFrame:
    first = events.groupBy(*USER).agg(F.min_by("timestamp", F.struct("timestamp", "event_id")).alias("_ts"))
    h = F.hour("_ts")
    return first.select(*USER, h.alias("hour"), F.weekday("_ts").alias("day_of_week"),
                        (F.weekday("_ts") >= 5).cast("int").alias("is_weekend"),
                        ((h >= 9) & (h <= 17)).cast("int").alias("is_business_hours"))


def run_train_conversion_model(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF,
                               model_dir: str | None = None) -> DataFrame:
    """Class-balanced random forest predicting conversion from user and
    first-event calendar features; trained on a seeded 80% of users."""
    ev = events_between(spark, tables_dir, None, None)
    users = materialize(FE.user_features(ev, as_of), "conversion_users")
    rows = materialize(ML.conversion_rows(users, first_event_calendar(ev)), "conversion_rows")
    split = materialize(SP.split_by_user(users), "conversion_split")
    _, scored = ML.train_conversion_model(rows, split, _dir(spark, model_dir, "conversion_rf"))
    return scored


def run_score_users(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF, model_dir: str | None = None,
                    out_path: str | None = None) -> DataFrame:
    """Scores every user with the saved churn model (training it first when
    ``model_dir`` holds none) and writes the scores as Parquet."""
    path = _dir(spark, model_dir, "churn_gbt")
    ev = user_events(spark, tables_dir)
    if not path_exists(spark, path):
        run_train_churn_model(spark, tables_dir, as_of, os.path.dirname(path), ev)
    model = PipelineModel.load(path)
    users = FE.user_features(ev, as_of)
    return ML.score_users(users, model, "gbt", path=out_path or scratch_path(spark, "scores"))


def model_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned events' columns that the sequence jobs use, written once: labels, vocabularies, sequences,
    profiles and reports then scan this narrow table instead of each deduplicating the log. These jobs use event ids
    only to order events of the same moment, so ``event_id`` is the event's place in its user's day."""
    place = F.row_number().over(Window.partitionBy(*USER, "date").orderBy("timestamp", "event_id"))
    columns = [*USER_EVENT_COLUMNS, "device", "browser", "country", "page_type"]
    events = events_between(spark, tables_dir, None, None, by_user_day=True).select(*columns)
    return materialize(events.withColumn("event_id", place), "model_events")


def _observation_sequences(ev: DataFrame, labels: DataFrame, vocab: DataFrame, max_len: int) -> DataFrame:
    """Sequences of the labelled users' observation windows. These begin with the first event, so only the first
    events of each user, as many as a sequence needs, are moved."""
    observed = outer_events(ev, max_len + 1).join(labels.select(*USER, "obs_end"), USER).where("timestamp <= obs_end")
    return SQ.named_sequences(observed.drop("obs_end"), vocab, max_len)


def sequence_training(spark: SparkSession, tables_dir: str, data_end=REPORT_AS_OF, max_len: int = 200,
                      model_dir: str | None = None, events: DataFrame | None = None):
    """Labelled observation-window sequences, stratified time split, weighted
    training with model choice on held-out ROC-AUC, then isotonic
    calibration on that holdout. Returns (model, vocab, calibrated test rows,
    labels, paths). ``events``: those of :func:`model_events`, if already written."""
    ev = events if events is not None else model_events(spark, tables_dir)
    labels = materialize(FE.churn_labels(ev, data_end).where("label_mature"), "sequence_labels")
    vocab = materialize(SQ.build_vocabularies(ev), "sequence_vocab")
    examples = materialize(ML.sequence_examples(_observation_sequences(ev, labels, vocab, max_len)).join(
        labels.select(*USER, "first_ts", F.col("churned").cast("double").alias("label")), USER), "sequence_examples")
    split = materialize(SP.split_stratified_by_time(labels), "sequence_split")
    base = model_dir or scratch_path(spark, "models")
    model, test, holdout = ML.train_sequence_model(examples, split, path=os.path.join(base, "sequence_lr"))
    vocab.write.mode("overwrite").parquet(os.path.join(base, "sequence_vocab"))
    ML.sequence_weights(model).write.mode("overwrite").parquet(os.path.join(base, "sequence_weights"))
    ML.background_sequences(examples).write.mode("overwrite").parquet(os.path.join(base, "sequence_background"))
    tag = F.lit("sequence").alias("model")
    calibrated = EV.calibrate(test.select(*USER, tag, "label", "probability"),
                              holdout=holdout.select(*USER, tag, "label", "probability"))
    return model, vocab, test, calibrated, labels, base


def run_train_sequence_churn_model(spark: SparkSession, tables_dir: str, data_end=REPORT_AS_OF,
                                   model_dir: str | None = None) -> DataFrame:
    """Trains the sequence churn model, saves it with its vocabularies,
    writes the evaluation report beside it and returns the calibrated test
    rows (project_id, user_id, label, probability)."""
    ev = model_events(spark, tables_dir)
    model, vocab, test, calibrated, labels, base = sequence_training(spark, tables_dir, data_end, model_dir=model_dir, events=ev)
    rows = (calibrated.join(test.select(*USER, "label"), USER)
            .select(*USER, F.col("label").cast("int").alias("label"), F.col("calibrated").alias("probability")))
    rows.write.mode("overwrite").parquet(os.path.join(base, "sequence_test_scores"))
    rows = spark.read.parquet(os.path.join(base, "sequence_test_scores"))
    write_evaluation_report(ev, rows, labels, data_end, os.path.join(base, "report"))
    return rows


def write_evaluation_report(ev, rows, labels, data_end, path):
    """Metrics of the sequence model next to the closed-form baseline on the
    same test users: classification metrics, PR-AUC, best threshold,
    calibration, time-fold drift and the model comparison."""
    tested = labels.join(rows.select(*USER), USER, "left_semi")
    training = FE.churn_training_set(ev, data_end, labels=tested).select(*USER, "hours_since_last_event", "total_events")
    base = (rows.join(training, USER).select(
        *USER, F.lit("heuristic").alias("model"), "label",
        CH.baseline_probability(F.col("hours_since_last_event"), F.col("total_events")).alias("probability")))
    scored = rows.select(*USER, F.lit("sequence").alias("model"), "label", "probability").unionByName(base)
    scored = materialize(scored.withColumn("project_id", F.lit(0).cast("bigint")), "report_scores")
    metrics = EV.classification_metrics(scored)
    metrics.write.mode("overwrite").parquet(os.path.join(path, "classification_metrics"))
    EV.pr_auc(scored).write.mode("overwrite").parquet(os.path.join(path, "pr_auc"))
    EV.best_threshold(scored).write.mode("overwrite").parquet(os.path.join(path, "best_threshold"))
    EV.calibration_report(scored).write.mode("overwrite").parquet(os.path.join(path, "calibration_report"))
    EV.compare_models(metrics).write.mode("overwrite").parquet(os.path.join(path, "compare_models"))
    folds = rows.join(labels.select(*USER, "first_ts"), USER)
    EV.cv_drift(folds).write.mode("overwrite").parquet(os.path.join(path, "cv_drift"))


def serving_scores(spark: SparkSession, tables_dir: str, model, vocab, max_len: int = 200,
                   days: int = 30, events: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw sequence-model probabilities for every user from the newest
    ``max_len`` tokens of the ``days`` days up to their last event, a window
    as long as those the model learned from; also the examples."""
    ev = events if events is not None else model_events(spark, tables_dir)
    last = F.max("timestamp").over(Window.partitionBy(*USER))
    recent = outer_events(ev, max_len + 1, newest=True).withColumn("last", last).where(f"timestamp > last - INTERVAL {days} DAYS")
    examples = materialize(ML.sequence_examples(SQ.named_sequences(recent, vocab, max_len, newest=True)), "serving_examples")
    scored = model.transform(examples.withColumn("label", F.lit(0.0)).withColumn("weight", F.lit(1.0)))
    return scored.select(*USER, ML._positive_probability().alias("probability")), examples


def top_users(scores: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("project_id").orderBy(F.desc("probability"), F.asc("user_id"))
    return scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def explained_users(spark: SparkSession, base: str, scores: DataFrame, examples: DataFrame, max_users: int) -> DataFrame:
    """Event attributions of each project's ``max_users`` highest scores, with the weights and background stored under ``base``."""
    weights, background = (spark.read.parquet(os.path.join(base, name)) for name in ("sequence_weights", "sequence_background"))
    return ML.sequence_attributions(weights, background, examples, top_users(scores, max_users))


def run_event_attributions(spark: SparkSession, tables_dir: str, max_users: int = 500,
                           model_dir: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Shapley attribution of each position's event to the sequence churn
    score, against sampled sequences, for each project's ``max_users``
    highest-risk users. Uses the sequence model saved in ``model_dir``, and
    trains one first when there is none."""
    base = model_dir or scratch_path(spark, "models")
    ev = events if events is not None else model_events(spark, tables_dir)
    if not path_exists(spark, os.path.join(base, "sequence_background", "_SUCCESS")):  # written last
        sequence_training(spark, tables_dir, model_dir=base, events=ev)
    model = PipelineModel.load(os.path.join(base, "sequence_lr"))
    scores, examples = serving_scores(spark, tables_dir, model, spark.read.parquet(os.path.join(base, "sequence_vocab")), events=ev)
    return explained_users(spark, base, scores, examples, max_users)


def run_nightly_churn_snapshot(spark: SparkSession, tables_dir: str, snapshot_date=REPORT_AS_OF,
                               max_users: int = 500, model_dir: str | None = None,
                               out_path: str | None = None) -> DataFrame:
    """The nightly churn job: train (or refresh) the sequence model, score
    every user from their newest tokens, calibrate, tier, attribute the
    highest-risk users' events, build suggestions and profiles, and store the
    snapshot -- replacing only the stored rows of the same snapshot date --
    beside the earlier stored snapshots. Returns the new snapshot rows."""
    from eventloom.plans.churn import write_snapshot

    ev = model_events(spark, tables_dir)
    model, vocab, test, _, labels, base = sequence_training(spark, tables_dir, snapshot_date, model_dir=model_dir, events=ev)
    raw, examples = serving_scores(spark, tables_dir, model, vocab, events=ev)
    raw = materialize(raw, "serving_scores")
    tag = F.lit("sequence").alias("model")
    holdout = test.select(*USER, tag, "label", "probability")
    calibrated = EV.calibrate(raw.select(*USER, tag, F.lit(None).cast("int").alias("label"), "probability"),
                              holdout=holdout)
    tiers = materialize(CH.risk_tiers(calibrated.select(*USER, "model", F.col("calibrated").alias("probability"))), "risk_tiers")
    attributions = explained_users(spark, base, raw, examples, max_users).where(
        ~F.col("event").isin(SQ.MASK, SQ.START, SQ.END))
    profiles = CH.user_risk_profile(tiers, ev, snapshot_date, attributions)
    suggestions = CH.user_suggestions(tiers, ev, snapshot_date)
    rows = CH.risk_snapshot(tiers, profiles, suggestions, as_date(snapshot_date))
    path = out_path or scratch_path(spark, "risk_snapshots")
    stored = read_table(spark, tables_dir, "risk_snapshots").where(
        F.col("snapshot_date") != F.lit(as_date(snapshot_date)))
    stored.write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
    write_snapshot(rows, path)
    return spark.read.parquet(path).where(F.col("snapshot_date") == F.lit(as_date(snapshot_date)))


def run_quantile_forecast(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Learned P10/P50/P90 revenue forecast pooled over projects, capped by
    the growth allowance (bounds scaled with the median)."""
    ensure_utc(spark)
    days = read_table(spark, tables_dir, "revenue_days")
    fc = materialize(ML.quantile_forecast(RV.revenue_features(days), days, horizon), "quantile_forecast")
    capped = FC.cap_forecast(fc, days, horizon, value_cols=("p10", "p50", "p90"), total_col="p50")
    return capped.select("project_id", "forecast_date", "p10", "p50", "p90")
