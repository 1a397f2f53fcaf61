import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from eventloom.plans import models as PM


def _brier(rows):
    return rows.select(F.avg((F.col("probability") - F.col("label")) ** 2)).first()[0]


def test_score_users_is_deterministic(spark, sf_dir, tmp_path):
    a = {(r.project_id, r.user_id): r.probability
         for r in PM.run_score_users(spark, sf_dir, model_dir=str(tmp_path), out_path=str(tmp_path / "a")).collect()}
    b = {(r.project_id, r.user_id): r.probability
         for r in PM.run_score_users(spark, sf_dir, model_dir=str(tmp_path), out_path=str(tmp_path / "b")).collect()}
    assert a == b and len(a) == PM.FE.user_features(PM.events_between(spark, sf_dir, None, None), PM.REPORT_AS_OF).count()


def _planted_days(spark, days=180, projects=3):
    base = dt.date(2024, 1, 1)
    rows = []
    for p in range(projects):
        level = 100.0 * (p + 1)
        for i in range(days):
            d = base + dt.timedelta(days=i)
            season = [1.0, 1.1, 1.2, 1.1, 1.0, 0.6, 0.5][d.weekday()]
            rev = level * season + (i % 3)
            rows.append((p, d, rev, level / 10, 50, 60, 5, 1, 0, 0.0, 0))
    from decimal import Decimal
    rows = [(a, b, Decimal(f"{c:.2f}"), Decimal(f"{d:.2f}"), *rest) for a, b, c, d, *rest in rows]
    return spark.createDataFrame(rows, "project_id long, date date, total_revenue decimal(14,2), mrr decimal(14,2), "
                                       "dau long, session_count long, transaction_count long, subscription_count long, "
                                       "refund_count long, avg_churn_risk double, high_risk_user_count long")


def test_nightly_snapshot_rows_are_complete_and_consistent(spark, sf_dir, tmp_path):
    import json
    rows = PM.run_nightly_churn_snapshot(spark, sf_dir, model_dir=str(tmp_path / "m"),
                                         out_path=str(tmp_path / "snap")).collect()
    users = PM.FE.user_features(PM.events_between(spark, sf_dir, None, None), PM.REPORT_AS_OF).count()
    assert len(rows) == users == len({(r.project_id, r.user_id) for r in rows})
    for r in rows:
        p = r.churn_probability
        assert 0.0 <= p <= 1.0
        assert r.risk_level == ("high" if p >= 0.7 else "medium" if p >= 0.3 else "low")
        assert isinstance(json.loads(r.shap_explanation), list)
        assert json.loads(r.suggestions)
        assert r.computed_at is not None and str(r.snapshot_date) == "2024-06-30"
    stored = spark.read.parquet(str(tmp_path / "snap"))
    assert stored.select("snapshot_date").distinct().count() > 1


def test_report_measures_only_the_tested_users(spark, monkeypatch):
    class Measured(Exception):
        pass

    def training_set(events, data_end, labels):
        raise Measured([r.user_id for r in labels.collect()])
    monkeypatch.setattr(PM.FE, "churn_training_set", training_set)
    labels = spark.range(5).selectExpr("1L AS project_id", "string(id) AS user_id")
    with pytest.raises(Measured) as measured:
        PM.write_evaluation_report(None, labels.where("user_id = '3'"), labels, None, "")
    assert measured.value.args[0] == ["3"]
