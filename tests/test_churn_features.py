import datetime as dt

import pytest
from pyspark.sql import functions as F
from eventloom.operators import quality as QA
from eventloom.plans import churn as PC


def _without_attributions(job):
    """The job without trained attributions, which SQL cannot state."""
    def run(spark, tables_dir):
        none = spark.createDataFrame([], "project_id long, user_id string, position int, event string, value double")
        return job(spark, tables_dir, attributions=none)
    return run


def test_split_by_user_is_exact_disjoint_and_stable(spark, sf_dir):
    labels = PC.run_churn_labels(spark, sf_dir)
    a = {(r.project_id, r.user_id): r.split for r in PC.run_split_by_user(spark, sf_dir).collect()}
    b = {(r.project_id, r.user_id): r.split
         for r in PC.SP.split_by_user(labels.repartition(3)).collect()}
    assert a == b
    per = {}
    for (p, _), s in a.items():
        per.setdefault(p, []).append(s)
    for p, splits in per.items():
        assert splits.count("train") == int(len(splits) * 0.8)


def test_mask_tokens_rates(spark, sf_dir):
    rows = PC.run_mask_tokens(spark, sf_dir, prob=0.5).collect()
    real = chosen = 0
    for r in rows:
        assert len(r.input_events) == len(r.labels) == len(r.mask) == 200
        for m, lab in zip(r.mask, r.labels):
            if m == 1:
                real += 1
                chosen += lab != -100
            else:
                assert lab == -100
    assert abs(chosen / real - 0.5) < 0.05


def test_fingerprint_ignores_order_and_sees_changes(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/event_log.parquet")
    h1 = QA.dataset_fingerprint(df, "x").first()
    h2 = QA.dataset_fingerprint(df.repartition(7).orderBy(F.rand(1)), "x").first()
    h3 = QA.dataset_fingerprint(df.limit(df.count() - 1), "x").first()
    assert h1.hash == h2.hash and len(h1.hash) == 12
    assert h1.hash != h3.hash


def test_running_totals_equal_a_plain_loop(spark):
    from eventloom.operators.ranking import totals_before
    rows = [(g, k / 7, k % 5) for g in (1, 2) for k in range(150 * g)] + [(1, None, 4)]
    df = spark.createDataFrame(rows, "g int, k double, n long").repartition(5)
    for descending in (False, True):
        expected = {}
        for g in (1, 2):
            total = 0
            for _, k, n in sorted((r for r in rows if r[0] == g), reverse=descending,
                                  key=lambda r: float("-inf") if r[1] is None else r[1]):
                expected[g, k], total = total, total + n
        found = totals_before(df, ["g"], F.col("k"), {"n": "before"}, descending, buckets=8).collect()
        assert {(r.g, r.k): r.before for r in found} == expected


def test_churn_label_where_the_window_ends_within_a_day(spark):
    import datetime as dt
    from eventloom.operators.features import churn_labels
    start = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    hours = {"left": [0, 1, 720], "stayed": [0, 1, 720, 721], "late": [0, 1, 2, 1441]}
    events = spark.createDataFrame([(1, u, start + dt.timedelta(hours=h)) for u, hs in hours.items() for h in hs],
                                   "project_id long, user_id string, timestamp timestamp")
    rows = {r.user_id: (r.obs_events, r.churned) for r in churn_labels(events, "2024-06-30").collect()}
    assert rows == {"left": (3, 1), "stayed": (3, 0), "late": (3, 1)}
