import datetime as dt

from eventloom.operators import funnels as FN


def _events(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(1, u, name, base + dt.timedelta(hours=h)) for u, name, h in rows]
    return spark.createDataFrame(data, "project_id long, user_id string, event_name string, timestamp timestamp")


def test_window_funnel_restart_from_later_first_step(spark):
    # step 1 at 0 h and 20 h, step 2 at 30 h: the 20 h start reaches level 2
    ev = _events(spark, [("a", "$pageview", 0), ("a", "$pageview", 20), ("a", "signup", 30)])
    rows = {r.step_order: r for r in FN.window_funnel(ev).collect()}
    assert [rows[i]["count"] for i in range(3)] == [1, 1, 0]
    assert rows[1]["stopped_here"] == 1


def test_window_funnel_out_of_order_steps(spark):
    ev = _events(spark, [("a", "signup", 0), ("a", "$pageview", 1), ("b", "purchase", 0)])
    rows = {r.step_order: r["count"] for r in FN.window_funnel(ev).collect()}
    assert rows == {0: 1, 1: 0, 2: 0}


def test_window_funnel_chunks_do_not_change_result(spark):
    hours = [("u", "$pageview", h) for h in range(0, 400, 7)] + \
            [("u", "signup", h) for h in range(3, 400, 11)] + \
            [("u", "purchase", h) for h in range(5, 400, 13)]
    ev = _events(spark, hours)
    a = sorted(map(tuple, FN.window_funnel(ev, chunk_seconds=3600).collect()))
    b = sorted(map(tuple, FN.window_funnel(ev, chunk_seconds=10 ** 9).collect()))
    assert a == b


def test_funnel_dropoff_levels(spark):
    f = spark.createDataFrame([(1, 0, "a", 100), (1, 1, "b", 90), (1, 2, "c", 50), (1, 3, "d", 50)],
                              "project_id long, step_order int, step_name string, count long")
    rows = {r.step_order: r for r in FN.funnel_dropoff(f).collect()}
    assert rows[1].drop_level == "low" and rows[2].drop_level == "high"
    assert rows[2].is_biggest_drop and not rows[1].is_biggest_drop
    assert rows[3].last_step_full
