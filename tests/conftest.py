"""Shared fixtures: one local Spark session, DuckDB over the stored tables,
and a row comparison that tolerates float noise and type spelling."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["event_log", "track_requests", "topic_messages", "api_keys", "event_mappings",
          "mapping_edits", "funnel_definitions", "funnel_runs", "revenue_days", "incidents",
          "risk_snapshots", "scored_users", "rollup_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from eventloom.session import build_session
    return build_session("local[8]", shuffle_partitions=8, app_name="eventloom-tests")


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    """A comparable Python value: decimals become floats, datetimes naive UTC,
    arrays tuples and maps sorted tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.2f}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), str(_coarse(x))) for x in row)


def close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rows, columns=None, digits: int = 6):
    """Spark rows equal DuckDB rows as multisets; floats agree to a relative
    or absolute tolerance of 10**-digits (enough for last-digit rounding)."""
    tol = 10.0 ** -digits
    got = [tuple(norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(norm(x) for x in r) for r in duck_rows]
    got.sort(key=sort_key)
    want.sort(key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert close(g, w, tol), f"\n got  {g}\n want {w}"


def _parsed_json(rows, names, json_columns):
    import json
    idx = [names.index(c) for c in json_columns]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return out


def check_against_sql(spark, runner, sql_name: str, tables_dir: str, digits: int = 6, json_columns=()):
    from eventloom.plans.sql import statement
    df = runner(spark, tables_dir)
    con = duck(tables_dir)
    rel = con.execute(statement(sql_name))
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    assert names == df.columns, f"columns {df.columns} != {names}"
    if json_columns:
        class Rows:
            def __init__(self, data):
                self.data = data

            def collect(self):
                return self.data
        got = _parsed_json([tuple(r) for r in df.collect()], names, json_columns)
        assert_same_rows(Rows(got), _parsed_json(rows, names, json_columns), digits=digits)
    else:
        assert_same_rows(df, rows, digits=digits)
