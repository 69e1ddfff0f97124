"""Shared fixtures: one local Spark session, the test-table folder and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tillcast.session import build_session

TABLES = ("daily_sales", "upload_log", "product_forecast", "inventory_prediction",
          "model_metric", "saved_models", "saved_tree", "reorder_lead_time", "stream_totals_log",
          "lineitem", "orders")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillcast-tests-")
    s = build_session(master="local[8]", shuffle_partitions=8, checkpoint_dir=scratch)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
        if isinstance(a, dt.datetime) and isinstance(b, dt.date):
            return a.date() == b and a.time() == dt.time(0)
        if isinstance(b, dt.datetime) and isinstance(a, dt.date):
            return b.date() == a and b.time() == dt.time(0)
    if a is None or b is None or (isinstance(a, float) and pd.isna(a)) or \
            (isinstance(b, float) and pd.isna(b)):
        na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
        nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
        return na and nb
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    out = []
    for r in pdf.itertuples(index=False):
        vals = []
        for v in r:
            if hasattr(v, "date") and not isinstance(v, pd.Timestamp) and type(v).__name__ == "date":
                vals.append(v)
            elif isinstance(v, pd.Timestamp):
                vals.append(v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime())
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, dt.datetime):
            return (1, v.isoformat()[:10] if v.time() == dt.time(0) else v.isoformat())
        if isinstance(v, dt.date):
            return (1, v.isoformat())
        if isinstance(v, bool):
            return (1, str(v))
        if isinstance(v, (int, float)):
            return (2, float(f"{v:.6g}"))
        return (1, str(v))
    return tuple(one(v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                     rel: float = 1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                           list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
                x = x.replace(tzinfo=None)
            if hasattr(y, "tzinfo") and getattr(y, "tzinfo", None) is not None:
                y = y.replace(tzinfo=None)
            assert _close(x, y, rel=rel), f"row {i} col {actual.columns[j]}: {x!r} != {y!r}\n{ra}\n{re_}"


def compare_with_sql(df, sql: str, base_dir: str, ordered: bool = False, rel: float = 1e-6):
    actual = df.toPandas()
    expected = duck(base_dir).sql(sql).df()
    assert_same_rows(actual, expected, ordered=ordered, rel=rel)
