"""Shared fixtures: one local Spark session, the test tables and a row comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["trips", "dispatches", "zones", "zone_forecasts"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("panelcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-test-ckpt-"))
    session.conf.set("panelcast.output.dir", tempfile.mkdtemp(prefix="panelcast-test-out-"))
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    return v


def normalize(rows, digits=9):
    """Rows as sorted tuples with floats rounded, NaN comparable and -0.0 folded to 0.0."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, con, sql, digits=9, ordered=False):
    got = spark_df.collect()
    expected = con.execute(sql).fetchall()
    cols = spark_df.columns
    exp_cols = [d[0] for d in con.description]
    assert cols == exp_cols, f"columns differ: {cols} vs {exp_cols}"
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    g = [tuple(_norm(v, digits) for v in r) for r in got]
    e = [tuple(_norm(v, digits) for v in r) for r in expected]
    if not ordered:
        g, e = normalize(got, digits), normalize(expected, digits)
    for i, (a, b) in enumerate(zip(g, e)):
        assert a == b, f"row {i} differs:\n spark  {a}\n duckdb {b}"
