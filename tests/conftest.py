"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from redeemkit.session import build_session

TABLE_NAMES = ("coupon_log", "scoring_log", "experiment_rows", "prediction_log")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="redeemkit-tests-")
    session = build_session("local[4]", 4, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.local.dir": os.path.join(scratch, "local"),
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    return value


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str, digits: int = 9):
    return [tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql: str, digits: int = 9):
    """Multiset equality of a Spark result and a DuckDB result (same column order)."""
    got = Counter(rows_of_spark(spark_df, digits))
    want = Counter(rows_of_sql(con, sql, digits))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    cols = [d[0] for d in con.execute(sql).description]
    assert cols == spark_df.columns, (cols, spark_df.columns)
