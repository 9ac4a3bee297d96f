"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from roadrisk.session import build_session

TABLES = ["accident_raw", "weather_obs", "weather_payload", "site_examples", "risk_requests",
          "state_codes", "state_centroids", "zip_lines"]


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", "roadrisk-tests", {"spark.sql.shuffle.partitions": "8",
                                                          "spark.driver.memory": "4g"})
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadrisk-test-ckpt-"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if ordered:
        assert actual == expected
    else:
        assert sorted(actual, key=_key) == sorted(expected, key=_key)
