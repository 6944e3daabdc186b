"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("weather_records", "prose_lines", "site_users", "page_visits")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("tallyspark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-test-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="tallyspark-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows_of_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple((x is None, "" if x is None else repr(_norm(x))) for x in row)


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows, rel=1e-9):
    """Multiset equality of rows, columns matched by name, floats within ``rel``."""
    assert sorted(actual_cols) == sorted(expected_cols), (actual_cols, expected_cols)
    order = [actual_cols.index(c) for c in expected_cols]
    actual = sorted((tuple(r[i] for i in order) for r in actual_rows), key=_key)
    expected = sorted((tuple(r) for r in expected_rows), key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, e)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (a, e)
            else:
                assert x == y, (a, e)


def assert_matches_sql(df, sql: str, folder: str, rel=1e-9):
    exp_cols, exp_rows = rows_of_sql(sql, folder)
    rows = [tuple(r) for r in df.collect()]
    assert_same_rows(df.columns, rows, exp_cols, exp_rows, rel)
