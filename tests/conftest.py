"""Shared fixtures: one local Spark session and the raw-table folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("indicatorlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="indicatorlake-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(DATA_ROOT, "odd") if os.path.isdir(os.path.join(DATA_ROOT, "odd")) else data_dir("sf0.001")


def duck(folder: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB with every Parquet table of the folder registered as a view."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _sort_key(row):
    """Order rows by their non-float fields first, then by floats to six significant digits."""
    exact = tuple((0, "") if x is None else (1, repr(x)) for x in row if not isinstance(x, float))
    approx = tuple(float("-inf") if x is None or math.isnan(x) else float(f"{x:.6g}") for x in row
                   if isinstance(x, float))
    return exact, approx


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    """Multiset equality; doubles compared with a relative tolerance of 1e-9."""
    if len(got) != len(want):
        return False
    a = sorted(got, key=_sort_key)
    b = sorted(want, key=_sort_key)
    return all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b))


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
