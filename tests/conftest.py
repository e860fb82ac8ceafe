"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "product_rows", "customer_rows", "order_rows",
    "order_files", "product_files", "customer_workbooks",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-tests-"))
    yield session


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(source_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (1, repr(round(value, 6)))
    return (1, repr(value))


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples; -0.0 equals 0.0 and floats compare to 1e-6."""
    fixed = []
    for row in rows:
        fixed.append(tuple(0.0 if isinstance(v, float) and v == 0 else v for v in row))
    return sorted(fixed, key=lambda r: tuple(_key(v) for v in r))


def assert_same_rows(actual, expected) -> None:
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, (float, int)) and ve is not None:
                if math.isnan(va):
                    assert isinstance(ve, float) and math.isnan(ve), (ra, re_)
                else:
                    assert abs(va - float(ve)) <= 1e-6, (ra, re_)
            else:
                assert va == ve, (ra, re_)
