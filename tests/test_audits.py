"""Audit queries against DuckDB, plus hand-built edge rows."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from tillroll.functions.text import date_format_class
from tillroll.operators import quality
from tillroll.plans import audits, duckdb_sql

NAMES = ["key_quality_profile", "orphan_order_keys", "dimension_duplicate_audit",
         "repeated_order_lines", "order_date_format_profile"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_audit_matches_duckdb(spark, data_root, scale, name):
    source_dir = os.path.join(data_root, scale)
    frame = getattr(audits, name)(spark, source_dir)
    expected = duckdb_rows(source_dir, getattr(duckdb_sql, name.upper()))
    assert_same_rows([tuple(r) for r in frame.collect()], expected)


def test_date_format_classes(spark):
    cases = [
        (None, "null"), ("", "empty"), ("   ", "empty"), ("1/2/2020", "dmy"),
        ("31/12/2020", "dmy"), ("31/2/2020", "other"), ("29/2/2020", "dmy"),
        ("29/2/2021", "other"), ("1/2/2020 10:01", "dmy_time"), ("1/2/20", "dmy_short"),
        ("2020-01-02", "iso"), ("2020-02-30", "other"), ("1/2/", "other"), ("01/02/2020", "dmy"),
    ]
    df = spark.createDataFrame(cases, "d string, expected string")
    got = df.select(date_format_class("d").alias("c"), "expected").collect()
    assert [r.c for r in got] == [r.expected for r in got]


def test_repeated_rows_are_compared_in_as_many_tasks_as_their_number_asks_for(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 2)
    rows = [("a", 1), ("a", 1), (None, 2), (None, 2), (None, 2), ("b", None), ("c", 3)]
    found = quality.repeated_rows(spark.createDataFrame(rows, "x string, y int"))
    assert found.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 1, 2), (None, 2, 3)]
