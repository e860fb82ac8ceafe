"""Monthly sales and their forecast."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import duckdb_rows
from tests.landing_rules import dmy
from tillroll.operators.forecast import forecast_year, next_year
from tillroll.plans import analytics, duckdb_sql


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_forecast_beats_last_years_months(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    category = {row[0]: row[2] for row in duckdb_rows(source_dir, duckdb_sql.PRODUCT_DIMENSION)}
    sales, before = defaultdict(float), set()
    for product, date, price in duckdb_rows(source_dir, "SELECT product_id, order_date, price FROM order_rows WHERE price IS NOT NULL"):
        day = dmy(date)
        if day:
            sales[category.get(product), day.year, day.month] += price
            if day.year < 2024:
                before.add(category.get(product))
    got = analytics.category_sales_forecast(spark, source_dir).collect()
    assert {(r.category, r.month) for r in got} == {(c, dt.date(2024, m, 1)) for c in before for m in range(1, 13)} and len(got) == 12 * len(before)
    assert all(abs(r.actual - sales[r.category, 2024, r.month.month]) < 0.011 and r.forecast >= 0 for r in got)
    error = sum(abs(r.forecast - r.actual) for r in got)
    assert error <= sum(abs(sales[r.category, 2023, r.month.month] - r.actual) for r in got)


def test_next_year_finds_a_season_and_ignores_noise():
    season = 100 + 50 * np.sin(np.arange(12))
    assert np.allclose(next_year(np.tile(season, 4)), season)
    noise = np.random.default_rng(2).uniform(50, 150, 12 * 30)
    assert next_year(noise).std() < 10
    assert (next_year(np.array([3.0, 5.0])) == 4).all() and (next_year(np.zeros(30)) == 0).all()


def test_months_without_sales_count_as_zero(spark):
    rows = [(None, dt.date(2022, 1, 1), 24.0), ("a", dt.date(2023, 12, 1), 6.0), ("late", dt.date(2024, 2, 1), 1.0)]
    given = spark.createDataFrame(rows, "kind string, month date, amount double")
    got = {(r.kind, r.month): r.forecast for r in forecast_year(given, "kind", "month", "amount", dt.date(2024, 1, 1)).collect()}
    assert {kind for kind, _ in got} == {None, "a"} and len(got) == 24
    # Two years: a mean of 2 in the first and of 0 in the second.
    assert got[None, dt.date(2024, 5, 1)] == 1 and got["a", dt.date(2024, 5, 1)] == 6
