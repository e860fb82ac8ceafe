"""Each snapshot query returns exactly the rows of its independent DuckDB statement."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from tillroll.plans import duckdb_sql, reports

CHECKED = [
    "standardize_products", "standardize_customers", "standardize_orders",
    "project_dimension", "filter_valid_key", "is_blank", "year_token", "round_money",
    "strip_line_breaks", "first_per_key", "order_facts", "product_dimension",
    "customer_dimension", "join_customers", "join_products", "star_join",
    "profit_aggregate", "profit_by_year", "profit_by_year_category", "profit_by_customer",
    "profit_by_year_customer", "report_preview", "profit_rollup", "top_customers_per_year",
    "yearly_profit_change", "loss_making_products", "discount_band_profit",
    "customer_activity_span", "profit_by_country", "profit_by_category_subcategory",
    "profit_by_ship_mode",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_duckdb(spark, data_root, scale, name):
    source_dir = os.path.join(data_root, scale)
    frame = getattr(reports, name)(spark, source_dir)
    expected = duckdb_rows(source_dir, getattr(duckdb_sql, name.upper()))
    assert_same_rows([tuple(r) for r in frame.collect()], expected)


@pytest.mark.parametrize("name", ["star_join", "join_customers", "join_products"])
def test_sort_merge_path_with_salted_hot_keys(spark, data_root, monkeypatch, name):
    from tillroll.operators import joins

    monkeypatch.setattr(joins, "fits_broadcast", lambda frame: False)
    source_dir = os.path.join(data_root, "odd")
    hot = joins.hot_keys(spark.read.parquet(f"{source_dir}/order_rows.parquet"), "customer_id")
    assert "CU-00000007" in hot
    frame = getattr(reports, name)(spark, source_dir)
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and "_salt" in plan
    expected = duckdb_rows(source_dir, getattr(duckdb_sql, name.upper()))
    assert_same_rows([tuple(r) for r in frame.collect()], expected)


@pytest.mark.parametrize("name", ["product_dimension", "customer_dimension", "order_facts", "profit_aggregate",
                                  "profit_by_year", "profit_by_year_category", "profit_by_customer",
                                  "profit_by_year_customer", "profit_rollup"])
def test_headline_queries_at_the_larger_scale(spark, data_root, name):
    source_dir = os.path.join(data_root, "sf0.1")
    frame = getattr(reports, name)(spark, source_dir)
    expected = duckdb_rows(source_dir, getattr(duckdb_sql, name.upper()))
    assert_same_rows([tuple(r) for r in frame.collect()], expected)
