"""Queries return the same rows whether the session runs with ANSI mode on or off."""

from __future__ import annotations

import os

import pytest

from tests.conftest import normalized
from tillroll.plans import audits, landing, reports

QUERIES = [
    (reports, "order_facts"), (reports, "year_token"), (reports, "star_join"),
    (reports, "profit_aggregate"), (reports, "customer_activity_span"), (reports, "yearly_profit_change"),
    (audits, "order_date_format_profile"), (audits, "key_quality_profile"),
    (landing, "bad_order_files"), (landing, "order_field_errors"), (landing, "bad_product_records"),
]


@pytest.mark.parametrize("module,name", QUERIES)
def test_same_rows_with_ansi_on_and_off(spark, data_root, module, name):
    source_dir = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(normalized([tuple(r) for r in getattr(module, name)(spark, source_dir).collect()]))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert results[0] == results[1]
