"""Releases of several tables: all or none, compared, guarded and expired.  Small frames here are made up."""

from __future__ import annotations

import os
import uuid

import pytest
from tillroll.operators.compare import changed_keys
from tillroll.sinks import tables
from tillroll.sinks.tables import TableTarget
from tillroll.sources.snapshot import CUSTOMER_ROWS_SCHEMA, ORDER_ROWS_SCHEMA, PRODUCT_ROWS_SCHEMA, extracts


@pytest.fixture()
def target():
    return TableTarget(namespace=f"t_{uuid.uuid4().hex[:10]}")


def sources(spark, orders: int):
    """Made-up extracts with so many order lines."""
    customer = ("C1", "Ann", *[None] * 9)
    lines = [(str(n), f"O{n}", "1/2/2024", None, None, "C1", "P1", 1, 2.0, 0.0, 1.0) for n in range(orders)]
    return {"products": spark.createDataFrame([("P1", "Toys", "Cars", "Van", None, 2.0)], PRODUCT_ROWS_SCHEMA),
            "customers": spark.createDataFrame([customer], CUSTOMER_ROWS_SCHEMA),
            "orders": spark.createDataFrame(lines, ORDER_ROWS_SCHEMA)}


def test_changed_keys_on_odd_rows(spark):
    schema = "k string, a string, b string, x double"
    same = [("s", "1", None, 0.0), ("s", "1", None, 0.0), (None, None, None, float("nan"))]
    before = same + [("swap", "v", None, 1.0), ("twice", "v", "w", 1.0), ("gone", "", "", None), ("null", "a", "", None)]
    after = [("s", "1", None, -0.0)] + same[1:] + [("swap", None, "v", 1.0), ("twice", "v", "w", 1.0), ("twice", "v", "w", 1.0),
                                                   (" gone", "", "", None), ("null", "a", None, None)]
    a, b = spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)
    assert {tuple(r) for r in changed_keys(a, b, ["k"]).collect()} == {
        ("swap", "changed", 1, 1), ("twice", "changed", 1, 2), ("gone", "removed", 1, 0), (" gone", "added", 0, 1), ("null", "changed", 1, 1)}
    assert changed_keys(a, a.repartition(3), ["k"]).count() == 0
    plan = changed_keys(a, b, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "Join" not in plan
