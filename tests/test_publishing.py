"""Publishing: table replacement semantics and the layer jobs against DuckDB."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from tillroll.sinks.tables import (
    SchemaChangedError,
    TableTarget,
    ensure_namespace,
    publish_layer,
    replace_table,
    row_counts,
    scan_table,
    table_name,
)


@pytest.fixture()
def target(spark):
    t = TableTarget(namespace=f"t_{uuid.uuid4().hex[:10]}")
    ensure_namespace(spark, t)
    return t


def test_replace_twice_keeps_latest_rows(spark, target):
    name = target.name("numbers")
    replace_table(spark, spark.range(5).withColumnRenamed("id", "n"), name)
    replace_table(spark, spark.range(3).withColumnRenamed("id", "n"), name)
    assert sorted(r.n for r in scan_table(spark, name).collect()) == [0, 1, 2]


def test_failed_write_leaves_previous_rows_readable(spark, target):
    name = target.name("numbers")
    replace_table(spark, spark.range(4).withColumnRenamed("id", "n"), name)
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("n")
    )
    with pytest.raises(Exception):
        replace_table(spark, failing, name)
    assert sorted(r.n for r in scan_table(spark, name).collect()) == [0, 1, 2, 3]


def test_changed_schema_is_rejected_unless_asked(spark, target):
    name = target.name("numbers")
    replace_table(spark, spark.range(2).withColumnRenamed("id", "n"), name)
    other = spark.range(2).select(F.col("id").cast("string").alias("n"))
    with pytest.raises(SchemaChangedError):
        replace_table(spark, other, name)
    replace_table(spark, other, name, replace_schema=True)
    assert dict(scan_table(spark, name).dtypes)["n"] == "string"


def test_missing_table_fails_on_read(spark, target):
    with pytest.raises(AnalysisException):
        scan_table(spark, target.name("absent")).collect()


def test_layer_skips_entities_without_the_layer_and_rejects_unknown(spark, target):
    frames = {"products": spark.range(2), "year_cat_sub_cat_cust": spark.range(3)}
    written = publish_layer(spark, frames, "enriched", target)
    assert list(written) == ["products"]
    assert row_counts(spark, written).collect()[0]["row_count"] == 2
    with pytest.raises(ValueError):
        publish_layer(spark, {"stores": spark.range(1)}, "raw", target)
    with pytest.raises(ValueError):
        table_name("products", "gold")


def test_append_creates_then_appends_and_rejects_other_columns(spark, target):
    from tillroll.sinks.tables import append_table
    name = target.name("log")
    append_table(spark, spark.range(3).selectExpr("id", "cast(id as string) as tag"), name)
    append_table(spark, spark.range(2).selectExpr("cast(id as string) as tag", "id + 10 as id"), name)
    assert sorted(r.id for r in scan_table(spark, name).collect()) == [0, 1, 2, 10, 11]
    with pytest.raises(SchemaChangedError):
        append_table(spark, spark.range(1).selectExpr("id", "'x' as other"), name)


def test_managed_tables_are_not_replaced(spark, target):
    name = target.name("managed")
    spark.range(2).write.saveAsTable(name)
    with pytest.raises(ValueError):
        replace_table(spark, spark.range(3), name, replace_schema=True)
    assert scan_table(spark, name).count() == 2


def test_concurrent_replacements_of_one_table_all_succeed(spark, target):
    from concurrent.futures import ThreadPoolExecutor
    name = target.name("contested")
    frames = [spark.range(n).withColumnRenamed("id", "n") for n in (3, 4, 5, 6)]
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda frame: replace_table(spark, frame, name), frames))
    assert scan_table(spark, name).count() in (3, 4, 5, 6)
