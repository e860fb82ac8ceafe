"""Snapshot sources: the three retail extracts, read with declared schemas.

A source folder holds one Parquet table per extract (``product_rows``,
``customer_rows``, ``order_rows``) plus the landing logs of later deliveries
(``order_files``, ``product_files``, ``customer_workbooks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Declared schemas of the snapshot extracts, by standard column name.
PRODUCT_ROWS_SCHEMA = StructType(
    _strings("product_id", "category", "sub_category", "product_name", "state")
    + [StructField("price_per_product", DoubleType())]
)
CUSTOMER_ROWS_SCHEMA = StructType(
    _strings("customer_id", "customer_name", "email", "phone", "address", "segment",
             "country", "city", "state", "postal_code", "region")
)
ORDER_ROWS_SCHEMA = StructType(
    _strings("row_id", "order_id", "order_date", "ship_date", "ship_mode",
             "customer_id", "product_id")
    + [StructField("quantity", IntegerType()), StructField("price", DoubleType()),
       StructField("discount", DoubleType()), StructField("profit", DoubleType())]
)
LANDED_FILES_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("landed_at", TimestampType()),
     StructField("body", StringType())]
)
WORKBOOK_FILES_SCHEMA = StructType(
    [StructField("path", StringType()), StructField("modified_at", TimestampType()),
     StructField("length", LongType()), StructField("content", BinaryType())]
)

SNAPSHOT_SCHEMAS = {
    "product_rows": PRODUCT_ROWS_SCHEMA,
    "customer_rows": CUSTOMER_ROWS_SCHEMA,
    "order_rows": ORDER_ROWS_SCHEMA,
    "order_files": LANDED_FILES_SCHEMA,
    "product_files": LANDED_FILES_SCHEMA,
    "customer_workbooks": WORKBOOK_FILES_SCHEMA,
    # The extracts of the run before, and order files sent in the weeks after.
    "product_rows_before": PRODUCT_ROWS_SCHEMA,
    "customer_rows_before": CUSTOMER_ROWS_SCHEMA,
    "order_rows_before": ORDER_ROWS_SCHEMA,
    "order_files_later": LANDED_FILES_SCHEMA,
}


def read_snapshot(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one snapshot table from ``source_dir`` with its declared schema."""
    if name not in SNAPSHOT_SCHEMAS:
        raise ValueError(f"unknown source {name!r}; known: {sorted(SNAPSHOT_SCHEMAS)}")
    return spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def products(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_snapshot(spark, source_dir, "product_rows")


def customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_snapshot(spark, source_dir, "customer_rows")


def orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_snapshot(spark, source_dir, "order_rows")


def extracts(spark: SparkSession, source_dir: str, suffix: str = "") -> dict[str, DataFrame]:
    """The three extracts of one snapshot by entity; ``suffix`` names another run's, such as ``_before``."""
    names = {"products": "product_rows", "customers": "customer_rows", "orders": "order_rows"}
    return {entity: read_snapshot(spark, source_dir, name + suffix) for entity, name in names.items()}
