"""Audit queries over the snapshot sources, each a function of (spark, source_dir).

They size what the cleaning steps remove and where the data breaks the
model's assumptions: bad keys, orphan references, duplicate dimension rows,
repeated order lines and date spellings the year token misreads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.operators.keys import filter_valid_key
from tillroll.plans import retail
from tillroll.sources import snapshot


def key_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, blank, padded and repeated keys in each source key column."""
    parts = [
        quality.key_profile(snapshot.products(spark, source_dir), "product_rows", ["product_id"]),
        quality.key_profile(snapshot.customers(spark, source_dir), "customer_rows", ["customer_id"]),
        quality.key_profile(snapshot.orders(spark, source_dir), "order_rows",
                            ["customer_id", "product_id"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid order-line keys that match no dimension row, with their line counts."""
    products = retail.product_dimension(retail.standardize_products(snapshot.products(spark, source_dir)))
    customers = retail.customer_dimension(retail.standardize_customers(snapshot.customers(spark, source_dir)))
    return quality.orphan_keys(
        snapshot.orders(spark, source_dir),
        {
            "customer": ("customer_id", customers, "customer_id"),
            "product": ("product_id", products, "product_id"),
        },
    )


def dimension_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys with several source rows: rows, variants and the survivor's name."""
    products = filter_valid_key(
        retail.standardize_products(snapshot.products(spark, source_dir)), "product_id"
    )
    customers = filter_valid_key(
        retail.standardize_customers(snapshot.customers(spark, source_dir)), "customer_id"
    )
    return quality.duplicate_audit(
        products, "products", "product_id", ["product_name", "category", "sub_category"]
    ).unionByName(
        quality.duplicate_audit(customers, "customers", "customer_id", ["customer_name", "country"])
    )


def repeated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines delivered more than once, with their copy count."""
    return quality.repeated_rows(retail.standardize_orders(snapshot.orders(spark, source_dir)))


def order_date_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and orders per order-date spelling class."""
    return quality.format_profile(snapshot.orders(spark, source_dir), "order_date", "order_id")
