"""The retail model: standard columns, dimensions, order facts and the star join.

Three snapshot sources feed the model: products, customers and order lines.
Each is renamed to standard names (the raw layer), the two dimensions are
reduced to one row per valid key and the order lines become facts (the
enriched layer), and the enriched orders are summed into profit by year,
category, sub-category and customer name (the aggregate layer).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_parts, round_money
from tillroll.functions.text import year_token
from tillroll.operators.aggregates import summarize
from tillroll.operators.columns import project, standardize
from tillroll.operators.joins import JoinPlan, attach, plan_join
from tillroll.operators.keys import filter_valid_key, first_per_key

# Standard column names of the raw layer, in published order.
PRODUCT_COLUMNS = [
    "product_id", "category", "sub_category", "product_name", "state", "price_per_product",
]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "address", "segment",
    "city", "state", "country", "postal_code", "region",
]
ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "product_id", "quantity", "price", "discount", "profit",
]

# Columns kept by each dimension and the order that picks a key's survivor.
PRODUCT_DIMENSION_COLUMNS = ["product_id", "product_name", "category", "sub_category"]
CUSTOMER_DIMENSION_COLUMNS = ["customer_id", "customer_name", "country"]

FACT_COLUMNS = [
    "order_id", "order_date", "year", "customer_id", "product_id",
    "quantity", "price", "discount", "profit",
]
ENRICHED_COLUMNS = FACT_COLUMNS + ["customer_name", "customer_country", "category", "sub_category"]
AGGREGATE_KEYS = ["year", "category", "sub_category", "customer_name"]


def standardize_products(df: DataFrame) -> DataFrame:
    """Products with the six standard columns, values untouched."""
    return standardize(df, PRODUCT_COLUMNS)


def standardize_customers(df: DataFrame) -> DataFrame:
    """Customers with the eleven standard columns (country after state)."""
    return standardize(df, CUSTOMER_COLUMNS)


def standardize_orders(df: DataFrame) -> DataFrame:
    """Order lines with the eleven standard columns, values untouched."""
    return standardize(df, ORDER_COLUMNS)


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per valid product key; survivor has the smallest name, NULL first."""
    kept = filter_valid_key(project(products, PRODUCT_DIMENSION_COLUMNS), "product_id")
    return first_per_key(kept, ["product_id"], ["product_name", "category", "sub_category"])


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per valid customer key; survivor has the smallest name, NULL first."""
    kept = filter_valid_key(project(customers, CUSTOMER_DIMENSION_COLUMNS), "customer_id")
    return first_per_key(kept, ["customer_id"], ["customer_name", "country"])


def order_facts(orders: DataFrame) -> DataFrame:
    """Order lines as facts: add the year token, round profit to cents.

    Drops row_id, ship_date and ship_mode.  No row is filtered or
    deduplicated, so repeated lines stay repeated.
    """
    return orders.select(
        "order_id",
        "order_date",
        year_token("order_date").alias("year"),
        "customer_id",
        "product_id",
        "quantity",
        "price",
        "discount",
        round_money("profit").alias("profit"),
    )


def join_customers(facts: DataFrame, customers: DataFrame, plan: JoinPlan | None = None, **how) -> DataFrame:
    """Attach customer_name and customer_country by exact customer_id.

    ``plan`` is the measured plan for ``customers``; without one Spark picks
    the strategy unless ``how`` gives options of :func:`attach`.
    """
    return _attach(facts, customers, plan, how, "customer_id", ["customer_name", "country"], {"country": "customer_country"})


def join_products(facts: DataFrame, products: DataFrame, plan: JoinPlan | None = None, **how) -> DataFrame:
    """Attach category and sub_category by exact product_id; options as for :func:`join_customers`."""
    return _attach(facts, products, plan, how, "product_id", ["category", "sub_category"], None)


def _attach(facts: DataFrame, dimension: DataFrame, plan: JoinPlan | None, how: dict, key: str, columns: list[str],
            renamed: dict[str, str] | None) -> DataFrame:
    if plan is not None:
        dimension, how = plan.dimension, {"broadcast": plan.broadcast, "hot": plan.hot, "buckets": plan.buckets}
    return attach(facts, dimension, key, columns, renamed=renamed, **how)


def star_join(facts: DataFrame, customers: DataFrame, products: DataFrame, stored: bool = False) -> DataFrame:
    """Enriched orders: facts with customer and product attributes, one row per line.

    Every line meets both dimensions, so these are stored (unless ``stored``
    says they are tables) and measured first, side by side: see :func:`plan_join`.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        of_customers = pool.submit(plan_join, facts.select("customer_id"), customers, "customer_id", stored)
        of_products = pool.submit(plan_join, facts.select("product_id"), products, "product_id", stored)
    with_customers = join_customers(facts, customers, of_customers.result())
    return join_products(with_customers, products, of_products.result()).select(*ENRICHED_COLUMNS)


def profit_aggregate(enriched: DataFrame) -> DataFrame:
    """Exact total profit by year, category, sub-category and customer name."""
    return summarize(enriched, AGGREGATE_KEYS, "profit", "total_profit")


def facts_by_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Order facts pre-aggregated per ``keys``: line count, quantity and profit parts.

    Combined map-side, so the joins that follow shuffle one row per distinct
    key combination instead of one row per order line.
    """
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        *money_parts("profit", "profit"),
    )


# The four profit reports over the aggregate: name and group keys, in run order.
REPORTS = [
    ("profit_by_year", ["year"]),
    ("profit_by_year_category", ["year", "category"]),
    ("profit_by_customer", ["customer_name"]),
    ("profit_by_year_customer", ["year", "customer_name"]),
]


def report(aggregate: DataFrame, keys: list[str]) -> DataFrame:
    """Re-sum the aggregate's total_profit by ``keys`` as ``profit``, to cents."""
    return summarize(aggregate, keys, "total_profit", "profit")


def enriched_orders(products: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """From standardized sources to the enriched order table."""
    return star_join(order_facts(orders), customer_dimension(customers), product_dimension(products))

