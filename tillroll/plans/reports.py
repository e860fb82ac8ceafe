"""Snapshot queries over the retail model, each a function of (spark, source_dir).

Every function reads the snapshot tables in ``source_dir`` and returns a lazy
DataFrame; nothing is collected.  They cover the cleaning steps one by one,
the enriched layer, the profit aggregate with its four reports, and further
profit analyses over the enriched orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import money, text
from tillroll.functions.money import merge_money_parts, money_total
from tillroll.functions.text import four_digit_year, valid_key
from tillroll.operators.aggregates import preview, top_per_group
from tillroll.operators.columns import project
from tillroll.operators.columns import strip_line_breaks as strip_all_line_breaks
from tillroll.operators.keys import filter_valid_key as keep_valid_key
from tillroll.operators.joins import plan_join
from tillroll.operators.keys import first_per_key as first_row_per_key
from tillroll.plans import retail
from tillroll.sources import snapshot


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.standardize_products(snapshot.products(spark, source_dir))


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.standardize_customers(snapshot.customers(spark, source_dir))


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.standardize_orders(snapshot.orders(spark, source_dir))


# Cleaning steps ---------------------------------------------------------


def standardize_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products under the six standard column names."""
    return _products(spark, source_dir)


def standardize_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers under the eleven standard column names, country after state."""
    return _customers(spark, source_dir)


def standardize_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines under the eleven standard column names."""
    return _orders(spark, source_dir)


def project_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows cut to the product dimension's four columns, every row kept."""
    return project(_products(spark, source_dir), retail.PRODUCT_DIMENSION_COLUMNS)


def filter_valid_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows whose customer_id is usable, all columns as stored."""
    return keep_valid_key(snapshot.customers(spark, source_dir), "customer_id")


def is_blank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line's customer key with a flag for NULL or blank keys."""
    return snapshot.orders(spark, source_dir).select(
        "row_id", "customer_id", text.is_blank("customer_id").alias("customer_id_blank")
    )


def year_token(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line's date text with its third '/'-separated piece."""
    return snapshot.orders(spark, source_dir).select(
        "row_id", "order_date", text.year_token("order_date").alias("year")
    )


def round_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line's profit next to its value rounded to cents."""
    return snapshot.orders(spark, source_dir).select(
        "row_id", "profit", money.round_money("profit").alias("profit_rounded")
    )


def strip_line_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with every CR and LF removed from text cells."""
    return strip_all_line_breaks(snapshot.customers(spark, source_dir))


def first_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One customer row per customer_id (NULL included): smallest name, NULL first."""
    return first_row_per_key(snapshot.customers(spark, source_dir), ["customer_id"], ["customer_name"])


# Enriched layer ---------------------------------------------------------


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines as facts with year token and profit in cents."""
    return retail.order_facts(_orders(spark, source_dir))


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per valid product key with name, category and sub-category."""
    return retail.product_dimension(_products(spark, source_dir))


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per valid customer key with name and country."""
    return retail.customer_dimension(_customers(spark, source_dir))


def join_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order facts with customer name and country, unmatched lines kept (dimension measured first)."""
    facts, customers = order_facts(spark, source_dir), customer_dimension(spark, source_dir)
    return retail.join_customers(facts, customers, plan_join(facts, customers, "customer_id"))


def join_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order facts with category and sub-category, unmatched lines kept (dimension measured first)."""
    facts, products = order_facts(spark, source_dir), product_dimension(spark, source_dir)
    return retail.join_products(facts, products, plan_join(facts, products, "product_id"))


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched orders: one row per order line with customer and product attributes."""
    return retail.star_join(order_facts(spark, source_dir), customer_dimension(spark, source_dir), product_dimension(spark, source_dir))


# Aggregate layer and reports ----------------------------------------------


def profit_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact profit by year, category, sub-category and customer name, summed once over the enriched orders."""
    return retail.profit_aggregate(star_join(spark, source_dir))


def _report(spark: SparkSession, source_dir: str, keys: list[str]) -> DataFrame:
    return retail.report(profit_aggregate(spark, source_dir), keys)


def profit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit by order year, re-summed from the aggregate."""
    return _report(spark, source_dir, ["year"])


def profit_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit by order year and category, re-summed from the aggregate."""
    return _report(spark, source_dir, ["year", "category"])


def profit_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit by customer name over all years, re-summed from the aggregate."""
    return _report(spark, source_dir, ["customer_name"])


def profit_by_year_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit by order year and customer name, re-summed from the aggregate."""
    return _report(spark, source_dir, ["year", "customer_name"])


def report_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 customer-profit rows with the smallest customer names, NULL first."""
    return preview(profit_by_customer(spark, source_dir), ["customer_name"], 50)


# Further profit analyses --------------------------------------------------


def _facts_with_products(spark: SparkSession, source_dir: str, keys: list[str]) -> DataFrame:
    """Facts pre-aggregated per ``keys`` (which include product_id) with category attributes."""
    partial = retail.facts_by_keys(order_facts(spark, source_dir), keys)
    return retail.join_products(partial, product_dimension(spark, source_dir))


def profit_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit and lines by year, category and sub-category with all subtotals.

    Customer attributes play no part, so only the product join is made, on
    facts pre-aggregated per year and product.
    """
    keys = ["year", "category", "sub_category"]
    partial = _facts_with_products(spark, source_dir, ["year", "product_id"])
    grouped = partial.rollup(*keys).agg(
        F.grouping_id(*keys).alias("_gid"),
        F.sum("lines").alias("lines"),
        merge_money_parts("profit").alias("profit"),
    )
    level = F.lit(len(keys)) - F.bit_count(F.col("_gid"))
    return grouped.select(level.cast("int").alias("level"), *keys, "lines", "profit")


def top_customers_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most profitable customer names per year, ties at the cut included."""
    by_year = profit_by_year_customer(spark, source_dir).where(
        F.col("customer_name").isNotNull() & F.col("profit").isNotNull()
    )
    return top_per_group(by_year, ["year"], "profit", 10).select("year", "customer_name", "profit", "rank")


def yearly_profit_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per category and calendar year beside the year before and the change."""
    partial = _facts_with_products(spark, source_dir, ["year", "product_id"])
    yearly = (
        partial.select("category", four_digit_year("year").alias("year"), "profit_exact", "profit_spill")
        .where(F.col("year").isNotNull())
        .groupBy("category", "year")
        .agg(merge_money_parts("profit").alias("profit"))
    )
    # The frame holds exactly the row whose year is one less, if present.
    previous = Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    with_prev = yearly.withColumn("prev_profit", F.max("profit").over(previous))
    return with_prev.select(
        "category", "year", "profit", "prev_profit",
        money.round_money(F.col("profit") - F.col("prev_profit")).alias("change"),
    )


def loss_making_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known products whose order lines lost money in total."""
    facts = order_facts(spark, source_dir)
    per_product = facts.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), money_total("profit").alias("total_profit")
    )
    losing = per_product.where(F.col("total_profit") < 0)
    products = product_dimension(spark, source_dir).select("product_id", "product_name")
    return losing.join(products, "product_id", "inner").select(
        "product_id", "product_name", "lines", "total_profit"
    )


def discount_band_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, loss lines and profit by discount band."""
    facts = order_facts(spark, source_dir)
    d = F.col("discount")
    band = (
        F.when(d == 0, "none")
        .when((d > 0) & (d <= 0.2), "low")
        .when((d > 0.2) & (d <= 0.5), "mid")
        .when(d > 0.5, "high")
    )
    return facts.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("profit") < 0, True)).alias("loss_lines"),
        money_total("profit").alias("profit"),
    )


def customer_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per valid customer key: first and last order year, orders and lines."""
    lines = _orders(spark, source_dir).where(valid_key("customer_id"))
    year = four_digit_year(text.year_token("order_date"))
    return lines.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )


def profit_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit and lines by customer country over the enriched orders."""
    partial = retail.facts_by_keys(order_facts(spark, source_dir), ["customer_id"])
    with_customers = retail.join_customers(partial, customer_dimension(spark, source_dir))
    return with_customers.groupBy("customer_country").agg(
        F.sum("lines").alias("lines"), merge_money_parts("profit").alias("profit")
    )


def profit_by_category_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit, quantity and lines by category and sub-category over all years."""
    partial = _facts_with_products(spark, source_dir, ["product_id"])
    return partial.groupBy("category", "sub_category").agg(
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"),
        merge_money_parts("profit").alias("profit"),
    )


def profit_by_ship_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, loss lines and exact profit per order year and ship mode.

    Shows which delivery options lose money; NULL year or ship mode is a
    group of its own and the year is the unvalidated token.
    """
    lines = _orders(spark, source_dir).select(
        text.year_token("order_date").alias("year"), "ship_mode",
        money.round_money("profit").alias("profit"),
    )
    return lines.groupBy("year", "ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("profit") < 0, True)).alias("loss_lines"),
        money_total("profit").alias("profit"),
    )
