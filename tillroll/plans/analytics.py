"""Approximate, graph and learned analyses, each a function of (spark, source_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_total, round_money
from tillroll.functions.text import dmy_date, valid_key, year_token
from tillroll.operators import graph, learn, sketches
from tillroll.operators.affinity import frequent_pairs
from tillroll.operators.forecast import forecast_year
from tillroll.plans import reports, retail
from tillroll.sinks.storage import ensure_checkpoint_dir, new_version_name, shared_folder
from tillroll.sources import snapshot

HEAVY_SHARE = 0.01
QUARTILES = [0.25, 0.5, 0.75]
HELD_OUT_EVERY = 5
VALUE_SEGMENTS = 4


def approx_customers_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct valid customers per year token."""
    lines = snapshot.orders(spark, source_dir).where(valid_key("customer_id"))
    with_year = lines.select(year_token("order_date").alias("year"), "customer_id")
    return sketches.approx_distinct(with_year, ["year"], "customer_id", "approx_customers")


def approx_profit_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of line profit per product category."""
    star = reports.join_products(spark, source_dir).where(F.col("profit").isNotNull())
    return sketches.approx_quantiles(star, ["category"], "profit", QUARTILES, ["p25", "p50", "p75"])


def approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid customer keys holding at least one percent of all order lines."""
    ensure_checkpoint_dir(spark)
    lines = snapshot.orders(spark, source_dir).select("customer_id")
    return sketches.heavy_hitters(lines, "customer_id", HEAVY_SHARE, keep=valid_key("customer_id"))


def identity_memberships(customers: DataFrame) -> DataFrame:
    """(node, attr) rows: each valid customer key with its normalized email and phone.

    Emails compare after trimming U+0020 and lower-casing; phones on their
    ASCII digits when there are at least seven.  Every key appears at least
    once, with a NULL attr when it has neither.
    """
    keyed = customers.where(valid_key("customer_id"))
    email = F.lower(F.trim(F.col("email")))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    attrs = F.array(
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(F.length(digits) >= 7, F.concat(F.lit("phone:"), digits)),
        F.lit(None).cast("string"),
    )
    return keyed.select(F.col("customer_id").alias("node"), F.explode(attrs).alias("attr"))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys grouped into components linked by a shared email or phone."""
    ensure_checkpoint_dir(spark)
    components = graph.connected_components(identity_memberships(snapshot.customers(spark, source_dir)))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


CLASSIFIER_CATEGORICAL = ["category", "sub_category", "ship_mode"]
CLASSIFIER_NUMERIC = ["discount", "quantity"]


def loss_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with non-null profit, product attributes and the is_loss label."""
    orders = retail.standardize_orders(snapshot.orders(spark, source_dir)).where(F.col("profit").isNotNull())
    products = retail.product_dimension(retail.standardize_products(snapshot.products(spark, source_dir)))
    with_products = retail.join_products(orders, products)
    held_out = (F.col("row_id").try_cast("bigint") % HELD_OUT_EVERY) == 0
    return with_products.select(
        "row_id", *CLASSIFIER_CATEGORICAL, *CLASSIFIER_NUMERIC,
        (round_money("profit") < 0).alias("is_loss"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )


def loss_line_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on lines whose row id is not a multiple of five; predict the held-out lines.

    The fitted model is saved under the shared folder for reuse.
    """
    examples = loss_examples(spark, source_dir)
    model = learn.fit_classifier(examples.where(~F.col("held_out")), CLASSIFIER_CATEGORICAL,
                                 CLASSIFIER_NUMERIC, "is_loss")
    model.write().save(f"{shared_folder(spark)}/models/loss_line_classifier/{new_version_name()}")
    scored = learn.predict(model, examples.where(F.col("held_out")), CLASSIFIER_NUMERIC)
    return scored.select("row_id", "is_loss", (F.col("prediction") == 1.0).alias("predicted_loss"))


def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers clustered by profit, order count and average discount; segment 0 is most valuable.

    Facts are summed per valid customer key first; only the name comes from
    the customer dimension.
    """
    facts = reports.order_facts(spark, source_dir).where(valid_key("customer_id"))
    per_customer = facts.groupBy("customer_id").agg(
        money_total("profit").alias("profit"),
        F.countDistinct("order_id").alias("orders"),
        F.avg("discount").alias("avg_discount"),
    ).where(F.col("profit").isNotNull() & F.col("avg_discount").isNotNull())
    named = retail.join_customers(per_customer, reports.customer_dimension(spark, source_dir))
    segmented = learn.segment(named, ["profit", "orders", "avg_discount"], VALUE_SEGMENTS)
    return segmented.select("customer_id", "customer_name", "profit", "orders", "avg_discount", "segment")


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that share at least three orders, with how much more often than by chance."""
    orders = snapshot.orders(spark, source_dir).where(valid_key("product_id"))
    return frequent_pairs(orders, "order_id", "product_id", min_baskets=3).withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"})


FORECAST_START = dt.date(2024, 1, 1)


def monthly_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales (sum of line prices) by product category and month, from lines dated d/m/yyyy.

    Lines are summed per product and month before they meet the dimension.
    """
    dated = orders.select("product_id", F.trunc(dmy_date("order_date"), "month").alias("month"), "price")
    per_product = dated.where("month IS NOT NULL AND price IS NOT NULL").groupBy("product_id", "month").agg(
        F.sum(F.col("price").try_cast("decimal(28,6)")).alias("sales"))
    return retail.join_products(per_product, products).groupBy("category", "month").agg(F.sum("sales").alias("sales"))


def category_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's sales forecast for the months of a year from the years before, next to what was sold."""
    ensure_checkpoint_dir(spark)
    products = retail.product_dimension(retail.standardize_products(snapshot.products(spark, source_dir)))
    sales = monthly_sales(snapshot.orders(spark, source_dir), products).checkpoint()
    ahead = forecast_year(sales, "category", "month", "sales", FORECAST_START)
    actual = sales.select(F.col("category").alias("_category"), F.col("month").alias("_month"), "sales")
    known = ahead["category"].eqNullSafe(actual["_category"]) & (ahead["month"] == actual["_month"])
    sold = F.round(F.coalesce("sales", F.lit(0)).cast("double"), 2)
    return ahead.join(actual, known, "left").select("category", "month", sold.alias("actual"), "forecast")
