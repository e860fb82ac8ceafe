"""Publishing queries, each a function of (spark, source_dir).

They run the snapshot's layers into catalog tables in the ``retail``
namespace (stored under the session's shared checkpoint folder) and return
what a caller checks after a run: counts and totals read back from the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_total, round_money
from tillroll.plans import retail, snapshot as snapshot_job
from tillroll.sinks.files import export_csv
from tillroll.sinks.storage import ensure_checkpoint_dir, new_version_name, shared_folder
from tillroll.sinks.tables import (
    TableTarget,
    ensure_namespace,
    publish_layer,
    replace_table,
    row_counts,
    scan_table as read_table,
)
from tillroll.sources import snapshot

DEFAULT_TARGET = TableTarget(namespace="retail")


def raw_layer_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three raw tables; one row each with rows and columns read back."""
    written = snapshot_job.publish_raw(spark, source_dir, DEFAULT_TARGET)
    parts = [
        spark.table(name).agg(
            F.lit(name.split(".")[-1]).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(spark.table(name).columns)).alias("column_count"),
        )
        for name in written.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def enriched_layer_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish raw then enriched tables; rows, distinct keys and profit per enriched table."""
    raw = snapshot_job.publish_raw(spark, source_dir, DEFAULT_TARGET)
    enriched = snapshot_job.publish_enriched(spark, raw, DEFAULT_TARGET)
    keys = {"products": "product_id", "customers": "customer_id", "orders": "order_id"}
    parts = []
    for entity, name in enriched.items():
        frame = spark.table(name)
        total = money_total("profit") if entity == "orders" else F.lit(None).cast("double")
        parts.append(frame.agg(
            F.lit(name.split(".")[-1]).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(keys[entity]).alias("distinct_keys"),
            total.alias("profit_total"),
        ))
    return reduce(DataFrame.unionByName, parts)


def aggregate_layer_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all layers and return the aggregate table as read back."""
    raw = snapshot_job.publish_raw(spark, source_dir, DEFAULT_TARGET)
    enriched = snapshot_job.publish_enriched(spark, raw, DEFAULT_TARGET)
    aggregate = snapshot_job.publish_aggregate(spark, enriched, DEFAULT_TARGET)
    return spark.table(aggregate["year_cat_sub_cat_cust"])


def sql_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the layers, then run the four SQL reports over the stored aggregate."""
    run = snapshot_job.run_snapshot(spark, source_dir, DEFAULT_TARGET, show_reports=False)
    return snapshot_job.stack_reports(run.reports)


def snapshot_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full snapshot run; one row per published table with rows and profit total."""
    run = snapshot_job.run_snapshot(spark, source_dir, DEFAULT_TARGET)
    return snapshot_job.table_summary(spark, run.tables)


def sink_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the enriched layer from four frames; the aggregate entity is skipped."""
    products = retail.standardize_products(snapshot.products(spark, source_dir))
    customers = retail.standardize_customers(snapshot.customers(spark, source_dir))
    orders = retail.standardize_orders(snapshot.orders(spark, source_dir))
    enriched = retail.enriched_orders(products, customers, orders)
    frames = {
        "products": retail.product_dimension(products),
        "customers": retail.customer_dimension(customers),
        "orders": enriched,
        "year_cat_sub_cat_cust": retail.profit_aggregate(enriched),
    }
    written = publish_layer(spark, frames, "enriched", DEFAULT_TARGET)
    return row_counts(spark, written)


def sink_table_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace orders_raw with the standardized order lines and read it back."""
    name = DEFAULT_TARGET.name("orders_raw")
    ensure_namespace(spark, DEFAULT_TARGET)
    orders = retail.standardize_orders(snapshot.orders(spark, source_dir))
    replace_table(spark, orders, name, fmt=DEFAULT_TARGET.format, root=DEFAULT_TARGET.root)
    return read_table(spark, name)


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the standardized customers as customers_raw and read it by name."""
    name = DEFAULT_TARGET.name("customers_raw")
    ensure_namespace(spark, DEFAULT_TARGET)
    customers = retail.standardize_customers(snapshot.customers(spark, source_dir))
    replace_table(spark, customers, name, fmt=DEFAULT_TARGET.format, root=DEFAULT_TARGET.root)
    return read_table(spark, name)


def sink_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the customers as a CSV folder and read it back as text columns."""
    customers = snapshot.customers(spark, source_dir)
    folder = f"{shared_folder(spark)}/exports/customers/{new_version_name()}"
    export_csv(customers, folder)
    schema = ", ".join(f"`{c}` string" for c in customers.columns)
    return (spark.read.schema(schema)
            .options(header="true", multiLine="true", escape='"', quote='"')
            .csv(folder))


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts and exact profit totals from raw orders through the reports.

    Every stage should balance against the raw order lines' rounded profit.
    The order lines are read twice: once for the raw and fact stages, once
    through the star join into a per-group table (with line counts) that is
    checkpointed and feeds the star, aggregate and report stages; exact
    decimal sums make the per-group totals add up to the line totals.
    """
    ensure_checkpoint_dir(spark)
    orders = retail.standardize_orders(snapshot.orders(spark, source_dir))
    products = retail.standardize_products(snapshot.products(spark, source_dir))
    customers = retail.standardize_customers(snapshot.customers(spark, source_dir))
    facts = retail.order_facts(orders)
    first_pass = facts.agg(
        F.count(F.lit(1)).alias("rows"),
        money_total("profit").alias("fact_total"),
    )
    raw_pass = orders.agg(
        F.count(F.lit(1)).alias("rows"),
        money_total(round_money("profit")).alias("raw_total"),
    )
    star = retail.star_join(facts, retail.customer_dimension(customers), retail.product_dimension(products))
    grouped = star.groupBy(*retail.AGGREGATE_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), money_total("profit").alias("total_profit")
    ).checkpoint()
    aggregate = grouped.drop("lines")
    stages = [
        raw_pass.select(F.lit("orders_raw").alias("stage"), "rows", F.col("raw_total").alias("profit_total")),
        first_pass.select(F.lit("order_facts").alias("stage"), "rows", F.col("fact_total").alias("profit_total")),
        grouped.agg(F.lit("star_join").alias("stage"), F.sum("lines").alias("rows"),
                    money_total("total_profit").alias("profit_total")),
        aggregate.agg(F.lit("profit_aggregate").alias("stage"), F.count(F.lit(1)).alias("rows"),
                      money_total("total_profit").alias("profit_total")),
    ] + [
        retail.report(aggregate, keys).agg(
            F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows"), money_total("profit").alias("profit_total")
        )
        for name, keys in retail.REPORTS
    ]
    stacked = reduce(DataFrame.unionByName, stages)
    # One row per stage, so a window over all of them stays tiny.
    raw_total = F.max(F.when(F.col("stage") == "orders_raw", F.col("profit_total"))).over(
        Window.partitionBy()
    )
    return stacked.select(
        "stage", "rows", "profit_total",
        F.coalesce(F.col("profit_total") == raw_total, F.lit(False)).alias("balanced"),
    )
