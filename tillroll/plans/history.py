"""Customers over time: every version of their name and country, and profit by the country they had then.

The history starts with the customer dimension and grows with the workbooks
that land; queries take (spark, source_dir).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import merge_money_parts, money_parts, round_money
from tillroll.functions.text import dmy_date, valid_key
from tillroll.operators.history import as_of, last_start, versions
from tillroll.plans import retail
from tillroll.plans.landing import ingest_customer_workbooks, landing_target
from tillroll.sinks.storage import ensure_checkpoint_dir
from tillroll.sinks.tables import TableTarget, replace_table, table_location
from tillroll.sources import snapshot

#: Beside the table's rows: the workbooks that are part of them.
SEEN = "_workbooks"
VALUES = ["customer_name", "country"]


def _states(spark: SparkSession, rows_table: str, workbooks: DataFrame) -> DataFrame:
    """Customers as landed workbooks give them, each row with its workbook's time."""
    rows = spark.table(rows_table).where(valid_key("customer_id"))
    return rows.join(workbooks.select("path", "modified_at"), "path").select(
        "customer_id", F.col("modified_at").alias("since"), "path", "sheet_row", *VALUES)


def extend_history(spark: SparkSession, customers: DataFrame, workbooks: DataFrame, target: TableTarget) -> str:
    """Bring the table ``customer_history`` up to date; returns its name.

    ``customers`` is the customer dimension: what it says of a key the history
    lacks holds since ever.  Only the keys in workbooks not seen before are
    worked out again, from all their landed states, so a workbook that arrives
    late finds its place; all other versions are copied.  The rows and the list
    of seen workbooks switch together, so a stopped run can be repeated and a
    run without new workbooks or keys writes nothing.
    """
    ensure_checkpoint_dir(spark)
    landed = ingest_customer_workbooks(spark, workbooks, target)
    states = _states(spark, landed["rows"], workbooks)
    first = customers.select("customer_id", F.lit(None).cast("timestamp").alias("since"), F.lit("").alias("path"),
                             F.lit(0).alias("sheet_row"), *VALUES)
    name, order = target.name("customer_history"), ["path", "sheet_row"]
    paths = workbooks.select("path")
    if not spark.catalog.tableExists(name):
        grown = versions(first.unionByName(states), "customer_id", "since", VALUES, order)
    else:
        stored = spark.table(name)
        try:
            seen = spark.read.schema("path string").parquet(f"{table_location(spark, name)}/{SEEN}")
        except AnalysisException:
            seen = paths.limit(0)
        new_states = states.join(paths.join(seen, "path", "left_anti"), "path", "left_semi")
        new_customers = first.join(stored, "customer_id", "left_anti")
        touched = new_states.select("customer_id").union(new_customers.select("customer_id")).distinct().checkpoint()
        if touched.isEmpty():
            return name
        known = stored.where("valid_from IS NULL").select(
            "customer_id", F.col("valid_from").alias("since"), F.lit("").alias("path"), F.lit(0).alias("sheet_row"), *VALUES)
        again = known.unionByName(new_customers).unionByName(states).join(touched, "customer_id", "left_semi")
        grown = versions(again, "customer_id", "since", VALUES, order).unionByName(stored.join(touched, "customer_id", "left_anti"))
        paths = paths.union(seen).distinct()
    paths = paths.checkpoint()
    replace_table(spark, grown, name, fmt=target.format, root=target.root,
                  before_switch=lambda folder: paths.write.parquet(f"{folder}/{SEEN}"))
    return name


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer's name and country with its period of validity."""
    customers = retail.customer_dimension(retail.standardize_customers(snapshot.customers(spark, source_dir)))
    workbooks = snapshot.read_snapshot(spark, source_dir, "customer_workbooks")
    return spark.table(extend_history(spark, customers, workbooks, landing_target(source_dir)))


def profit_by_country_then_and_now(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Lines and exact profit by the country customers had when they ordered and the one they have now.

    Takes order lines dated d/m/yyyy.  Before lines meet the history, they are
    summed per customer and period in which no version of any customer starts,
    so the busiest customer is a few thousand rows at most.
    """
    days = orders.select("customer_id", dmy_date("order_date").alias("day"), round_money("profit").alias("profit")).where("day IS NOT NULL")
    summed = last_start(days, history, "day", "at").groupBy("customer_id", "at").agg(
        F.count(F.lit(1)).alias("lines"), *money_parts("profit", "profit"))
    placed = as_of(summed, history, "customer_id", "at", "country", "country_then", "country_now")
    return placed.groupBy("country_then", "country_now").agg(
        F.sum("lines").alias("lines"), merge_money_parts("profit").alias("profit"))


def country_profit_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """How moves of customers shift profit between countries in past reports."""
    orders = retail.standardize_orders(snapshot.orders(spark, source_dir))
    return profit_by_country_then_and_now(orders, customer_history(spark, source_dir))
