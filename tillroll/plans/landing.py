"""Ingest of landed deliveries and the queries over them.

Three feeds land after the snapshot: JSON order files, CSV product files and
customer workbooks.  Each ingest job takes every delivery not seen before
(each file name once, at its earliest delivery), appends the good rows to a
landing table and puts bad files or records into a quarantine table with the
reason, so nothing is lost silently.  A rerun over the same deliveries skips
what the landing and quarantine tables already hold.

Query functions take (spark, source_dir) and keep their landing tables in a
namespace derived from ``source_dir``, so reruns over the same folder are
idempotent and different folders never mix.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_total
from tillroll.functions.text import dmy_date, valid_key
from tillroll.operators.merge import change_log, last_update, merge_latest
from tillroll.plans import retail
from tillroll.sinks.storage import ensure_checkpoint_dir
from tillroll.sinks.tables import TableTarget, append_table, ensure_namespace, replace_table
from tillroll.sources import landing, snapshot
from tillroll.sources.workbooks import CUSTOMER_SHEET_COLUMNS, decode_workbooks
from tillroll.sources.workbooks import scan_workbooks as scan_workbooks_of

ORDER_LANDING_COLUMNS = ["file_name"] + [name for _, name, _ in landing.ORDER_FIELDS]
LATE_AFTER_DAYS = 30


def landing_target(source_dir: str) -> TableTarget:
    """The landing namespace of one source folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return TableTarget(namespace=f"landing_{digest}")


def _unseen(spark: SparkSession, deliveries: DataFrame, key: str, tables: list[str]) -> DataFrame:
    """Deliveries whose ``key`` none of the existing ``tables`` holds yet."""
    present = [spark.table(t).select(key).distinct() for t in tables if spark.catalog.tableExists(t)]
    if not present:
        return deliveries
    return deliveries.join(reduce(DataFrame.unionByName, present), key, "left_anti")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


# Orders -----------------------------------------------------------------


def order_rows_of(files: DataFrame) -> DataFrame:
    """Typed order rows (file_name + the 11 standard fields) of good JSON files."""
    elements = landing.json_elements(files)
    return elements.select("file_name", *landing.typed_order_fields(F.col("e")))


def bad_order_bodies(files: DataFrame) -> DataFrame:
    """Files that are not one JSON array of objects: file_name, landed_at, reason, bytes."""
    parsed = F.col(landing.PARSED) if landing.PARSED in files.columns else None
    return files.select(
        "file_name", "landed_at",
        landing.json_body_reason("body", parsed).alias("reason"),
        F.octet_length("body").cast("bigint").alias("bytes"),
        "body",
    ).where(F.col("reason").isNotNull())


def ingest_order_files(spark: SparkSession, landed: DataFrame, target: TableTarget) -> dict[str, str]:
    """Append new good order files' rows to orders_landing; quarantine bad files.

    Returns the landing and quarantine table names.
    """
    ensure_namespace(spark, target)
    ensure_checkpoint_dir(spark)
    tables = {"rows": target.name("orders_landing"), "quarantine": target.name("orders_quarantine")}
    fresh = _unseen(spark, landing.earliest_delivery(landed), "file_name", list(tables.values()))
    # Parse each delivery once for both outputs.
    fresh = landing.with_parsed_body(fresh).checkpoint(eager=True)
    append_table(spark, bad_order_bodies(fresh), tables["quarantine"], fmt=target.format, root=target.root)
    append_table(spark, order_rows_of(fresh), tables["rows"], fmt=target.format, root=target.root)
    return tables


def order_files_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order rows of every good landed order file, each file once."""
    tables = ingest_order_files(
        spark, snapshot.read_snapshot(spark, source_dir, "order_files"), landing_target(source_dir)
    )
    return spark.table(tables["rows"]).select(*ORDER_LANDING_COLUMNS)


def bad_order_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order files that are not one JSON array, with the reason and size."""
    files = landing.earliest_delivery(snapshot.read_snapshot(spark, source_dir, "order_files"))
    return bad_order_bodies(files).drop("body")


def order_field_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wrong JSON types and unknown keys inside good order files."""
    files = landing.earliest_delivery(snapshot.read_snapshot(spark, source_dir, "order_files"))
    elements = landing.json_elements(files)
    problems = elements.select(
        "file_name", "element", F.explode(landing.order_field_problems(F.col("e"))).alias("p")
    )
    return problems.select(
        "file_name", F.col("element").cast("int").alias("element"), "p.field", "p.problem"
    )


def late_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ingested order file: lines and lines dated 30 or more days before landing."""
    files = landing.earliest_delivery(snapshot.read_snapshot(spark, source_dir, "order_files"))
    elements = landing.json_elements(files).select(
        "file_name", "landed_at", *landing.typed_order_fields(F.col("e"))
    )
    landed_date = utc_date(F.col("landed_at"))
    late = F.datediff(landed_date, dmy_date("order_date")) >= LATE_AFTER_DAYS
    return elements.groupBy("file_name", landed_date.alias("landed_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, True)).alias("late_lines"),
    )


def redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files landed more than once, with first and last arrival and body identity."""
    feeds = [("orders", "order_files"), ("products", "product_files")]
    landed = reduce(DataFrame.unionByName, [
        snapshot.read_snapshot(spark, source_dir, table).select(
            "file_name", F.lit(feed).alias("feed"), "landed_at", "body"
        )
        for feed, table in feeds
    ])
    grouped = landed.groupBy("file_name", "feed").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        (F.min("body") == F.max("body")).alias("same_body"),
    )
    return grouped.where(F.col("deliveries") > 1)


# Products ---------------------------------------------------------------


def product_records(files: DataFrame) -> DataFrame:
    """Data records of product CSV bodies with their problem (NULL when good)."""
    records = landing.csv_records(files).where(F.col("line_no") > 1)
    return records.withColumn(
        "reason", landing.product_record_problem(F.col("fields"), F.col("n_fields"))
    )


def typed_products(records: DataFrame) -> DataFrame:
    fields = F.col("fields")
    return records.select(
        "file_name", "line_no",
        *[fields.getItem(i).alias(name) for i, name in enumerate(landing.PRODUCT_FIELDS[:5])],
        fields.getItem(5).try_cast("double").alias("price_per_product"),
    )


def ingest_product_files(spark: SparkSession, landed: DataFrame, target: TableTarget) -> dict[str, str]:
    """Append new product files' good records to products_landing; quarantine the rest."""
    ensure_namespace(spark, target)
    ensure_checkpoint_dir(spark)
    tables = {"rows": target.name("products_landing"), "quarantine": target.name("products_quarantine")}
    fresh = _unseen(spark, landing.earliest_delivery(landed), "file_name", list(tables.values()))
    records = product_records(fresh).checkpoint(eager=True)
    bad = records.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("n_fields").alias("fields"), "reason", F.col("fields").alias("values")
    )
    append_table(spark, bad, tables["quarantine"], fmt=target.format, root=target.root)
    good = typed_products(records.where(F.col("reason").isNull()))
    append_table(spark, good, tables["rows"], fmt=target.format, root=target.root)
    return tables


def product_files_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed product rows of every landed product file, each file once."""
    tables = ingest_product_files(
        spark, snapshot.read_snapshot(spark, source_dir, "product_files"), landing_target(source_dir)
    )
    return spark.table(tables["rows"]).select("file_name", "line_no", *landing.PRODUCT_FIELDS)


def bad_product_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product CSV records with the wrong number of fields or an unparsable price."""
    files = landing.earliest_delivery(snapshot.read_snapshot(spark, source_dir, "product_files"))
    return product_records(files).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("n_fields").alias("fields"), "reason"
    )


def product_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product file's header and whether it names the declared columns in order."""
    files = landing.earliest_delivery(snapshot.read_snapshot(spark, source_dir, "product_files"))
    header = landing.first_line(F.col("body"))
    return files.select(
        "file_name", header.alias("header"),
        landing.header_matches(header, landing.PRODUCT_HEADER).alias("names_match"),
    )


def product_upsert_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with landed product-file updates applied, last file winning."""
    target = landing_target(source_dir)
    files = snapshot.read_snapshot(spark, source_dir, "product_files")
    tables = ingest_product_files(spark, files, target)
    arrivals = landing.earliest_delivery(files).select("file_name", "landed_at")
    updates = spark.table(tables["rows"]).where(valid_key("product_id")).join(arrivals, "file_name")
    values = ["product_name", "category", "sub_category"]
    latest = last_update(updates, "product_id", ["landed_at", "file_name", "line_no"], values)
    base = retail.product_dimension(retail.standardize_products(snapshot.products(spark, source_dir)))
    merged = merge_latest(base, latest, "product_id", values, "file_name", "last_file")
    replace_table(spark, merged.select(*retail.PRODUCT_DIMENSION_COLUMNS),
                  target.name("products_enriched"), fmt=target.format, root=target.root)
    return merged


# Customers --------------------------------------------------------------

CUSTOMER_LANDING_COLUMNS = ["path", "sheet_row"] + CUSTOMER_SHEET_COLUMNS


def ingest_customer_workbooks(spark: SparkSession, workbooks: DataFrame, target: TableTarget) -> dict[str, str]:
    """Append new workbooks' sheet rows to customers_landing; quarantine unusable workbooks."""
    ensure_namespace(spark, target)
    ensure_checkpoint_dir(spark)
    tables = {"rows": target.name("customers_landing"), "quarantine": target.name("customers_quarantine")}
    fresh = _unseen(spark, workbooks, "path", list(tables.values()))
    decoded = decode_workbooks(fresh).checkpoint(eager=True)
    bad = decoded.where(F.col("problem").isNotNull()).select("path", F.col("problem").alias("reason"))
    append_table(spark, bad, tables["quarantine"], fmt=target.format, root=target.root)
    rows = decoded.where(F.col("problem").isNull()).select(*CUSTOMER_LANDING_COLUMNS)
    append_table(spark, rows, tables["rows"], fmt=target.format, root=target.root)
    return tables


def customer_workbooks_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheet rows of every customer workbook with its path and sheet row number."""
    tables = ingest_customer_workbooks(
        spark, snapshot.read_snapshot(spark, source_dir, "customer_workbooks"), landing_target(source_dir)
    )
    return spark.table(tables["rows"]).select(*CUSTOMER_LANDING_COLUMNS)


def customer_upsert_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with workbook updates applied, latest workbook winning."""
    target = landing_target(source_dir)
    workbooks = snapshot.read_snapshot(spark, source_dir, "customer_workbooks")
    tables = ingest_customer_workbooks(spark, workbooks, target)
    modified = workbooks.select("path", "modified_at")
    updates = spark.table(tables["rows"]).where(valid_key("customer_id")).join(modified, "path")
    values = ["customer_name", "country"]
    latest = last_update(updates, "customer_id", ["modified_at", "path", "sheet_row"], values)
    base = retail.customer_dimension(retail.standardize_customers(snapshot.customers(spark, source_dir)))
    merged = merge_latest(base, latest, "customer_id", values, "path", "last_path")
    replace_table(spark, merged.select(*retail.CUSTOMER_DIMENSION_COLUMNS),
                  target.name("customers_enriched"), fmt=target.format, root=target.root)
    return merged


def scan_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer workbook decoded: sheet rows, or one row flagging a missing sheet."""
    return scan_workbooks_of(snapshot.read_snapshot(spark, source_dir, "customer_workbooks"))


def product_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the product upsert changed: one row per (product_id, field) whose value differs.

    Compares the product dimension before the landed product files with the
    merged result; inserted keys show a NULL ``before``.  ``source_file`` is
    the file whose update won.
    """
    merged = product_upsert_merge(spark, source_dir)
    base = retail.product_dimension(retail.standardize_products(snapshot.products(spark, source_dir)))
    return change_log(base, merged, "product_id", ["product_name", "category", "sub_category"], "last_file")


def customer_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the customer workbook upsert changed: one row per (customer_id, field) that differs."""
    merged = customer_upsert_merge(spark, source_dir)
    base = retail.customer_dimension(retail.standardize_customers(snapshot.customers(spark, source_dir)))
    return change_log(base, merged, "customer_id", ["customer_name", "country"], "last_path")


def late_profit_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order year: snapshot profit, profit in later landed order files, and the restated total.

    Lines are the snapshot's order lines and the typed rows of every good
    landed order file (each file once); profit is rounded per line to cents
    and summed exactly.  Shows how far past yearly reports move once the
    late files are counted.
    """
    snapshot_lines = retail.order_facts(retail.standardize_orders(snapshot.orders(spark, source_dir)))
    files = landing.earliest_delivery(snapshot.read_snapshot(spark, source_dir, "order_files"))
    landed_lines = retail.order_facts(retail.standardize_orders(order_rows_of(files).drop("file_name")))
    lines = snapshot_lines.select("year", "profit", F.lit(False).alias("landed")).unionByName(
        landed_lines.select("year", "profit", F.lit(True).alias("landed"))
    )
    landed = F.col("landed")
    return lines.groupBy("year").agg(
        F.count(F.when(~landed, True)).alias("snapshot_lines"),
        money_total(F.when(~landed, F.col("profit"))).alias("snapshot_profit"),
        F.count(F.when(landed, True)).alias("landed_lines"),
        money_total(F.when(landed, F.col("profit"))).alias("landed_profit"),
        money_total("profit").alias("restated_profit"),
    )
