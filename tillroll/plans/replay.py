"""Releasing quarantined order files once a repaired version has arrived."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.landing import ORDER_LANDING_COLUMNS, ingest_order_files, landing_target, order_rows_of
from tillroll.sinks.storage import ensure_checkpoint_dir
from tillroll.sinks.tables import TableTarget, append_table
from tillroll.sources import landing
from tillroll.sources.snapshot import read_snapshot


def open_quarantine(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Order files still in quarantine, as stored: file_name, landed_at, reason, bytes and body."""
    held = spark.table(target.name("orders_quarantine"))
    released = target.name("orders_released")
    if not spark.catalog.tableExists(released):
        return held
    return held.join(spark.table(released).select("file_name"), "file_name", "left_anti")


def replay_quarantine(spark: SparkSession, deliveries: DataFrame, target: TableTarget) -> str:
    """Append the first good version of every quarantined order file to the landed orders; returns the table of releases.

    ``deliveries`` is a landing log (file_name, landed_at, further columns that
    break ties, body).  Each file is released once, with the time of the version
    taken (``repaired_at``); a file without a good version stays in quarantine
    with its reason.  Rows are appended before their files are marked, and files
    that already have rows are only marked, so a stop between the two neither
    loses nor doubles rows.
    """
    ensure_checkpoint_dir(spark)
    rows, released = target.name("orders_landing"), target.name("orders_released")
    names = open_quarantine(spark, target).select("file_name").distinct()
    versions = landing.with_parsed_body(deliveries.join(names, "file_name", "left_semi"))
    good = versions.where(landing.json_body_reason("body", F.col(landing.PARSED)).isNull()).drop(landing.PARSED)
    repaired = landing.with_parsed_body(landing.earliest_delivery(good)).checkpoint()
    missing = repaired.join(spark.table(rows).select("file_name"), "file_name", "left_anti")
    added = order_rows_of(missing).checkpoint()
    if not added.isEmpty():
        append_table(spark, added, rows, fmt=target.format, root=target.root)
    marks = repaired.select("file_name", F.col("landed_at").alias("repaired_at"))
    if not spark.catalog.tableExists(released) or not marks.isEmpty():
        append_table(spark, marks, released, fmt=target.format, root=target.root)
    return released


def quarantine_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that repaired order files add, each with the time its file was repaired."""
    landed = landing_target(source_dir)
    target = replace(landed, namespace=f"{landed.namespace}_replayed")
    logs = [read_snapshot(spark, source_dir, name).select("file_name", "landed_at", F.lit(number).alias("log"), "body")
            for number, name in enumerate(("order_files", "order_files_later"))]
    deliveries = logs[0].unionByName(logs[1])
    rows = ingest_order_files(spark, deliveries, target)["rows"]
    released = replay_quarantine(spark, deliveries, target)
    return spark.table(rows).join(spark.table(released), "file_name").select(
        "file_name", "repaired_at", *ORDER_LANDING_COLUMNS[1:])
