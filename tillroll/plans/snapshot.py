"""The full snapshot refresh: three sources, seven tables, four SQL reports.

Layers are published in order and each later layer is built from the tables
just written, read back from storage, so each source is scanned once and the
lineage is cut between layers.  Every table is replaced atomically
(see :mod:`tillroll.sinks.tables`); a failing stage raises and leaves every
table with its previous complete contents.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_total
from tillroll.operators.aggregates import preview
from tillroll.plans import retail
from tillroll.sinks.tables import TableTarget, publish_layer
from tillroll.sources import snapshot

log = logging.getLogger(__name__)

SQL_FOLDER = Path(__file__).with_name("sql")
PREVIEW_ROWS = 50


@dataclass
class SnapshotRun:
    """Tables published by a run (short name -> qualified name) and its reports."""

    tables: dict[str, str] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)


STANDARD_FORM = {
    "products": retail.standardize_products,
    "customers": retail.standardize_customers,
    "orders": retail.standardize_orders,
}


def publish_raw(spark: SparkSession, source_dir: str, target: TableTarget) -> dict[str, str]:
    """Read the three extracts with declared schemas and publish them renamed."""
    return publish_raw_frames(spark, snapshot.extracts(spark, source_dir), target)


def publish_raw_frames(spark: SparkSession, sources: Mapping[str, DataFrame], target: TableTarget) -> dict[str, str]:
    """Publish products, customers and orders from any source under their standard names."""
    return publish_layer(spark, {entity: STANDARD_FORM[entity](frame) for entity, frame in sources.items()}, "raw", target)


def publish_enriched(spark: SparkSession, raw: dict[str, str], target: TableTarget) -> dict[str, str]:
    """Build and publish both dimensions, then the enriched orders over them."""
    dimensions = {
        "products": retail.product_dimension(spark.table(raw["products"])),
        "customers": retail.customer_dimension(spark.table(raw["customers"])),
    }
    written = publish_layer(spark, dimensions, "enriched", target)
    enriched = retail.star_join(retail.order_facts(spark.table(raw["orders"])), spark.table(written["customers"]),
                                spark.table(written["products"]), stored=True)
    written.update(publish_layer(spark, {"orders": enriched}, "enriched", target))
    return written


def publish_aggregate(spark: SparkSession, enriched: dict[str, str], target: TableTarget) -> dict[str, str]:
    """Sum the stored enriched orders into the aggregate table."""
    aggregate = retail.profit_aggregate(spark.table(enriched["orders"]))
    return publish_layer(spark, {"year_cat_sub_cat_cust": aggregate}, "aggregate", target)


def report_sql(name: str) -> str:
    """Text of one report statement; it reads the table named by :aggregate."""
    return (SQL_FOLDER / f"{name}.sql").read_text()


def sql_reports(spark: SparkSession, aggregate_table: str) -> dict[str, DataFrame]:
    """The four profit reports, in run order, over the stored aggregate table."""
    return {
        name: spark.sql(report_sql(name), args={"aggregate": aggregate_table})
        for name, _ in retail.REPORTS
    }


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Reports stacked with a report label; key columns a report lacks are NULL."""
    columns = ["year", "category", "customer_name"]
    parts = [
        frame.select(
            F.lit(name).alias("report"),
            *[(F.col(c) if c in frame.columns else F.lit(None).cast("string")).alias(c) for c in columns],
            "profit",
        )
        for name, frame in reports.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_snapshot(
    spark: SparkSession,
    source_dir: str,
    target: TableTarget = TableTarget(),
    show_reports: bool = True,
) -> SnapshotRun:
    """The full refresh over the extracts stored in ``source_dir``; see :func:`run_refresh`."""
    return run_refresh(spark, snapshot.extracts(spark, source_dir), target, show_reports)


def run_refresh(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    target: TableTarget = TableTarget(),
    show_reports: bool = True,
) -> SnapshotRun:
    """Publish raw, enriched and aggregate tables, then run the four reports.

    ``sources`` holds the frames of products, customers and orders, whatever
    they were read from.  With ``show_reports`` each report's first rows
    (ordered by its keys) are computed and logged, as an operator would look
    at them after a run.
    """
    run = SnapshotRun()
    raw = publish_raw_frames(spark, sources, target)
    enriched = publish_enriched(spark, raw, target)
    aggregate = publish_aggregate(spark, enriched, target)
    for layer in (raw, enriched, aggregate):
        for qualified in layer.values():
            run.tables[qualified.split(".")[-1]] = qualified
    run.reports = sql_reports(spark, aggregate["year_cat_sub_cat_cust"])
    if show_reports:
        for name, rows in report_previews(run.reports).items():
            log.info("report %s: first %d rows %s", name, len(rows), rows)
    return run


def report_previews(reports: dict[str, DataFrame], n: int = PREVIEW_ROWS) -> dict[str, list]:
    """The first ``n`` rows of each report by its keys, NULL first, in one Spark job."""
    keys = dict(retail.REPORTS)
    parts = [
        preview(frame, keys[name], n).select(
            F.lit(name).alias("report"),
            F.to_json(F.struct(*[F.col(c) for c in frame.columns]), {"ignoreNullFields": "false"}).alias("row"),
            F.monotonically_increasing_id().alias("position"),
        )
        for name, frame in reports.items()
    ]
    rows = reduce(DataFrame.unionByName, parts).collect()
    previews: dict[str, list] = {name: [] for name in reports}
    for row in sorted(rows, key=lambda r: r.position):
        previews[row.report].append(row.row)
    return previews


def table_summary(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Per table as read back: table_name, row_count and exact profit_total.

    profit_total sums the profit (or total_profit) column to the cent and is
    NULL for tables without one.
    """
    return frame_summary({short: spark.table(qualified) for short, qualified in tables.items()})


def frame_summary(frames: Mapping[str, DataFrame]) -> DataFrame:
    """What :func:`table_summary` returns, over frames by table name."""
    parts = []
    for short, frame in frames.items():
        measure = next((c for c in ("profit", "total_profit") if c in frame.columns), None)
        total = money_total(measure) if measure else F.lit(None).cast("double")
        parts.append(frame.agg(
            F.lit(short).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            total.alias("profit_total"),
        ))
    return reduce(DataFrame.unionByName, parts)
