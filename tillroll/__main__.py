"""Command line: run the snapshot refresh or one ingest job over a source folder.

    python -m tillroll refresh SOURCE_DIR [--namespace retail] [--format parquet]
    python -m tillroll ingest-orders SOURCE_DIR
    python -m tillroll ingest-products SOURCE_DIR
    python -m tillroll ingest-workbooks SOURCE_DIR
    python -m tillroll fold-orders SOURCE_DIR [--namespace retail]

The Spark session comes from the environment (spark-submit or a local
default); ``spark.checkpoint.dir`` must name storage all executors reach.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from tillroll.plans import landing, snapshot, streams
from tillroll.sinks.tables import TableTarget
from tillroll.sources.snapshot import read_snapshot


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("command", choices=["refresh", "ingest-orders", "ingest-products", "ingest-workbooks", "fold-orders"])
    parser.add_argument("source_dir")
    parser.add_argument("--namespace", default="retail")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()
    target = TableTarget(namespace=args.namespace, format=args.format)
    if args.command == "refresh":
        run = snapshot.run_snapshot(spark, args.source_dir, target)
        snapshot.table_summary(spark, run.tables).show(truncate=False)
    elif args.command == "fold-orders":
        landing_ns = TableTarget(namespace=f"{args.namespace}_landing", format=args.format)
        table = streams.refresh_incrementally(
            spark, args.source_dir, read_snapshot(spark, args.source_dir, "order_files"), target, landing_ns
        )
        print(table)
    elif args.command == "ingest-orders":
        tables = landing.ingest_order_files(spark, read_snapshot(spark, args.source_dir, "order_files"), target)
        print(tables)
    elif args.command == "ingest-products":
        tables = landing.ingest_product_files(spark, read_snapshot(spark, args.source_dir, "product_files"), target)
        print(tables)
    else:
        tables = landing.ingest_customer_workbooks(
            spark, read_snapshot(spark, args.source_dir, "customer_workbooks"), target
        )
        print(tables)


if __name__ == "__main__":
    main()
