"""Continuous ingest of landed order files and a running profit by year.

The landing log (file_name, landed_at, body) is read as a file stream.  Each
file name is kept once with ``dropDuplicates`` whose state lives in the
checkpoint, so a redelivery arriving later adds nothing, across restarts too.
Good files' rows go to a Parquet folder through Spark's file sink, whose
metadata log makes a replayed micro-batch exactly-once; bad files go to a
quarantine folder the same way.  The running profit by year is a streaming
aggregation whose state also survives restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_total, round_money
from tillroll.functions.text import year_token
from tillroll.plans.landing import bad_order_bodies, order_rows_of
from tillroll.sources.snapshot import LANDED_FILES_SCHEMA


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one ingest stream: checkpoints and outputs."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def landed_files_stream(
    spark: SparkSession, folder: str, file_pattern: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landing log under ``folder`` as a stream of delivery rows, oldest files first."""
    reader = (spark.readStream.schema(LANDED_FILES_SCHEMA)
              .option("pathGlobFilter", file_pattern)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def first_deliveries(landed: DataFrame) -> DataFrame:
    """Each file name once, at its first arrival; the seen names are stream state."""
    return landed.dropDuplicates(["file_name"])


def start_order_ingest(landed: DataFrame, paths: StreamPaths, available_now: bool = True) -> list:
    """Start the two ingest queries (rows and quarantine); returns them running."""
    firsts = first_deliveries(landed)
    outputs = [
        ("rows", order_rows_of(firsts), paths.rows),
        ("quarantine", bad_order_bodies(firsts), paths.quarantine),
    ]
    queries = []
    for name, frame, path in outputs:
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", paths.checkpoint(name)))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def profit_by_year_updates(landed: DataFrame) -> DataFrame:
    """Running lines and exact profit per year token over first deliveries."""
    rows = order_rows_of(first_deliveries(landed))
    return rows.groupBy(year_token("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), money_total(round_money("profit")).alias("profit")
    )


def start_profit_by_year(landed: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep the running profit by year under ``path``, one complete result per batch.

    Each micro-batch appends its complete result tagged with the batch id; a
    replayed batch writes the same rows again, which readers drop.  The folder
    outlives the application, so the latest result stays readable after a
    restart that finds nothing new to process.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    writer = (profit_by_year_updates(landed).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_result(spark: SparkSession, path: str) -> DataFrame:
    """The most recent complete result written by :func:`start_profit_by_year`."""
    results = spark.read.parquet(path)
    latest = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == F.lit(latest)).drop("batch_id").distinct()
