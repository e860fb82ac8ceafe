"""Streaming and incremental queries, each a function of (spark, source_dir).

The landing log of ``source_dir`` is treated as the folder where delivery
logs land.  Checkpoints and outputs live under the session's shared folder,
keyed by ``source_dir``: running a query again resumes from its checkpoint,
so files already processed are not processed twice.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_total
from tillroll.plans import retail
from tillroll.plans.landing import ORDER_LANDING_COLUMNS, ingest_order_files, landing_target
from tillroll.plans.snapshot import publish_aggregate, publish_enriched, publish_raw
from tillroll.sinks.storage import ensure_checkpoint_dir, shared_folder
from tillroll.sinks.tables import TableTarget, append_table, ensure_namespace, replace_table, table_location
from tillroll.sources import snapshot
from tillroll.streaming import orders as order_stream

ORDER_LOG = "order_files.parquet"
# Part of every stream folder name: bump it when a stream's output changes, so
# that a new version never resumes from a checkpoint written for another.
STREAM_LAYOUT = "v1"


def _key(source_dir: str) -> str:
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def stream_paths(spark: SparkSession, source_dir: str) -> order_stream.StreamPaths:
    return order_stream.StreamPaths(f"{shared_folder(spark)}/streams/{STREAM_LAYOUT}/{_key(source_dir)}/orders")


def landed_order_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-file log of ``source_dir`` as a stream, be it one file or a folder of part files.

    Only a path with a pattern may name a single file, so the name stands in braces.
    """
    return order_stream.landed_files_stream(spark, f"{source_dir.rstrip('/')}/{{{ORDER_LOG}}}")


def register_folder_table(spark: SparkSession, name: str, folder: str) -> None:
    """Expose a streaming file-sink folder as a catalog table (reads honor the sink's log)."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def order_files_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the continuous order-file ingest until the landed files are consumed; its rows.

    The stream's outputs are exposed as the tables orders_stream_landing and
    orders_stream_quarantine of the source folder's landing namespace.
    """
    paths = stream_paths(spark, source_dir)
    landed = landed_order_files(spark, source_dir)
    for query in order_stream.start_order_ingest(landed, paths):
        query.awaitTermination()
    target = landing_target(source_dir)
    ensure_namespace(spark, target)
    register_folder_table(spark, target.name("orders_stream_landing"), paths.rows)
    register_folder_table(spark, target.name("orders_stream_quarantine"), paths.quarantine)
    return spark.table(target.name("orders_stream_landing")).select(*ORDER_LANDING_COLUMNS)


def streaming_profit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the running profit-by-year stream over the landed files; its current table."""
    paths = stream_paths(spark, source_dir)
    # The results and the checkpoint that produced them share one folder.
    running = f"{paths.root}/profit_by_year_running"
    landed = landed_order_files(spark, source_dir)
    order_stream.start_profit_by_year(landed, f"{running}/results", f"{running}/checkpoint").awaitTermination()
    return order_stream.latest_result(spark, f"{running}/results")


FOLD_STATE = "_fold_state"


def fold_state(spark: SparkSession, aggregate: str) -> DataFrame | None:
    """Files folded into the stored aggregate (file_name, last_batch), or None if none yet.

    The state lives beside the aggregate's rows, in the folder the table reads
    from, so it always describes exactly the aggregate that readers see.
    """
    folder = f"{table_location(spark, aggregate)}/{FOLD_STATE}"
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def enrich(spark: SparkSession, orders: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Standardized order lines as enriched orders, against the stored dimensions."""
    return retail.star_join(
        retail.order_facts(orders),
        spark.table(tables["customers_enriched"]),
        spark.table(tables["products_enriched"]),
    )


def fold_new_orders(
    spark: SparkSession, new_orders: DataFrame, new_files: DataFrame, state: DataFrame | None,
    tables: dict[str, str], target: TableTarget,
) -> None:
    """Fold standardized new order lines into the aggregate, then append them enriched.

    The new lines are enriched against the stored dimensions; their partial
    aggregate is added to the stored aggregate group by group (exact decimal
    sums), so the facts already folded are not read again.  The new aggregate
    and the updated fold state switch in one step; the enriched append
    follows and is completed by the next run if it did not happen.
    """
    enriched = enrich(spark, new_orders, tables).checkpoint(eager=True)
    delta = retail.profit_aggregate(enriched)
    aggregate = tables["year_cat_sub_cat_cust_aggregate"]
    folded = (spark.table(aggregate).unionByName(delta)
              .groupBy(*retail.AGGREGATE_KEYS)
              .agg(money_total("total_profit").alias("total_profit"))).checkpoint(eager=True)
    marked = new_files.select("file_name", F.lit(True).alias("last_batch"))
    if state is not None:
        marked = state.select("file_name", F.lit(False).alias("last_batch")).unionByName(marked)
    marked = marked.checkpoint(eager=True)

    def store_state(location: str) -> None:
        marked.write.mode("errorifexists").parquet(f"{location}/{FOLD_STATE}")

    replace_table(spark, folded, aggregate, fmt=target.format, root=target.root, before_switch=store_state)
    append_table(spark, enriched, tables["orders_custom_enriched"], fmt=target.format, root=target.root)


def complete_last_append(spark: SparkSession, landed_rows: DataFrame, state: DataFrame,
                         tables: dict[str, str], target: TableTarget) -> None:
    """Append the last folded batch's enriched rows if a stop prevented it.

    The enriched table must hold the raw order lines plus every folded file's
    lines; it may lack exactly the last batch's lines, which are then added.
    Any other difference is reported, not guessed at.
    """
    folded_rows = landed_rows.join(state.select("file_name"), "file_name", "left_semi")
    last_rows = landed_rows.join(state.where("last_batch").select("file_name"), "file_name", "left_semi")
    expected = spark.table(tables["orders_raw"]).count() + folded_rows.count()
    present = spark.table(tables["orders_custom_enriched"]).count()
    if present == expected:
        return
    if present == expected - last_rows.count():
        append_table(spark, enrich(spark, retail.standardize_orders(last_rows), tables),
                     tables["orders_custom_enriched"], fmt=target.format, root=target.root)
        return
    raise RuntimeError(
        f"{tables['orders_custom_enriched']} holds {present} rows, expected {expected}; repair it before folding"
    )


def refresh_incrementally(
    spark: SparkSession, source_dir: str, landed: DataFrame, target: TableTarget, landing: TableTarget
) -> str:
    """Fold newly landed order files into the published layers; returns the aggregate table.

    The first call publishes the snapshot layers of ``source_dir`` into
    ``target``; every call ingests ``landed`` (new files only) into the
    ``landing`` tables and folds the files not folded before.  A run stopped
    at any point can be rerun: the fold state switches with the aggregate,
    and a missing enriched append of the last batch is completed first.
    """
    ensure_namespace(spark, target)
    ensure_checkpoint_dir(spark)
    names = {t: target.name(t) for t in (
        "orders_raw", "customers_enriched", "products_enriched", "orders_custom_enriched",
        "year_cat_sub_cat_cust_aggregate")}
    aggregate = names["year_cat_sub_cat_cust_aggregate"]
    if not spark.catalog.tableExists(aggregate):
        raw = publish_raw(spark, source_dir, target)
        enriched = publish_enriched(spark, raw, target)
        publish_aggregate(spark, enriched, target)
    ingested = ingest_order_files(spark, landed, landing)
    landed_rows = spark.table(ingested["rows"])
    state = fold_state(spark, aggregate)
    if state is not None:
        complete_last_append(spark, landed_rows, state, names, target)
        landed_rows = landed_rows.join(state.select("file_name"), "file_name", "left_anti")
    rows = landed_rows.checkpoint(eager=True)
    if not rows.isEmpty():
        fold_new_orders(spark, retail.standardize_orders(rows), rows.select("file_name").distinct(), state,
                        names, target)
    return aggregate


def orders_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit aggregate after folding newly landed order files into the published layers.

    The first run publishes the snapshot layers; every run then ingests new
    order files and folds only the files not folded before.
    """
    table = refresh_incrementally(
        spark, source_dir, snapshot.read_snapshot(spark, source_dir, "order_files"),
        TableTarget(namespace=f"incremental_{_key(source_dir)}"), landing_target(source_dir),
    )
    return spark.table(table)
