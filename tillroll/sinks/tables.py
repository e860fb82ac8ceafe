"""Catalog tables: atomic per-table replacement, reading by name and layer publishing.

Without a transactional table format a plain ``saveAsTable(mode="overwrite")``
deletes the old files before writing the new ones, so a failed write leaves no
table at all.  Here every write goes to a fresh folder first; only when it has
fully succeeded is the table created there or re-pointed to it, so readers see
either the complete old rows or the complete new rows.  A new session over the
same storage can rerun without cleanup because no write reuses a folder.
Superseded folders stay in place for readers that still hold them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sinks.storage import new_version_name, note_made, shared_folder


class SchemaChangedError(ValueError):
    """The frame's columns differ from the existing table's."""


@dataclass(frozen=True)
class TableTarget:
    """Where a layer's tables go: catalog, namespace (schema) and file format."""

    namespace: str = "retail"
    catalog: str = "spark_catalog"
    format: str = "parquet"
    root: str | None = None

    def name(self, table: str) -> str:
        return f"{self.catalog}.{self.namespace}.{table}"


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def _storage_root(spark: SparkSession, root: str | None) -> str:
    return (root or f"{shared_folder(spark)}/tables").rstrip("/")


def ensure_namespace(spark: SparkSession, target: TableTarget) -> None:
    """Create the target namespace if missing, stored under the table root."""
    location = f"{_storage_root(spark, target.root)}/{target.catalog}/{target.namespace}.db"
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quoted(target.catalog + '.' + target.namespace)} "
        f"LOCATION '{location}'"
    )


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    root: str | None = None,
    replace_schema: bool = False,
    before_switch: Callable[[str], None] | None = None,
) -> str:
    """Create or replace table ``name`` (catalog.schema.table) with ``df``'s rows.

    Atomic per table: the rows are written to a new folder and the table is
    pointed there only after the write succeeded.  A frame whose columns
    differ from the existing table's is rejected unless ``replace_schema``.
    ``before_switch`` is called with the new folder after the rows are
    written and before the table points there, to store state that must
    switch together with the rows (in a ``_``-prefixed subfolder, which table
    reads skip).  Returns the folder now holding the table.
    """
    parts = name.split(".")
    if len(parts) != 3:
        raise ValueError(f"table name must have three parts, got {name!r}")
    exists = spark.catalog.tableExists(name)
    if exists and fmt != "delta" and spark.catalog.getTable(name).tableType != "EXTERNAL":
        # Re-pointing or dropping a managed table would hand its files to the
        # catalog's own lifecycle; only tables over their own folders are replaced.
        raise ValueError(f"{name} is a managed table; replace only tables written by replace_table")
    if exists and not replace_schema and _shape(spark.table(name).schema) != _shape(df.schema):
        raise SchemaChangedError(f"{name}: {df.schema.simpleString()} differs from the table")
    if fmt == "delta":
        # Delta commits an overwrite atomically in its own log.
        (df.write.format("delta").mode("overwrite")
         .option("overwriteSchema", str(replace_schema).lower()).saveAsTable(name))
        return name
    base = _storage_root(spark, root)
    location = f"{base}/{parts[0]}/{parts[1]}/{parts[2]}/{new_version_name()}"
    note_made(spark, location)
    df.write.format(fmt).mode("errorifexists").save(location)
    if before_switch is not None:
        before_switch(location)
    point_table(spark, name, location, df.schema, fmt)
    return location


def point_table(spark: SparkSession, name: str, location: str, schema: StructType, fmt: str = "parquet") -> None:
    """Make table ``name`` read the folder ``location``, whose rows have ``schema``; creates a missing table."""
    quoted = _quoted(name)
    exists = spark.catalog.tableExists(name)
    if exists and _shape(spark.table(name).schema) == _shape(schema):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        if exists:
            # Dropping an external table keeps its files; the new one is
            # created right after, over the folder just written.
            spark.sql(f"DROP TABLE {quoted}")
        try:
            spark.sql(f"CREATE TABLE {quoted} USING {fmt} LOCATION '{location}'")
        except AnalysisException:
            if not spark.catalog.tableExists(name):
                raise
            # Another writer created the table meanwhile: point it here instead.
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a table currently reads from."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a published table by its three-part name; a missing table fails."""
    return spark.table(name)


# Table name of each entity in each layer; an entity lacks layers not listed.
LAYER_TABLES: dict[str, dict[str, str]] = {
    "products": {"raw": "products_raw", "enriched": "products_enriched"},
    "customers": {"raw": "customers_raw", "enriched": "customers_enriched"},
    "orders": {"raw": "orders_raw", "enriched": "orders_custom_enriched"},
    "year_cat_sub_cat_cust": {"aggregate": "year_cat_sub_cat_cust_aggregate"},
}
LAYERS = ("raw", "enriched", "aggregate")


def table_name(entity: str, layer: str) -> str | None:
    """Table of ``entity`` in ``layer``; None when the entity lacks that layer."""
    if entity not in LAYER_TABLES:
        raise ValueError(f"unknown entity {entity!r}; known: {sorted(LAYER_TABLES)}")
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; known: {list(LAYERS)}")
    return LAYER_TABLES[entity].get(layer)


def publish_layer(
    spark: SparkSession,
    frames: Mapping[str, DataFrame],
    layer: str,
    target: TableTarget = TableTarget(),
    concurrent: bool = True,
) -> dict[str, str]:
    """Replace one table per entity having ``layer``.

    Entities without the layer are skipped; an unknown entity or layer fails
    before anything is written.  The tables of one layer are independent, so
    by default their writes run as concurrent Spark jobs (small tables then
    share the cluster instead of queueing); each replacement stays atomic and
    the first failure is raised once every write has finished.  Returns
    entity -> qualified table name.
    """
    names = {entity: table_name(entity, layer) for entity in frames}
    ensure_namespace(spark, target)
    jobs = {
        entity: (frame, target.name(names[entity]))
        for entity, frame in frames.items() if names[entity] is not None
    }

    def write(item: tuple[DataFrame, str]) -> str:
        frame, qualified = item
        replace_table(spark, frame, qualified, fmt=target.format, root=target.root)
        return qualified

    if not concurrent or len(jobs) < 2:
        return {entity: write(item) for entity, item in jobs.items()}
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {entity: pool.submit(write, item) for entity, item in jobs.items()}
        wait(futures.values())
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {entity: future.result() for entity, future in futures.items()}


def row_counts(spark: SparkSession, written: Mapping[str, str]) -> DataFrame:
    """One row per written table: entity, table_name and its rows as read back."""
    parts = [
        spark.table(name).agg(
            F.lit(entity).alias("entity"),
            F.lit(name.split(".")[-1]).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for entity, name in written.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def append_table(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet",
                 root: str | None = None) -> None:
    """Append ``df``'s rows to table ``name``, creating it on first use.

    Columns are matched by name.  Spark's commit protocol publishes the new
    files only when the whole write succeeded.
    """
    if not spark.catalog.tableExists(name):
        replace_table(spark, df, name, fmt=fmt, root=root)
        return
    columns = spark.table(name).columns
    if sorted(c.lower() for c in columns) != sorted(c.lower() for c in df.columns):
        raise SchemaChangedError(f"{name}: columns {df.columns} differ from {columns}")
    df.select(*columns).write.insertInto(name)
    spark.catalog.refreshTable(name)
