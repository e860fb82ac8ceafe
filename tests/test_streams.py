"""Streaming ingest across restarts, and the incremental fold of landed orders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import landing_rules as ref
from tests.conftest import assert_same_rows
from tillroll.plans import duckdb_sql, landing, streams
from tillroll.streaming import orders as order_stream


def test_stream_ingest_survives_restart_and_ignores_redelivery(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    log = spark.read.parquet(f"{source_dir}/order_files.parquet").orderBy("landed_at").collect()
    folder = tempfile.mkdtemp(prefix="landing-")
    paths = order_stream.StreamPaths(tempfile.mkdtemp(prefix="stream-"))
    schema = "file_name string, landed_at timestamp, body string"
    half = len(log) // 2
    # Wave one lands the first half; the stream runs and stops.
    spark.createDataFrame(log[:half], schema).coalesce(1).write.parquet(f"{folder}/wave1")
    for q in order_stream.start_order_ingest(order_stream.landed_files_stream(spark, f"{folder}/*"), paths):
        q.awaitTermination()
    first = spark.read.parquet(paths.rows).count()
    # Wave two lands the rest plus a redelivery of the first file; the stream restarts.
    spark.createDataFrame(log[half:] + log[:1], schema).coalesce(1).write.parquet(f"{folder}/wave2")
    for q in order_stream.start_order_ingest(order_stream.landed_files_stream(spark, f"{folder}/*"), paths):
        q.awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(paths.rows).select(*landing.ORDER_LANDING_COLUMNS).collect()]
    expected = ref.order_rows(ref.earliest([(r.file_name, r.landed_at, r.body) for r in log]))
    assert 0 < first <= len(got)
    assert_same_rows(got, expected)


def test_incremental_refresh_equals_full_aggregate(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    got = [tuple(r) for r in streams.orders_incremental_refresh(spark, source_dir).collect()]
    again = [tuple(r) for r in streams.orders_incremental_refresh(spark, source_dir).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    con = duckdb.connect()
    files = ref.earliest(con.execute(
        f"SELECT file_name, landed_at, body FROM read_parquet('{source_dir}/order_files.parquet')").fetchall())
    landed = pd.DataFrame(
        [r[1:] for r in ref.order_rows(files)],
        columns=["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                 "product_id", "quantity", "price", "discount", "profit"],
    ).astype({"quantity": "Int32", "price": "float64", "discount": "float64", "profit": "float64"})
    con.register("landed", landed)
    con.execute(f"CREATE VIEW order_rows AS SELECT * FROM read_parquet('{source_dir}/order_rows.parquet') "
                "UNION ALL SELECT * FROM landed")
    for table in ("product_rows", "customer_rows"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    expected = [tuple(r) for r in con.execute(duckdb_sql.PROFIT_AGGREGATE).fetchall()]
    assert_same_rows(got, expected)


def test_streaming_profit_by_year_matches_ingested_rows(spark, data_root):
    source_dir = os.path.join(data_root, "odd")
    got = [tuple(r) for r in streams.streaming_profit_by_year(spark, source_dir).collect()]
    rows = [tuple(r) for r in streams.order_files_stream_ingest(spark, source_dir).collect()]
    con = duckdb.connect()
    frame = pd.DataFrame([(r[3], r[11]) for r in rows], columns=["order_date", "profit"])
    con.register("ingested", frame)
    expected = con.execute("""
        SELECT CASE WHEN len(string_split(order_date, '/')) >= 3 THEN string_split(order_date, '/')[3] END AS year,
               COUNT(*) AS lines,
               CAST(SUM(ROUND(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38, 18)), 2)) AS DOUBLE) AS profit
        FROM ingested GROUP BY 1""").fetchall()
    assert_same_rows(got, [tuple(r) for r in expected])


def _log_of_two_part_files(spark):
    """A made-up landing log stored as a folder of two part files; a file that comes again is in both."""
    folder = tempfile.mkdtemp(prefix="parts-")
    body = '[{"Row ID": "%s", "Order Date": "3/4/2021", "Profit": %s}]'
    parts = [[("a.json", 1, body % ("1", 2.5)), ("b.json", 2, "no array")],
             [("a.json", 3, body % ("1", 2.5)), ("c.json", 4, body % ("2", 4.25))]]
    for rows in parts:
        (spark.createDataFrame(rows, "file_name string, landed_at long, body string")
         .withColumn("landed_at", F.timestamp_seconds("landed_at")).coalesce(1)
         .write.mode("append").parquet(f"{folder}/order_files.parquet"))
    return folder


def test_stream_ingest_reads_a_log_of_several_part_files(spark):
    got = streams.order_files_stream_ingest(spark, _log_of_two_part_files(spark))
    assert sorted((r.file_name, r.row_id, r.profit) for r in got.collect()) == [("a.json", "1", 2.5), ("c.json", "2", 4.25)]


def test_running_profit_reads_a_log_of_several_part_files(spark):
    got = streams.streaming_profit_by_year(spark, _log_of_two_part_files(spark))
    assert [tuple(r) for r in got.collect()] == [("2021", 2, 6.75)]


def _full_aggregate_with_landed(source_dir, files):
    con = duckdb.connect()
    landed = pd.DataFrame(
        [r[1:] for r in ref.order_rows(files)],
        columns=["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                 "product_id", "quantity", "price", "discount", "profit"],
    ).astype({"quantity": "Int32", "price": "float64", "discount": "float64", "profit": "float64"})
    con.register("landed", landed)
    con.execute(f"CREATE VIEW order_rows AS SELECT * FROM read_parquet('{source_dir}/order_rows.parquet') "
                "UNION ALL SELECT * FROM landed")
    for table in ("product_rows", "customer_rows"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return [tuple(r) for r in con.execute(duckdb_sql.PROFIT_AGGREGATE).fetchall()]


def test_incremental_refresh_in_two_waves(spark, data_root):
    import uuid

    from tillroll.sinks.tables import TableTarget
    source_dir = os.path.join(data_root, "odd")
    log = spark.read.parquet(f"{source_dir}/order_files.parquet")
    names = sorted(r.file_name for r in log.select("file_name").distinct().collect())
    first_wave = log.where(log.file_name.isin(names[: len(names) // 2]))
    tag = uuid.uuid4().hex[:8]
    target, landing_ns = TableTarget(namespace=f"inc_{tag}"), TableTarget(namespace=f"land_{tag}")
    streams.refresh_incrementally(spark, source_dir, first_wave, target, landing_ns)
    table = streams.refresh_incrementally(spark, source_dir, log, target, landing_ns)
    again = streams.refresh_incrementally(spark, source_dir, log, target, landing_ns)
    assert table == again
    con = duckdb.connect()
    files = ref.earliest(con.execute(
        f"SELECT file_name, landed_at, body FROM read_parquet('{source_dir}/order_files.parquet')").fetchall())
    assert_same_rows([tuple(r) for r in spark.table(table).collect()], _full_aggregate_with_landed(source_dir, files))


def test_running_profit_by_year_across_restarts(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    log = spark.read.parquet(f"{source_dir}/order_files.parquet").orderBy("landed_at").collect()
    folder = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="running-")
    schema = "file_name string, landed_at timestamp, body string"
    half = len(log) // 2
    for wave, rows in enumerate((log[:half], log[half:] + log[:1])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/wave{wave}")
        landed = order_stream.landed_files_stream(spark, f"{folder}/*")
        order_stream.start_profit_by_year(landed, f"{root}/results", f"{root}/checkpoint").awaitTermination()
    got = [tuple(r) for r in order_stream.latest_result(spark, f"{root}/results").collect()]
    rows = ref.order_rows(ref.earliest([(r.file_name, r.landed_at, r.body) for r in log]))
    con = duckdb.connect()
    con.register("ingested", pd.DataFrame([(r[3], r[11]) for r in rows], columns=["order_date", "profit"]))
    expected = con.execute("""
        SELECT CASE WHEN len(string_split(order_date, '/')) >= 3 THEN string_split(order_date, '/')[3] END,
               COUNT(*), CAST(SUM(ROUND(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38, 18)), 2)) AS DOUBLE)
        FROM ingested GROUP BY 1""").fetchall()
    assert_same_rows(got, [tuple(r) for r in expected])


def test_stream_output_table_ignores_files_outside_the_sink_log(spark, data_root):
    import glob
    import shutil
    import uuid

    from tillroll.plans.streams import register_folder_table
    from tillroll.sinks.tables import TableTarget, ensure_namespace
    paths = order_stream.StreamPaths(tempfile.mkdtemp(prefix="sink-"))
    landed = order_stream.landed_files_stream(spark, os.path.join(data_root, "sf0.01"), "order_files.parquet")
    for q in order_stream.start_order_ingest(landed, paths):
        q.awaitTermination()
    committed = spark.read.parquet(paths.rows).count()
    # A data file left by a failed batch: present in the folder, absent from the sink log.
    part = sorted(glob.glob(f"{paths.rows}/part-*.parquet"))[0]
    shutil.copy(part, f"{paths.rows}/part-99999-left-over.snappy.parquet")
    target = TableTarget(namespace=f"s_{uuid.uuid4().hex[:8]}")
    ensure_namespace(spark, target)
    register_folder_table(spark, target.name("rows"), paths.rows)
    assert spark.read.parquet(paths.rows).count() == committed
    assert spark.table(target.name("rows")).count() == committed


def _fold_targets():
    import uuid

    from tillroll.sinks.tables import TableTarget
    tag = uuid.uuid4().hex[:8]
    return TableTarget(namespace=f"inc_{tag}"), TableTarget(namespace=f"land_{tag}")


def _expected_enriched_rows(spark, source_dir):
    con = duckdb.connect()
    files = ref.earliest(con.execute(
        f"SELECT file_name, landed_at, body FROM read_parquet('{source_dir}/order_files.parquet')").fetchall())
    landed = len(ref.order_rows(files))
    raw = con.execute(f"SELECT COUNT(*) FROM read_parquet('{source_dir}/order_rows.parquet')").fetchone()[0]
    return files, raw + landed


def _stop_once(monkeypatch, name, when):
    real = getattr(streams, name)
    calls = {"n": 0}

    def stopping(*args, **kwargs):
        if when(args, kwargs) and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(streams, name, stopping)


def test_fold_stopped_before_the_enriched_append_is_completed_on_rerun(spark, data_root, monkeypatch):
    source_dir = os.path.join(data_root, "odd")
    log = spark.read.parquet(f"{source_dir}/order_files.parquet")
    target, landing_ns = _fold_targets()
    streams.refresh_incrementally(spark, source_dir, log.limit(0), target, landing_ns)
    _stop_once(monkeypatch, "append_table", lambda a, k: a[2].endswith("orders_custom_enriched"))
    with pytest.raises(RuntimeError):
        streams.refresh_incrementally(spark, source_dir, log, target, landing_ns)
    monkeypatch.undo()
    table = streams.refresh_incrementally(spark, source_dir, log, target, landing_ns)
    files, expected_rows = _expected_enriched_rows(spark, source_dir)
    assert spark.table(target.name("orders_custom_enriched")).count() == expected_rows
    assert_same_rows([tuple(r) for r in spark.table(table).collect()], _full_aggregate_with_landed(source_dir, files))


def test_fold_stopped_before_the_aggregate_switch_is_redone_on_rerun(spark, data_root, monkeypatch):
    source_dir = os.path.join(data_root, "odd")
    log = spark.read.parquet(f"{source_dir}/order_files.parquet")
    target, landing_ns = _fold_targets()
    streams.refresh_incrementally(spark, source_dir, log.limit(0), target, landing_ns)
    _stop_once(monkeypatch, "replace_table", lambda a, k: True)
    with pytest.raises(RuntimeError):
        streams.refresh_incrementally(spark, source_dir, log, target, landing_ns)
    monkeypatch.undo()
    table = streams.refresh_incrementally(spark, source_dir, log, target, landing_ns)
    again = streams.refresh_incrementally(spark, source_dir, log, target, landing_ns)
    assert table == again
    files, expected_rows = _expected_enriched_rows(spark, source_dir)
    assert spark.table(target.name("orders_custom_enriched")).count() == expected_rows
    assert_same_rows([tuple(r) for r in spark.table(table).collect()], _full_aggregate_with_landed(source_dir, files))
