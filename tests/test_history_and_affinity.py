"""Customer versions, profit as of a date, products bought together and own SQL reports, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows
from tests.landing_rules import dmy
from tillroll.operators.affinity import frequent_pairs
from tillroll.operators.history import as_of, last_start, versions
from tillroll.plans import analytics, duckdb_sql, history, landing
from tillroll.sinks.tables import TableTarget
from tillroll.sources.workbooks import decode_workbook

HISTORY = ["customer_id", "version", "customer_name", "country", "valid_from", "valid_to"]


def python_history(source_dir):
    """All versions, read from the tables with plain Python."""
    states = defaultdict(dict)
    for key, name, country in duckdb_rows(source_dir, duckdb_sql.CUSTOMER_DIMENSION):
        states[key][dt.datetime.min] = ("", 0, name, country)
    for path, modified, content in duckdb_rows(source_dir, "SELECT path, modified_at, content FROM customer_workbooks"):
        modified = modified.replace(tzinfo=None)
        for number, cells in decode_workbook(content) or []:
            if (cells[0] or "").strip(" "):
                new = (path, number, cells[1], cells[6])
                old = states[cells[0]].get(modified)
                states[cells[0]][modified] = max(old, new, key=lambda s: s[:2]) if old else new
    found = {}
    for key, dated in states.items():
        kept = []
        for since, (_, _, *values) in sorted(dated.items(), key=lambda item: item[0]):
            if not kept or kept[-1][1] != values:
                kept.append((since, values))
        found[key] = kept
    return found


def test_customer_history_and_profit_as_of(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.1")
    expected = python_history(source_dir)
    rows = []
    for key, kept in expected.items():
        for n, (since, (name, country)) in enumerate(kept):
            until = kept[n + 1][0] if n + 1 < len(kept) else None
            rows.append((key, n + 1, name, country, None if since == dt.datetime.min else since, until))
    assert max(map(len, expected.values())) > 2
    table = history.customer_history(spark, source_dir)
    assert table.columns == HISTORY
    assert Counter(map(tuple, table.collect())) == Counter(rows)
    folder = table.inputFiles()[0]
    assert history.customer_history(spark, source_dir).inputFiles()[0] == folder, "a rerun must write nothing"
    latest = {(k, kept[-1][1][0], kept[-1][1][1]) for k, kept in expected.items()}
    assert latest == {tuple(r)[:3] for r in landing.customer_upsert_merge(spark, source_dir).select("customer_id", "customer_name", "country").collect()}

    totals = defaultdict(lambda: [0, None])
    for key, date, profit in duckdb_rows(source_dir, "SELECT customer_id, order_date, profit FROM order_rows"):
        day = dmy(date)
        if day is None:
            continue
        kept = expected.get(key, [])
        at = dt.datetime(day.year, day.month, day.day)
        valid = [values[1] for since, values in kept if since <= at]
        total = totals[valid[-1] if valid else None, kept[-1][1][1] if kept else None]
        total[0] += 1
        if profit is not None:
            cents = Decimal(repr(profit)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            total[1] = cents + (total[1] or 0)
    got = history.country_profit_as_of(spark, source_dir).collect()
    assert_same_rows(map(tuple, got), [(*pair, n, None if p is None else float(p)) for pair, (n, p) in totals.items()])


def test_history_grows_step_by_step_and_takes_late_workbooks(spark, data_root):
    workbooks = spark.read.parquet(os.path.join(data_root, "sf0.1", "customer_workbooks.parquet")).orderBy("modified_at").limit(9)
    customers = spark.createDataFrame([("CU-00000001", "Made-up Name", None), ("new", "N", "X")], "customer_id string, customer_name string, country string")
    stepwise, at_once = (TableTarget(namespace=f"t_{uuid.uuid4().hex[:10]}") for _ in range(2))
    paths = [row.path for row in workbooks.collect()]
    for known, until in ((1, paths[5:]), (2, paths[2:]), (2, paths)):
        table = history.extend_history(spark, customers.limit(known), workbooks.where(workbooks.path.isin(until)), stepwise)
    whole = history.extend_history(spark, customers, workbooks, at_once)
    assert Counter(map(tuple, spark.table(table).collect())) == Counter(map(tuple, spark.table(whole).collect()))


def test_versions_and_as_of_on_odd_states(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    states = spark.createDataFrame([("a", None, 1, "x"), ("a", day[1], 1, "x"), ("a", day[2], 1, "y"), ("a", day[2], 2, None), ("a", day[3], 1, None),
                                    ("a", day[4], 1, "x"), ("b", day[4], 1, "z")], "k string, since timestamp, n int, v string")
    found = versions(states, "k", "since", ["v"], ["n"])
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 1, "x", None, day[2]), ("a", 2, None, day[2], day[4]),
                                                            ("a", 3, "x", day[4], None), ("b", 1, "z", day[4], None)]
    events = spark.createDataFrame([("a", day[0], 1), ("a", day[2], 2), ("a", day[7], 3), ("b", day[0], 4), ("b", day[4], 5), (None, day[0], 6),
                                    ("a", day[0], 1), ("c", day[0], 7)], "k string, at timestamp, v int")
    got = as_of(events.withColumnRenamed("v", "event"), found, "k", "at", "v").select("event", "then", "now").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "x", "x"), (1, "x", "x"), (2, None, "x"), (3, "x", "x"), (4, None, "z"), (5, "z", "z"),
                                                (6, None, None), (7, None, None)]


def test_profit_by_country_is_summed_between_version_starts(spark):
    # Made-up customers: a moves at a midnight and again within a day, b is unknown before its first version.
    given = [("a", None, "W"), ("a", "2024-01-05 00:00:00Z", "X"), ("a", "2024-01-09 00:00:00.000001Z", None), ("b", "1969-12-31 00:00:00Z", "Z")]
    versions_of = spark.createDataFrame(given, "customer_id string, since string, country string").select(
        "customer_id", F.col("since").cast("timestamp").alias("valid_from"), "country")
    lines = [("a", "4/1/2024", 1.005), ("a", "05/1/2024", 2.0), ("a", "9/1/2024", 4.0), ("a", "9/1/2024", 4.0), ("a", "10/1/2024", 8.0),
             ("a", "1/1/2030", None), ("b", "30/12/1969", 1.0), ("b", "31/12/1969", 2.0), ("b", "1/1/1970", 4.0), ("c", "5/1/2024", 1.0),
             (None, "5/1/2024", None), ("", "1/1/0001", 2.0), ("a", "31/2/2024", 99.0), ("a", "2024-01-05", 99.0), ("a", None, 99.0)]
    orders = spark.createDataFrame(lines, "customer_id string, order_date string, profit double")
    got = history.profit_by_country_then_and_now(orders, versions_of)
    assert_same_rows(map(tuple, got.collect()), [("W", None, 1, 1.01), ("X", None, 3, 10.0), (None, "Z", 1, 1.0), ("Z", "Z", 2, 6.0), (None, None, 5, 11.0)])
    ever = versions_of.where("valid_from IS NULL")
    assert_same_rows(map(tuple, history.profit_by_country_then_and_now(orders, ever).collect()), [("W", "W", 6, 19.01), (None, None, 6, 10.0)])

    # A year of days, but two starts: lines are shuffled by the start before them, not by their day.
    daily = spark.range(366).select(F.lit("a").alias("customer_id"), F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    starts = last_start(daily, versions_of.where("customer_id = 'a'"), "day", "at").groupBy("customer_id", "at").count()
    assert {tuple(r) for r in starts.select(F.unix_seconds("at") / 86_400, "count").collect()} == {(None, 4), (19_727.0, 5), (19_732.0, 357)}


def python_pairs(rows, least):
    baskets = defaultdict(set)
    for basket, item in rows:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    single = Counter(item for items in baskets.values() for item in items)
    pairs = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    return [(a, b, n, n / single[a], n / single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in pairs.items() if n >= least]


@pytest.mark.parametrize("block", [2, 256])
def test_frequent_pairs_equal_counting_all(spark, block):
    pick = random.Random(3)
    rows = [(pick.randint(0, 40), f"i{int(pick.expovariate(0.15))}") for _ in range(400)] + [(None, "i1"), (1, None), (7, "É"), (7, "é")]
    given = spark.createDataFrame(rows + rows[:50], "basket int, item string")
    assert_same_rows(map(tuple, frequent_pairs(given, "basket", "item", 3, block).collect()), python_pairs(rows, 3))


def test_a_basket_of_thousands_of_products_ends(spark):
    # Made up: one basket holds 3,000 products, and only a few of these meet again.
    large = spark.range(3000).selectExpr("'big' as basket", "concat('p', id) as item")
    again = spark.range(6000).selectExpr("concat('b', id % 3000, '-', id div 3000) as basket", "concat('p', id % 3000) as item")
    twice = spark.createDataFrame([(b, i) for b in ("x", "y") for i in ("p1", "p2")], "basket string, item string")
    got = frequent_pairs(large.union(again).union(twice), "basket", "item", 3).collect()
    assert [(r.item_a, r.item_b, r.baskets) for r in got] == [("p1", "p2", 3)]


def test_product_affinity(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.1")
    rows = duckdb_rows(source_dir, "SELECT order_id, product_id FROM order_rows WHERE trim(product_id, ' ') <> ''")
    got = analytics.product_affinity(spark, source_dir)
    assert got.columns == ["product_a", "product_b", "baskets", "confidence_ab", "confidence_ba", "lift"]
    expected = python_pairs(rows, 3)
    assert expected
    assert_same_rows(map(tuple, got.collect()), expected)
