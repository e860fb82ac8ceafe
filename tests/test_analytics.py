"""Approximate, graph and learned queries against exact or brute-force answers."""

from __future__ import annotations

import math
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import duckdb_rows
from tillroll.operators import learn
from tillroll.plans import analytics, duckdb_sql

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_customers_within_bounds(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    exact = dict(duckdb_rows(source_dir, """
        SELECT CASE WHEN len(string_split(order_date, '/')) >= 3 THEN string_split(order_date, '/')[3] END,
               COUNT(DISTINCT customer_id)
        FROM order_rows WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> '' GROUP BY 1"""))
    got = dict(tuple(r) for r in analytics.approx_customers_per_year(spark, source_dir).collect())
    assert set(got) == set(exact)
    for year, count in exact.items():
        if count <= 100:
            assert got[year] == count
        else:
            assert abs(got[year] - count) <= 0.05 * count


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_rank_error(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    values: dict = {}
    for category, profit in duckdb_rows(source_dir, "SELECT category, profit FROM (" + duckdb_sql.JOIN_PRODUCTS
                                        + ") WHERE profit IS NOT NULL"):
        values.setdefault(category, []).append(profit)
    got = analytics.approx_profit_quantiles_by_category(spark, source_dir).collect()
    assert {r.category for r in got} == set(values)
    for row in got:
        ordered = sorted(values[row.category])
        n = len(ordered)
        assert row.n == n
        assert row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_customers_thresholds(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    total = duckdb_rows(source_dir, "SELECT COUNT(*) FROM order_rows")[0][0]
    counts = dict(duckdb_rows(source_dir, """
        SELECT customer_id, COUNT(*) FROM order_rows
        WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> '' GROUP BY 1"""))
    got = {r.customer_id: r for r in analytics.approx_heavy_customers(spark, source_dir).collect()}
    for key, count in counts.items():
        if count >= 0.0105 * total:
            assert key in got
        if count < 0.0095 * total:
            assert key not in got
    for key, row in got.items():
        assert abs(row.approx_lines - counts[key]) <= 0.01 * counts[key]
        assert abs(row.share - row.approx_lines / total) < 1e-12


def _components(rows):
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners: dict = {}
    for key, email, phone in rows:
        if key is None or key.strip(" ") == "":
            continue
        parent.setdefault(key, key)
        if email is not None and email.strip(" ").lower() != "":
            owners.setdefault(("e", email.strip(" ").lower()), []).append(key)
        digits = re.sub(r"[^0-9]", "", phone) if phone is not None else ""
        if len(digits) >= 7:
            owners.setdefault(("p", digits), []).append(key)
    for keys in owners.values():
        for other in keys[1:]:
            union(keys[0], other)
    roots = {k: find(k) for k in parent}
    sizes: dict = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return sorted((k, r, sizes[r]) for k, r in roots.items())


@pytest.mark.parametrize("scale", SCALES)
def test_identity_clusters_match_union_find(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    expected = _components(duckdb_rows(source_dir, "SELECT customer_id, email, phone FROM customer_rows"))
    got = sorted(tuple(r) for r in analytics.customer_identity_clusters(spark, source_dir).collect())
    assert got == expected


def test_identity_clusters_chain_of_links(spark):
    # Made-up customers linked in a chain: A-B by email, B-C by phone, C-D by email in other case.
    rows = [("A", "x@e", "1"), ("B", " X@E", "555-0000-1"), ("C", "c@e", "5550000 1"),
            ("D", "C@E ", None), ("E", "", "12"), ("\t", None, None), (" ", "x@e", None)]
    frame = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    from tillroll.operators.graph import connected_components
    got = sorted(tuple(r) for r in connected_components(analytics.identity_memberships(frame)).collect())
    assert got == [("\t", "\t"), ("A", "A"), ("B", "A"), ("C", "A"), ("D", "A"), ("E", "E")]


def test_loss_classifier_quality(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    scored = analytics.loss_line_classifier(spark, source_dir)
    held_out = duckdb_rows(source_dir, """
        SELECT COUNT(*) FROM order_rows
        WHERE profit IS NOT NULL AND TRY_CAST(row_id AS BIGINT) % 5 = 0""")[0][0]
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("is_loss") == F.col("predicted_loss")).cast("double")).alias("acc")).first()
    assert row.n == held_out
    assert row.acc >= 0.95


def test_value_segments_cover_customers(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    got = analytics.customer_value_segments(spark, source_dir).collect()
    keys = [r.customer_id for r in got]
    assert len(keys) == len(set(keys)) > 0
    assert {r.segment for r in got} <= set(range(analytics.VALUE_SEGMENTS))
    means = {}
    for r in got:
        means.setdefault(r.segment, []).append(r.profit)
    ordered = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert ordered == sorted(ordered, reverse=True)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=60))
def test_components_match_union_find_on_random_graphs(spark, links):
    from tillroll.operators.graph import connected_components
    # Made-up customers: key k{n} with email e{a}@x and phone 555000{b}.
    rows = [(f"k{n:02d}", f"e{a}@x" if a else None, f"555000{b}" if b else None) for n, a, b in links]
    frame = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    got = sorted(tuple(r) for r in connected_components(analytics.identity_memberships(frame)).collect())
    expected = sorted((k, root) for k, root, _ in _components(rows))
    assert got == expected


def test_classifier_takes_a_text_feature_with_many_values(spark):
    from pyspark.sql import functions as F

    from tillroll.operators.learn import fit_classifier, predict
    rows = spark.range(400).select(F.format_string("k%d", F.col("id") % 100).alias("kind"), (F.col("id") % 7).alias("size"),
                                   (F.col("id") % 100 < 50).cast("int").alias("loss"))
    model = fit_classifier(rows, ["kind"], ["size"], "loss")
    assert predict(model, rows, ["size"]).where("prediction = loss").count() == 400


def test_equal_examples_count_once_with_their_number_as_weight(spark):
    rows = [("a", 1.0)] * 3 + [("a", 0.0)] + [(None, 1.0)] * 2
    got = learn.counted(spark.createDataFrame(rows, "kind string, label double"))
    assert sorted(map(tuple, got.collect()), key=str) == [("a", 0.0, 1.0), ("a", 1.0, 3.0), (None, 1.0, 2.0)]
