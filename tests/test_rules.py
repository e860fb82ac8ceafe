"""Edge rules of the operators on small hand-built rows."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.money import merge_money_parts, money_parts, money_total, round_money
from tillroll.functions.text import is_blank, strip_line_breaks_expr, valid_key, year_token
from tillroll.operators.columns import standardize, strip_line_breaks
from tillroll.operators.keys import first_per_key
from tillroll.plans import retail


def test_round_money_halves_away_from_zero(spark):
    values = [1.005, -1.005, 0.285, -0.001, 20.34567, 2.675, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_money("x")).collect()]
    assert got[:6] == [1.01, -1.01, 0.29, 0.0, 20.35, 2.68]
    assert got[6] is None and math.isnan(got[7])


def test_per_line_rounding_comes_before_the_sum(spark):
    df = spark.createDataFrame([(0.004,), (0.004,), (0.004,)], "x double")
    assert df.agg(money_total(round_money("x"))).first()[0] == 0.0


def test_money_total_nulls_nan_and_large(spark):
    def total(values):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        return df.agg(money_total("x")).first()[0]

    assert total([None, None]) is None
    assert total([1.5, None]) == 1.5
    assert math.isnan(total([1.0, float("nan")]))
    assert total([1e17, 1.25]) == 1e17 + 1.25
    assert total([0.1] * 10) == 1.0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=40))
def test_money_total_is_exact(spark, cents):
    values = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    expected = float(sum(Decimal(repr(v)) for v in values).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert df.agg(money_total("x")).first()[0] == expected
    two_step = (df.withColumn("g", F.col("x") > 0).groupBy("g").agg(*money_parts("x", "p"))
                .agg(merge_money_parts("p")).first()[0])
    assert two_step == expected


def test_year_token_cases(spark):
    cases = [("1/2/2020", "2020"), ("1/2/20", "20"), ("1/2/2020 10:01", "2020 10:01"), ("1/2/", ""),
             ("2020/01/02", "02"), ("31/2/2020", "2020"), ("2020-01-02", None), ("", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    assert [r[0] for r in df.select(year_token("d")).collect()] == [e for _, e in cases]


def test_blank_keys_only_ordinary_spaces(spark):
    keys = [None, "", "  ", " A ", "\t", " ", "A"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [(r[0], r[1]) for r in df.select(is_blank("k"), valid_key("k")).collect()]
    assert got == [(True, False)] * 3 + [(False, True)] * 4


def test_survivor_null_name_wins_and_binary_order(spark):
    rows = [("K", "a", "x"), ("K", "B", "y"), ("K", None, "z"), ("J", "a", "x"), ("J", "B", "y")]
    df = spark.createDataFrame(rows, "id string, name string, other string")
    got = {r.id: (r.name, r.other) for r in first_per_key(df, ["id"], ["name"]).collect()}
    assert got == {"K": (None, "z"), "J": ("B", "y")}


def test_survivor_ties_are_deterministic_under_repartitioning(spark):
    rows = [("K", "same", f"cat{i % 7}", f"sub{i % 3}") for i in range(60)]
    df = spark.createDataFrame(rows, "product_id string, product_name string, category string, sub_category string")
    results = set()
    for parts in (1, 3, 11):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        results.add(tuple(first_per_key(shuffled, ["product_id"], ["product_name", "category", "sub_category"]).first()))
    assert results == {("K", "same", "cat0", "sub0")}
    once = first_per_key(df, ["product_id"], ["product_name"])
    assert sorted(map(tuple, first_per_key(once, ["product_id"], ["product_name"]).collect())) == \
        sorted(map(tuple, once.collect()))


def test_dimension_keeps_padded_and_tab_keys(spark):
    # Made-up product rows with padded, tab, blank, NULL and empty keys.
    rows = [(" A", "n1", "c", "s"), ("A", "n2", "c", "s"), ("\t", "n3", "c", "s"), ("  ", "n4", "c", "s"),
            (None, "n5", "c", "s"), ("", "n6", "c", "s")]
    df = spark.createDataFrame(rows, "product_id string, product_name string, category string, sub_category string")
    assert sorted(r.product_id for r in retail.product_dimension(df).collect()) == ["\t", " A", "A"]


def test_star_join_keeps_every_line(spark):
    # Made-up order lines: unknown, NULL and padded keys, and a repeated line.
    facts = spark.createDataFrame(
        [("O1", "1/2/2020", "C1", "P1", 1, 1.0, 0.0, 1.234), ("O1", "1/2/2020", "C1", "P1", 1, 1.0, 0.0, 1.234),
         ("O2", "1/2/2020", "CX", None, 1, 1.0, 0.0, 2.0), ("O3", "1/2/2020", " C1", "P1", 1, 1.0, 0.0, None)],
        "order_id string, order_date string, customer_id string, product_id string, quantity int, "
        "price double, discount double, profit double",
    ).withColumn("row_id", F.lit("1")).withColumn("ship_date", F.lit(None).cast("string")) \
     .withColumn("ship_mode", F.lit(None).cast("string"))
    customers = spark.createDataFrame([("C1", "Ann", "X")], "customer_id string, customer_name string, country string")
    products = spark.createDataFrame([("P1", "Pen", "Office", "Pens")],
                                     "product_id string, product_name string, category string, sub_category string")
    star = retail.star_join(retail.order_facts(facts), customers, products)
    rows = star.orderBy("order_id", "customer_id").collect()
    assert len(rows) == 4
    assert [r.customer_name for r in rows] == ["Ann", "Ann", None, None]
    assert [r.category for r in rows] == ["Office", "Office", None, "Office"]
    assert rows[0].profit == 1.23 and rows[0].year == "2020"


def test_aggregate_merges_namesakes_and_keeps_null_group(spark):
    # Made-up enriched lines: two lines of one name, two other names, two nameless lines.
    rows = [("2025", "c", "s", "Ann", 100.0), ("2025", "c", "s", "Ann", 50.0),
            ("2024", "c", "s", "Bo", 200.0), ("2024", "c", "s", "Cy", 130.0),
            ("2024", "c", "s", None, None), ("2024", "c", "s", None, None)]
    df = spark.createDataFrame(rows, "year string, category string, sub_category string, "
                                     "customer_name string, profit double")
    got = {(r.year, r.customer_name): r.total_profit for r in retail.profit_aggregate(df).collect()}
    assert got == {("2025", "Ann"): 150.0, ("2024", "Bo"): 200.0, ("2024", "Cy"): 130.0, ("2024", None): None}


def test_standardize_binds_loosely_and_rejects_missing(spark):
    df = spark.createDataFrame([("p", "c", "s", "n", "st", 1.0, "x")],
                               "`Product Id` string, Category string, `Sub-Category` string, "
                               "`Product Name` string, State string, `Price per product` double, Extra string")
    out = retail.standardize_products(df)
    assert out.columns == retail.PRODUCT_COLUMNS and out.first()[0] == "p"
    with pytest.raises(ValueError):
        standardize(df, ["customer_id"])


def test_strip_line_breaks_is_idempotent(spark):
    df = spark.createDataFrame([("a\r\nb", 1), ("\n\r", 2), (None, 3), ("tab\tand sep ", 4)], "t string, n int")
    once = strip_line_breaks(df)
    assert [r.t for r in once.collect()] == ["ab", "", None, "tab\tand sep "]
    assert once.collect() == strip_line_breaks(once).collect()
    assert df.select(strip_line_breaks_expr("t")).collect() == once.select("t").collect()


def test_rollup_levels_tell_null_values_from_subtotals(spark):
    from tillroll.operators.aggregates import rollup_levels
    rows = [("2020", "A", 1.0), ("2020", None, 2.0), ("2021", "A", None), (None, "B", 4.0)]
    df = spark.createDataFrame(rows, "year string, category string, profit double")
    got = sorted((tuple(r) for r in rollup_levels(df, ["year", "category"], "profit").collect()),
                 key=lambda r: (r[0], repr(r[1:])))
    assert got == sorted([
        (2, "2020", "A", 1, 1.0), (2, "2020", None, 1, 2.0), (2, "2021", "A", 1, None), (2, None, "B", 1, 4.0),
        (1, "2020", None, 2, 3.0), (1, "2021", None, 1, None), (1, None, None, 1, 4.0),
        (0, None, None, 4, 7.0),
    ], key=lambda r: (r[0], repr(r[1:])))


_names = st.one_of(st.none(), st.sampled_from(["a", "B", "Zed", "ava", "é", "王", " a", "a ", ""]))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["K1", "K2", None]), _names, _names, _names), min_size=1, max_size=30))
def test_first_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id string, name string, c1 string, c2 string")

    def rank(row):
        return tuple((value is not None, value or "") for value in row[1:])

    expected = {}
    for row in rows:
        if row[0] not in expected or rank(row) < rank(expected[row[0]]):
            expected[row[0]] = row
    got = first_per_key(df.repartition(3), ["id"], ["name"])
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected.values(), key=repr)


def test_customer_projection_keeps_every_row(spark):
    from tillroll.operators.columns import project
    # Made-up customer rows, one repeated and one without a key.
    rows = [("C1", "Ann", "a@x", "X"), ("C1", "Ann", "a@x", "X"), (None, "Bo", None, "Y")]
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, email string, country string")
    out = project(df, retail.CUSTOMER_DIMENSION_COLUMNS)
    assert out.columns == ["customer_id", "customer_name", "country"] and out.count() == 3
