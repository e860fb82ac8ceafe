"""Data-quality audits: key health, orphans, duplicates and spellings.

Each audit aggregates before it compares, so the shuffles carry one row per
distinct key (combined map-side) rather than one row per input line.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import date_format_class, is_blank, valid_key


def _key_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """One row per (input row, key column): key_column and key, from one scan."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("key_column"), F.col(c).cast("string").alias("key"))
        for c in key_columns
    ])
    return df.select(F.explode(pairs).alias("_pair")).select("_pair.key_column", "_pair.key")


def key_profile(df: DataFrame, source: str, key_columns: Sequence[str]) -> DataFrame:
    """Per key column: rows, NULL, blank and padded keys, distinct and repeated valid keys.

    blank = non-NULL and empty after trimming U+0020; padded = valid but not
    equal to its trimmed form; repeated = valid keys on more than one row.
    """
    per_key = _key_rows(df, key_columns).groupBy("key_column", "key").agg(
        F.count(F.lit(1)).alias("n")
    )
    key = F.col("key")
    valid = valid_key(key)
    n = F.col("n")
    return per_key.groupBy("key_column").agg(
        F.lit(source).alias("source"),
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(key.isNull(), n)), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(key.isNotNull() & is_blank(key), n)), F.lit(0)).alias("blank_keys"),
        F.coalesce(F.sum(F.when(valid & (key != F.trim(key)), n)), F.lit(0)).alias("padded_keys"),
        F.count(F.when(valid, True)).alias("distinct_valid"),
        F.count(F.when(valid & (n > 1), True)).alias("repeated_valid"),
    ).select("source", "key_column", "rows", "null_keys", "blank_keys", "padded_keys",
             "distinct_valid", "repeated_valid")


def orphan_keys(facts: DataFrame, references: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Valid fact keys matching no dimension key exactly, with their line counts.

    ``references`` maps kind -> (fact key column, dimension, dimension key).
    The facts are scanned once; line counts are taken per key before the
    anti-join, so the join sees one row per distinct key.
    """
    pairs = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("key_value"))
        for kind, (column, _, _) in references.items()
    ])
    lines = (
        facts.select(F.explode(pairs).alias("_pair"))
        .select("_pair.kind", "_pair.key_value")
        .where(valid_key("key_value"))
        .groupBy("kind", "key_value")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    known = reduce(DataFrame.unionByName, [
        dimension.select(F.lit(kind).alias("kind"), F.col(key).alias("key_value"))
        for kind, (_, dimension, key) in references.items()
    ])
    return lines.join(known, ["kind", "key_value"], "left_anti")


def duplicate_audit(
    rows: DataFrame, dimension: str, key: str, ranked: Sequence[str]
) -> DataFrame:
    """Keys with several rows: row count, distinct variants and the surviving name.

    ``ranked`` are the dimension's other columns in survivor order; the first
    is the name.  Variants compare whole projected rows with NULLs equal.
    """
    ranked = list(ranked)
    variants = rows.groupBy(key, *ranked).agg(F.count(F.lit(1)).alias("n"))
    winner = F.min(F.struct(*[F.col(c) for c in ranked]))
    audited = variants.groupBy(key).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        winner.getField(ranked[0]).alias("survivor_name"),
    )
    return audited.where(F.col("rows") > 1).select(
        F.lit(dimension).alias("dimension"), F.col(key).alias("key"), "rows", "variants", "survivor_name"
    )


#: Whole rows compared in one task, about.
ROWS_PER_TASK = 250_000


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Groups of identical rows (NULLs equal) with more than one member.

    Nearly every row is a group of its own, so combining rows before they are
    shuffled would only fill memory.  The number of tasks follows the number of
    rows, which keeps what each must hold the same on larger tables.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    dealt = df.repartition(max(1, math.ceil(df.count() / ROWS_PER_TASK)), *columns)
    return (dealt.groupBy(*columns)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def format_profile(df: DataFrame, value: str, entity: str, classify: Column | None = None) -> DataFrame:
    """Lines and distinct non-NULL ``entity`` values per spelling class of ``value``."""
    cls = classify if classify is not None else date_format_class(value)
    return df.groupBy(cls.alias("format")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct(entity).alias("orders")
    )
