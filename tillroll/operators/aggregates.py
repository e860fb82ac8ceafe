"""Grouping operators: exact money summaries, subtotals, rankings and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_total


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    name: str,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Exact money total of ``measure`` per ``keys`` group, as column ``name``.

    NULL key values form groups of their own; text keys compare exactly.
    ``extra`` adds further aggregate columns after the total.
    """
    return df.groupBy(*keys).agg(money_total(measure).alias(name), *extra)


def rollup_levels(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Totals at every prefix of ``keys``, from all keys down to a grand total.

    Output columns: ``level`` (number of keys grouped on), the keys (NULL
    where rolled up), ``lines`` and ``profit``.  A NULL key value inside a
    level is its own group, told apart from a rolled-up NULL by ``level``.
    One aggregation with grouping sets, so the input is scanned once.
    """
    keys = list(keys)
    grouped = df.rollup(*keys).agg(
        F.grouping_id(*keys).alias("_gid"),
        F.count(F.lit(1)).alias("lines"),
        money_total(measure).alias("profit"),
    )
    # grouping_id sets one bit per rolled-up key; rollup only drops suffixes.
    level = F.lit(len(keys)) - F.bit_count(F.col("_gid"))
    return grouped.select(
        level.cast("int").alias("level"), *keys, "lines", "profit"
    )


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    score: str,
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows whose rank within their group is at most ``n``, ties included.

    rank = 1 + number of rows in the group with a strictly greater score.
    The rank filter lets Spark cut each group to its top rows on both sides
    of the shuffle.
    """
    window = Window.partitionBy(*groups).orderBy(F.col(score).desc())
    ranked = df.withColumn(rank_name, F.rank().over(window).cast("int"))
    return ranked.where(F.col(rank_name) <= n)


def preview(df: DataFrame, order: Sequence[str], n: int = 50) -> DataFrame:
    """The first ``n`` rows ordered by ``order`` ascending, NULL first.

    Planned as a top-k (each task keeps its best ``n``), not a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
