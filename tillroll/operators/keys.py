"""Key operators: valid-key filter and deterministic first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import valid_key


def filter_valid_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is NULL, empty or only U+0020 spaces.

    The key is kept as stored: ' A' and 'A' stay different, and a tab or a
    no-break space is a valid key.
    """
    # The test for NULL is part of the rule already, but alone it can be pushed into the scan.
    return df.where(F.col(f"`{key}`").isNotNull() & valid_key(key))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the smallest by ``order``, NULL first.

    Ties go to the smallest ``tie_break`` columns (by default every remaining
    column, in column order), NULL first, comparing text in binary order.  The
    result does not depend on the input order or partitioning and applying it
    twice changes nothing.  NULL keys form one group.

    Planned as a grouped minimum of a struct rather than a ranking window: the
    minimum combines map-side before the shuffle, so a key holding a large
    share of the rows costs one row per task instead of one sorted group.
    """
    keys = list(keys)
    order = list(order)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c not in order]
    ranked = order + [c for c in tie_break if c not in order]
    others = [c for c in df.columns if c not in keys and c not in ranked]
    if others:
        raise ValueError(f"columns {others} are neither keys nor ranked columns")
    winner = F.min(F.struct(*[F.col(f"`{c}`").alias(c) for c in ranked])).alias("_winner")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(
        *[F.col(f"`{c}`") if c in keys else F.col("_winner").getField(c).alias(c) for c in df.columns]
    )
