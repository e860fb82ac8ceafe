"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All three run as ordinary partial aggregates, so each task sends one small
sketch per group through the shuffle whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets give about 0.8% relative standard error and
# count small groups exactly.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Estimated distinct ``value`` count per group, as double."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), HLL_LG_K))
    return df.groupBy(*keys).agg(estimate.cast("double").alias(name))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group: n and the values at ranks near ceil(q * n) for each q."""
    quantiles = F.percentile_approx(F.col(value), list(probabilities), QUANTILE_ACCURACY)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
    return grouped.select(
        *keys, "n", *[F.col("_q").getItem(i).alias(name) for i, name in enumerate(names)]
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float, keep: Column | None = None) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts and shares.

    One pass over ``df``: every key's rows are counted (combined map-side), the
    per-key counts are checkpointed, and the total comes from them.  ``keep``
    restricts which keys may be reported (all rows still count in the total).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("approx_lines")).checkpoint()
    total = counts.agg(F.sum("approx_lines")).first()[0] or 0.0
    share = F.col("approx_lines") / F.lit(float(total))
    reported = counts.where(share >= min_share)
    if keep is not None:
        reported = reported.where(keep)
    return reported.select(key, "approx_lines", share.alias("share"))
