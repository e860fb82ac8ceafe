"""Upserts: latest update per key, merge into a base table, and what changed.

All three are grouped aggregates or key joins, so each key's updates meet in
one place without ordering the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_update(updates: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the row that is last by ``order`` (its ``order`` and ``values`` columns).

    Values are taken as given, NULLs included.  Planned as a grouped maximum,
    combined map-side before the shuffle.
    """
    order, values = list(order), list(values)
    last = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_last")
    return updates.groupBy(key).agg(last).select(
        key, *[F.col("_last").getField(c).alias(c) for c in order + values]
    )


def merge_latest(base: DataFrame, latest: DataFrame, key: str, values: Sequence[str], source: str,
                 source_name: str) -> DataFrame:
    """Base rows overwritten by their key's latest update; keys new to the base inserted.

    ``source`` names the column of ``latest`` identifying the update (kept as
    ``source_name``; NULL for keys never updated).
    """
    b = base.select(key, *[F.col(v).alias(f"_b_{v}") for v in values])
    merged = b.join(latest, key, "full_outer")
    updated = F.col(source).isNotNull()
    return merged.select(
        key,
        *[F.when(updated, F.col(v)).otherwise(F.col(f"_b_{v}")).alias(v) for v in values],
        F.col(source).alias(source_name),
    )


def change_log(base: DataFrame, merged: DataFrame, key: str, fields: Sequence[str], source: str) -> DataFrame:
    """One row per (key, field) an update changed: before, after and the winning source.

    Keys new to the base list every field with a NULL ``before``.
    """
    updated = merged.where(F.col(source).isNotNull())
    before = base.select(key, *[F.col(c).alias(f"_before_{c}") for c in fields], F.lit(True).alias("_known"))
    compared = updated.join(before, key, "left")
    changes = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"_before_{c}").alias("before"), F.col(c).alias("after"))
        for c in fields
    ])
    exploded = compared.select(key, source, "_known", F.explode(changes).alias("c"))
    return exploded.where(
        F.col("_known").isNull() | ~F.col("c.before").eqNullSafe(F.col("c.after"))
    ).select(key, "c.field", "c.before", "c.after", F.col(source).alias("source_file"))
