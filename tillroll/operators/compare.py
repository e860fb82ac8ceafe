"""Comparing two versions of a table as bags of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _row_digests(df: DataFrame) -> list[Column]:
    """Two independent 64-bit digests of a row, in halves; a NULL differs from every value, -0.0 equals 0.0."""
    parts: list[Column] = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, DoubleType | FloatType):
            value = F.when(value == 0, F.lit(0).cast(field.dataType)).otherwise(value)
        parts += [value.isNull(), value]
    digests = [F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)]
    return [half for d in digests for half in (F.shiftrightunsigned(d, 32), d.bitwiseAND(F.lit(0xFFFFFFFF)))]


def changed_keys(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose rows differ between two versions with the same columns.

    Returns the keys, change ('added', 'removed' or 'changed'), rows_before and
    rows_after.  Rows count as often as they occur and their order does not
    matter; NULL is a key value of its own.  Rows are replaced by digests whose
    sums cancel out for equal bags, combined before the shuffle, so only keys
    and sums move, however wide the rows are or however many share a key.
    """
    sides = [
        df.select(*keys, F.lit(sign).alias("_side"), *[(half * sign).alias(f"_d{i}") for i, half in enumerate(_row_digests(df))])
        for df, sign in ((before, -1), (after, 1))
    ]
    compared = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.count(F.when(F.col("_side") < 0, True)).alias("rows_before"),
        F.count(F.when(F.col("_side") > 0, True)).alias("rows_after"),
        *[F.sum(f"_d{i}").alias(f"_d{i}") for i in range(4)],
    )
    change = (F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
              .when(F.greatest(*[F.abs(f"_d{i}") for i in range(4)]) > 0, "changed"))
    return compared.select(*keys, change.alias("change"), "rows_before", "rows_after").where("change IS NOT NULL")
