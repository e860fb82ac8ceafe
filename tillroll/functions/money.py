"""Money expressions.

Line profits are rounded to cents with halves away from zero, and totals are
summed as exact decimals so that the result does not depend on how rows are
spread over partitions (a double sum can drift by half a cent once the order
of additions changes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = 2
# Precision used for one line's amount; larger values (and NaN or infinity)
# are summed as doubles beside the exact part so that they are never lost.
LINE_DECIMAL = "decimal(18,2)"


def _as_column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def round_money(value: str | Column, digits: int = CENTS) -> Column:
    """Round to ``digits`` places, halves away from zero.

    Spark rounds a double through its shortest decimal text, so 1.005 becomes
    1.01 and -1.005 becomes -1.01.  NULL stays NULL and NaN stays NaN.
    """
    return F.round(_as_column(value), digits)


def money_total(value: str | Column, digits: int = CENTS) -> Column:
    """Aggregate: exact sum of amounts, rounded to ``digits`` places, as double.

    Each amount is taken as a decimal (rounded half up to cents if it has more
    places), summed exactly and converted back.  Amounts that do not fit the
    decimal (NaN, infinities, values beyond 10^16) go into a separate double
    sum, so NaN still propagates.  NULL amounts are skipped and an all-NULL
    group gives NULL.  Works as a partial aggregate, so hot groups are combined
    map-side before the shuffle.
    """
    amount = _as_column(value)
    exact = amount.try_cast(LINE_DECIMAL)
    exact_sum = F.sum(exact).cast("double")
    spill_sum = F.sum(F.when(exact.isNull(), amount))
    return F.round(F.coalesce(exact_sum + spill_sum, exact_sum, spill_sum), digits)


def money_parts(value: str | Column, prefix: str) -> list[Column]:
    """Aggregates of a partial money total: ``{prefix}_exact`` and ``{prefix}_spill``.

    Use to total in two steps (for example per key before a join, then per
    report group after it) without losing exactness: feed the parts to
    :func:`merge_money_parts`.  Amounts are taken as decimals exactly as in
    :func:`money_total`.
    """
    amount = _as_column(value)
    exact = amount.try_cast(LINE_DECIMAL)
    return [
        F.sum(exact).alias(f"{prefix}_exact"),
        F.sum(F.when(exact.isNull(), amount)).alias(f"{prefix}_spill"),
    ]


def merge_money_parts(prefix: str, digits: int = CENTS) -> Column:
    """Aggregate: the rounded total of partial totals made by :func:`money_parts`."""
    exact_sum = F.sum(F.col(f"{prefix}_exact")).cast("double")
    spill_sum = F.sum(F.col(f"{prefix}_spill"))
    return F.round(F.coalesce(exact_sum + spill_sum, exact_sum, spill_sum), digits)
