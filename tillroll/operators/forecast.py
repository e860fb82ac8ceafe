"""Monthly forecasts per group from a level and damped seasonal factors."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight of the newest year in the level; each year before weighs half as much as the one after it.
NEWEST_YEAR = 0.5


def next_year(amounts: np.ndarray) -> np.ndarray:
    """The twelve amounts that follow a gapless series of monthly amounts.

    The level is a smoothed yearly mean.  Each calendar month's factor is its
    mean share of its year, drawn toward 1 by as much of the differences between
    months as the scatter between years explains: without a real season the
    forecast is flat, and a single year shows none.  Never negative.
    """
    years = amounts[len(amounts) % 12:].reshape(-1, 12)
    if not len(years):
        return np.full(12, max(amounts.mean(), 0.0))
    means = years.mean(1)
    level = means[0]
    for mean in means[1:]:
        level += NEWEST_YEAR * (mean - level)
    factor = np.ones(12)
    sold = years[means > 0] / means[means > 0, None]
    if len(sold) > 1:
        share = sold.mean(0)
        spread, noise = share.var(), sold.var(0, ddof=1).mean() / len(sold)
        if spread > noise:
            factor += (1 - noise / spread) * (share - 1)
    return np.maximum(level * factor, 0.0)


def forecast_year(monthly: DataFrame, group: str, month: str, amount: str, start: dt.date) -> DataFrame:
    """Forecast the 12 months from ``start`` for every group with a month before it.

    ``monthly`` has one row per group and month (its first day); months between
    without a row count as 0.  Only months before ``start`` are used.  Returns
    <group>, month and forecast; a NULL group is a group of its own.
    """
    first = start.year * 12 + start.month - 1

    def extend(rows: pd.DataFrame) -> pd.DataFrame:
        at = (rows["at"] - rows["at"].min()).to_numpy()
        amounts = np.zeros(first - int(rows["at"].min()))
        amounts[at] = rows["amount"].to_numpy()
        months = [dt.date(n // 12, n % 12 + 1, 1) for n in range(first, first + 12)]
        return pd.DataFrame({"group": [rows["group"].iloc[0]] * 12, "month": months, "forecast": next_year(amounts)})

    at = F.year(month) * 12 + F.month(month) - 1
    known = monthly.select(F.col(group).alias("group"), at.alias("at"), F.coalesce(F.col(amount).cast("double"), F.lit(0.0)).alias("amount"))
    kind = monthly.schema[group].dataType.simpleString()
    grown = known.where(F.col("at") < first).groupBy("group").applyInPandas(extend, f"`group` {kind}, month date, forecast double")
    return grown.withColumnRenamed("group", group)


# Functions of this module run inside Python workers; ship them by value so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
