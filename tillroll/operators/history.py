"""Values with periods of validity, and looking them up as of a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(states: DataFrame, key: str, since: str, values: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Turn dated states into versions: <key>, version (from 1), <values>, valid_from and valid_to.

    Of a key's states with the same ``since`` the last by ``order`` counts.  A
    NULL ``since`` means since ever.  A state equal to the one before (NULL equals
    NULL) starts no version; returning to an older value does.  valid_to is the
    next version's start, NULL for the latest.  Equal dates are combined before
    the shuffle, so a key meets its own distinct dates only.
    """
    last = F.max(F.struct(*order, *values)).alias("_last")
    dated = states.groupBy(key, F.col(since).alias("valid_from")).agg(last).select(
        key, "valid_from", *[F.col("_last").getField(v).alias(v) for v in values])
    in_time = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    same = F.lag(F.lit(True), 1, False).over(in_time)
    for value in values:
        same = same & F.lag(value).over(in_time).eqNullSafe(F.col(value))
    changed = dated.withColumn("_same", same).where(~F.col("_same"))
    return changed.select(key, F.row_number().over(in_time).alias("version"), *values, "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"))


def as_of(events: DataFrame, history: DataFrame, key: str, at: str, value: str, then: str = "then", now: str = "now") -> DataFrame:
    """``events`` with the ``value`` that their key had at the time ``at``, and the one it has in its latest version.

    ``history`` has <key>, valid_from and ``value``; a version counts from its
    very start.  Both columns are NULL for keys without history, ``then`` also
    before the first version.  A NULL time is before all dated versions.  Events
    and versions of a key pass by in one sorted stream that carries the last
    value along, so no pairs are formed.  Sum up events of a time and key first
    where a key has very many of them.
    """
    columns = [F.col(f"`{c}`") for c in events.columns if c != key]
    # A struct around the value tells "NULL as of then" from "no version yet".
    carried = F.struct(F.col(value).alias("v"))
    stream = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*columns).alias("_event"),
                           F.lit(None).cast(f"struct<v:{history.schema[value].dataType.simpleString()}>").alias("_value"))
    stream = stream.unionByName(history.select(
        F.col(key).alias("_key"), F.col("valid_from").alias("_at"),
        F.lit(None).cast(stream.schema["_event"].dataType).alias("_event"), carried.alias("_value")))
    in_time = Window.partitionBy("_key").orderBy(F.asc_nulls_first("_at"), F.col("_event").isNotNull())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_of_key = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (stream.withColumns({"_then": F.last("_value", True).over(so_far), "_now": F.last("_value", True).over(all_of_key)})
            .where(F.col("_event").isNotNull())
            .select(*[F.col("_key").alias(c) if c == key else F.col("_event").getField(c).alias(c) for c in events.columns],
                    F.col("_then.v").alias(then), F.col("_now.v").alias(now)))


def last_start(events: DataFrame, history: DataFrame, day: str, name: str) -> DataFrame:
    """``events`` with their ``day`` replaced by ``name``, the last midnight by then at which a version had newly started.

    Every key has the same value at both midnights (in UTC), so events can be
    summed per key and ``name`` before :func:`as_of`: far fewer groups than days
    where versions start on some days only.  NULL before the first start.  Days
    are looked up in a calendar from the first start to the last, which has one
    row a day however many keys, versions and events there are.
    """
    micros, a_day = F.unix_micros("valid_from"), 86_400_000_000
    midnight = ((micros + F.pmod(-micros, F.lit(a_day))) / a_day).cast("int")
    starts = sorted(row[0] for row in history.where("valid_from IS NOT NULL").select(midnight).distinct().collect())
    if not starts:
        return events.drop(day).withColumn(name, F.lit(None).cast("timestamp"))
    periods = events.sparkSession.createDataFrame(zip(starts, [*starts[1:], starts[-1] + 1]), "start int, next int")
    calendar = periods.select(F.explode(F.sequence("start", F.col("next") - 1)).alias("_day"),
                              F.timestamp_seconds(F.col("start") * F.lit(86_400).cast("long")).alias(name))
    # All days from the last start on are alike.
    looked_up = events.withColumn("_day", F.least(F.unix_date(day), F.lit(starts[-1]))).drop(day)
    return looked_up.join(F.broadcast(calendar), "_day", "left").drop("_day")
