"""Random shards of equal row counts by a two-pass external shuffle.

Pass one scatters the records uniformly over buckets with a seeded hash; the
number of buckets follows the data, so one bucket always fits in a task.  Pass
two shuffles each bucket by Fisher-Yates and lays the buckets end to end; the
shards are equal cuts of that order.  Buckets reach their tasks in that order
too, so the shards are written without moving the records again.  All random choices are seeded hashes, so
a task that runs again after a lost executor repeats its choices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a bucket on average, and bytes of its records.
BUCKET_ROWS = 1000
BUCKET_BYTES = 32 << 20


def _fisher_yates(length: Column, bucket: Column, seed: int) -> Column:
    """The numbers 0 to length - 1 in random order, by the inside-out Fisher-Yates shuffle."""

    def step(order: Column, i: Column) -> Column:
        j = F.pmod(F.xxhash64(F.lit(seed), bucket, i), i + 1).cast("int")
        swapped = F.concat(F.slice(order, F.lit(1), j), F.array(i),
                           F.slice(order, j + 2, F.greatest(i - j - 1, F.lit(0))), F.slice(order, j + 1, F.lit(1)))
        return F.when(j == i, F.concat(order, F.array(i))).otherwise(swapped)

    return F.aggregate(F.sequence(F.lit(0), length - 1), F.array().cast("array<int>"), step)


def shuffle_into_shards(records: DataFrame, shards: int, seed: int = 0, size_col: str | Column | None = None,
                        bucket_rows: int = BUCKET_ROWS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``records`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    The shards' row counts differ by one at most.  Where rows fall depends on
    ``seed`` and the rows' values alone.  ``size_col`` is a column with each
    record's bytes, to keep buckets of large records small.  Records should
    differ in some column: equal rows meet in one bucket.  NULLs are values
    like any other; an empty table gives an empty result.  Columns named
    ``shard`` or ``slot`` are replaced.  Partitions follow each other in the
    order of the shards and slots.
    """
    records = records.drop("shard", "slot")
    size = F.lit(0) if size_col is None else F.coalesce(F.sum(size_col), F.lit(0))
    rows, stored = records.agg(F.count(F.lit(1)), size).first()
    buckets = max(1, math.ceil(rows / bucket_rows), math.ceil(stored / bucket_bytes))
    tasks = max(math.ceil(stored / bucket_bytes), min(buckets, int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    record = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    scatter = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in records.columns])
    filled = (records.select(F.pmod(scatter, F.lit(buckets)).alias("bucket"), F.struct(scatter.alias("h"), record.alias("r")).alias("item"))
              .repartitionByRange(tasks, "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("item")).alias("items")))
    first = (records.select(F.pmod(scatter, F.lit(buckets)).alias("bucket")).groupBy("bucket").count()
             .select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("before")))
    shuffled = (filled.withColumn("order", _fisher_yates(F.size("items"), F.col("bucket"), seed))
                .join(F.broadcast(first), "bucket")
                .select("before", F.posexplode(F.transform("order", lambda i: F.get("items", i)["r"])).alias("at", "r")))
    placed = shuffled.select("r.*", (F.col("before") + F.col("at")).alias("__place"))
    # Shard s holds the places from ceil(s * rows / shards) on; whole numbers only, so no place is rounded.
    shard = F.expr(f"(__place * {shards}L) div {max(rows, 1)}L")
    start = F.expr(f"(shard * {rows}L + {shards - 1}L) div {shards}L")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("__place") - start)
            .withColumn("shard", F.col("shard").cast("int")).drop("__place"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write what ``shuffle_into_shards`` returns under ``path``, one folder ``shard=<n>`` for each shard with rows.

    A shard's files, in the order of their names, hold its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").mode("errorifexists").parquet(path)
