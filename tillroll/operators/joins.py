"""Joins of facts to dimensions, with a checked broadcast."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sinks.storage import ensure_checkpoint_dir

# A dimension is broadcast to every task only when it is measured to be below
# this many bytes of text and this many rows; otherwise it is sort-merge
# joined, with the facts' hot keys salted (see attach).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
BROADCAST_MAX_ROWS = 2_000_000


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Row count and approximate payload bytes of ``df`` (one aggregate job)."""
    widths = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0))
        for f in df.schema.fields
    ]
    payload = sum(widths[1:], widths[0]) + F.lit(8 * len(widths)) if widths else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(payload).alias("bytes")).first()
    return int(row["n"] or 0), int(row["bytes"] or 0)


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES,
                   max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` is small enough to ship whole to every task."""
    rows, size = measured_size(df)
    return rows <= max_rows and size <= max_bytes


# By default a fact key is hot when it holds at least this share of all lines;
# at most 1 / HOT_SHARE keys can qualify, so the list of hot keys is small by proof.
HOT_SHARE = 0.01
# Each hot key's lines are spread over this many join partitions.
SALT_BUCKETS = 32
# No more keys than this are told apart as hot, whatever the number of partitions.
MAX_HOT_KEYS = 5_000


def hot_keys(facts: DataFrame, key: str, min_share: float = HOT_SHARE) -> list:
    """Non-NULL values of ``key`` holding at least ``min_share`` of the rows.

    One aggregation over the key column (combined map-side); the per-key
    counts are checkpointed and the total is taken from them.  At most
    ``1 / min_share`` values are returned.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    heavy = counts.where(F.col(key).isNotNull() & (F.col("_n") >= F.lit(min_share * total)))
    return [row[0] for row in heavy.select(key).collect()]


@dataclass(frozen=True)
class JoinPlan:
    """How every fact line meets a dimension: broadcast, or sort-merge joined with hot keys salted.

    ``hot`` lists the hot keys by the number of salts that each needs, and
    ``buckets`` is the number of salts for lines with a NULL key.
    """

    dimension: DataFrame
    broadcast: bool
    hot: Mapping[int, Sequence] | None = None
    buckets: int = SALT_BUCKETS


def plan_join(facts: DataFrame, dimension: DataFrame, key: str, stored: bool = False) -> JoinPlan:
    """Measure a dimension and, if it is too big to broadcast, find the facts' hot keys.

    The dimension is stored first, so that measuring and joining don't work it
    out twice; ``stored`` says that it is a table already.  A key is hot if it
    holds more lines than an even partition of the join would; it gets as many
    salts as keep each below half of that.
    """
    spark = facts.sparkSession
    ensure_checkpoint_dir(spark)
    if not stored:
        dimension = dimension.checkpoint()
    if fits_broadcast(dimension):
        return JoinPlan(dimension, True)
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    even = max(1.0, total / min(partitions, MAX_HOT_KEYS))
    hot: dict[int, list] = {}
    for row in counts.where(F.col(key).isNotNull() & (F.col("_n") >= even)).collect():
        # Powers of two, so that there are few different numbers of salts.
        hot.setdefault(1 << math.ceil(math.log2(2 * row["_n"] / even)), []).append(row[key])
    return JoinPlan(dimension, False, hot, max(SALT_BUCKETS, 2 * partitions))


def attach(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    columns: Sequence[str],
    renamed: dict[str, str] | None = None,
    broadcast: bool | None = None,
    hot: Sequence | Mapping[int, Sequence] | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Left-join ``columns`` of a one-row-per-key ``dimension`` onto every fact row.

    Keys match exactly; NULL, blank and unknown keys get NULL attributes and
    no fact row is dropped or repeated (the dimension has unique keys).

    ``broadcast`` True ships the dimension to every task (the caller has
    checked its size, for example with :func:`fits_broadcast`); False asks
    for a sort-merge join (the caller measured it too big); None leaves the
    choice to Spark, which broadcasts only below its size threshold
    (estimated when planning, measured from the shuffled dimension by
    adaptive execution).  Sort-merge joins split skewed partitions, such as
    the one holding NULL or very frequent keys, under adaptive execution.

    ``hot`` (with a sort-merge join) lists very frequent keys, for example
    from :func:`hot_keys`, or by their number of salts from :func:`plan_join`.
    Their lines, and lines with a NULL key even if the list is empty, are
    spread over ``buckets`` salted partitions and only those keys' dimension
    rows are copied, so no task receives a whole hot key even without adaptive
    execution.
    """
    renamed = renamed or {}
    right = dimension.select(
        F.col(key).alias("_dim_key"),
        *[F.col(c).alias(renamed.get(c, c)) for c in columns],
    )
    if broadcast is True:
        right = F.broadcast(right)
    elif hot is not None:
        return _salted_join(facts, right, key, hot, buckets)
    elif broadcast is False:
        right = right.hint("merge")
    joined = facts.join(right, facts[key] == right["_dim_key"], "left")
    return joined.drop("_dim_key")


def _salted_join(facts: DataFrame, right: DataFrame, key: str, hot: Sequence | Mapping[int, Sequence], buckets: int) -> DataFrame:
    """Left join on (key, salt): hot and NULL keys are spread over their salts."""
    classes = hot if isinstance(hot, Mapping) else {buckets: hot} if hot else {}
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns])
    salt = F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(buckets)))
    copies = F.when(F.col("_dim_key").isNull(), F.array(F.lit(0)))
    for salts, keys in classes.items():
        salt = salt.when(F.col(key).isin(*keys), F.pmod(row_hash, F.lit(salts)))
        copies = copies.when(F.col("_dim_key").isin(*keys), F.sequence(F.lit(0), F.lit(salts - 1)))
    salted_facts = facts.withColumn("_salt", salt.otherwise(0).cast("int"))
    salted_right = right.withColumn("_dim_salt", F.explode(copies.otherwise(F.array(F.lit(0))))).hint("merge")
    joined = salted_facts.join(
        salted_right,
        (salted_facts[key] == salted_right["_dim_key"]) & (salted_facts["_salt"] == salted_right["_dim_salt"]),
        "left",
    )
    return joined.drop("_dim_key", "_salt", "_dim_salt")
