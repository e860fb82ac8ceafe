"""Telling rows apart and dropping them without moving the texts, where that is possible."""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sinks.storage import ensure_checkpoint_dir, shared_folder

#: Up to so many ids are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: What ``numbered`` adds.
NUMBER = "__number"


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is among those of the one-column frame ``dropped``; NULL equals NULL."""
    ensure_checkpoint_dir(docs.sparkSession)
    ids = dropped.toDF("__dropped").distinct().checkpoint()
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, docs[id_col].eqNullSafe(ids["__dropped"]), "left_anti")


def numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with a column NUMBER that tells rows with the same id apart.

    It is 0 where no other row has the id.  Rows that share an id, or lack one,
    get numbers from 1 on, no two the same, in the order of ids and their texts'
    digests.  Only those rows are moved; they are stored in the shared folder,
    so that every later read finds the same numbers.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ids = docs.groupBy(F.col(id_col).alias("__shared")).count().where("count > 1").select("__shared").checkpoint()
    shared = ids.count()
    alone = F.lit(0).cast("long").alias(NUMBER)
    if not shared:
        return docs.select("*", alone)
    if shared <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    same = docs[id_col].eqNullSafe(F.col("__shared"))

    order = [id_col, "__digest", "__row"]
    path = f"{shared_folder(spark)}/numbered-{uuid.uuid4().hex}"
    (docs.join(ids, same, "left_semi")
     .withColumns({"__digest": F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256), "__row": F.monotonically_increasing_id()})
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(NUMBER, F.monotonically_increasing_id()).drop("__digest", "__row").write.parquet(path))
    stored = spark.read.parquet(path)
    # The upper bits are the partition, the lower 33 the row in it; partitions' sizes close the gaps.
    part = F.shiftright(NUMBER, 33).cast("int")
    sizes = {r["part"]: r["count"] for r in stored.groupBy(part.alias("part")).count().collect()}
    before = list(accumulate((sizes.get(p, 0) for p in range(max(sizes))), initial=1))
    first = F.get(F.array(*[F.lit(n).cast("long") for n in before]), part)
    stored = stored.withColumn(NUMBER, first + F.col(NUMBER).bitwiseAND(F.lit(2**33 - 1)))
    return docs.join(ids, same, "left_anti").select("*", alone).union(stored)


def ranked_rows(rows: DataFrame, order: list[Column], rank: str) -> DataFrame:
    """``rows`` in the given order, each with its place from 1 on as column ``rank``, without gaps.

    A global sort stored in the shared folder: every later read finds the same
    places, and no task holds more than its own range.
    """
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/ranked-{uuid.uuid4().hex}"
    placed = rows.orderBy(*order).withColumn(rank, F.monotonically_increasing_id())
    placed.write.parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path)
    # The upper bits are the partition, the lower 33 the row in it; partitions' sizes close the gaps.
    part = F.shiftright(rank, 33).cast("int")
    sizes = {r["part"]: r["count"] for r in stored.groupBy(part.alias("part")).count().collect()}
    before = list(accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1))
    first = F.get(F.array(*[F.lit(n).cast("long") for n in before]), part)
    return stored.withColumn(rank, first + F.col(rank).bitwiseAND(F.lit(2**33 - 1)))
