"""Exact nearest vectors by inner product, through histograms of all scores.

Queries meet all vectors in blocks.  Instead of sorting scores, each pass
counts them: a histogram per query tells which bin holds its k-th best score,
the next pass splits that bin finer, and once bins are single scores the k-th
score is known.  A last pass keeps what reaches it and breaks ties by id.  A
block only counts its own k best scores in the range still open, since no other
score of it can decide the k-th, so the histograms stay short.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sinks.storage import ensure_checkpoint_dir

BINS = 4096
QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
BLOCK = ["dim", "query_block", "vector_block"]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                    vector_col: str = "vector", query_block: int = QUERY_BLOCK,
                    vector_block: int = VECTOR_BLOCK) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row where ``is_query`` holds.

    ``vector_col`` holds whole numbers (array<bigint>).  Returns (query_id,
    rank, <id_col>, score) with ranks from 1; equal scores go to the smaller id,
    the query's own id is left out, and a query with fewer partners gets all of
    them.  Rows with a NULL id, vector or component take no part; vectors of
    different lengths never meet.  Repeated rows are separate partners.  An
    empty table gives an empty result.
    """
    vector = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    rows = (vectors.where(usable).select(F.col(id_col).alias("id"), vector.cast("array<bigint>").alias("v"),
                                         is_query.alias("asks"), F.size(vector).alias("dim")))
    largest = F.greatest(F.abs(F.array_max("v")), F.abs(F.array_min("v")))
    total, asking, bound = rows.agg(F.count(F.lit(1)), F.count_if("asks"),
                                    F.max(F.col("dim") * F.coalesce(largest, F.lit(0)).cast("double") ** 2)).first()
    bound = int(bound or 0) + 1
    if bound >= 2**62:
        raise ValueError("inner products exceed 64 bits")
    query_blocks, vector_blocks = max(1, -(-asking // query_block)), max(1, -(-total // vector_block))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    place = F.xxhash64("id")
    queries = (rows.where("asks").select("dim", "id", "v", F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"))
               .withColumn("vector_block", every(vector_blocks)))
    partners = (rows.select("dim", "id", "v", F.pmod(place, F.lit(vector_blocks)).cast("int").alias("vector_block"))
                .withColumn("query_block", every(query_blocks)))
    dtype = np.float64 if bound < 2**53 else np.int64

    ensure_checkpoint_dir(vectors.sparkSession)
    # ``low`` is the lowest score still open, ``above`` counts the scores over the open range.
    width = BINS ** max(0, math.ceil(math.log(2 * bound + 1, BINS)) - 1)
    state = rows.where("asks").select("id").distinct().select(
        "id", F.lit(-bound).alias("low"), F.lit(0).cast("long").alias("above"))
    while width:
        counts = _meet(queries.join(state, "id"), partners, _histogram(k, width, dtype),
                       "id long, low long, above long, bin int, n long")
        per_bin = counts.groupBy("id", "low", "above", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = F.col("above") + F.sum("n").over(down)
        lowest = F.min("bin").over(Window.partitionBy("id"))
        at = (per_bin.withColumn("reached", reached).withColumn("lowest", lowest)
              .where((F.col("reached") >= k) | (F.col("bin") == F.col("lowest")))
              .groupBy("id").agg(F.max_by(F.struct("low", "bin", "reached", "n"), "bin").alias("b")))
        state = at.select("id", (F.col("b.low") + F.col("b.bin") * width).alias("low"),
                          (F.col("b.reached") - F.col("b.n")).alias("above")).checkpoint()
        width = width // BINS
    best = _meet(queries.join(state, "id"), partners, _reaching(k, dtype), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _meet(queries: DataFrame, partners: DataFrame, function, schema: str) -> DataFrame:
    # Both sides come from one table; new names for old columns tell them apart.
    queries, partners = (side.select(*[F.col(c).alias(c) for c in side.columns]) for side in (queries, partners))
    return queries.groupBy(*BLOCK).cogroup(partners.groupBy(*BLOCK)).applyInArrow(function, schema)


def _scores(queries: pa.Table, partners: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of both sides and their inner products; a query's own id scores the lowest whole number."""

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.astype(dtype).reshape(len(table), -1)

    asking, ids = (t.column("id").to_numpy() for t in (queries, partners))
    scores = (matrix(queries) @ matrix(partners).T).astype(np.int64)
    scores[asking[:, None] == ids[None, :]] = np.iinfo(np.int64).min
    return asking, ids, scores


def _histogram(k: int, width: int, dtype):
    def count(queries: pa.Table, partners: pa.Table) -> pa.Table:
        schema = pa.schema([("id", pa.int64()), ("low", pa.int64()), ("above", pa.int64()), ("bin", pa.int32()), ("n", pa.int64())])
        if not len(queries) or not len(partners):
            return schema.empty_table()
        asking, _, scores = _scores(queries, partners, dtype)
        low, above = queries.column("low").to_numpy(), queries.column("above").to_numpy()
        bins = (scores - low[:, None]) // width
        bins[(scores < low[:, None]) | (bins >= BINS)] = -1
        if bins.shape[1] > k:
            bins = np.partition(bins, bins.shape[1] - k, axis=1)[:, -k:]
        keys, n = np.unique(np.arange(len(asking))[:, None] * BINS + np.where(bins < 0, -BINS * len(asking), bins), return_counts=True)
        keys, n = keys[keys >= 0], n[keys >= 0]
        row = keys // BINS
        return pa.Table.from_arrays([pa.array(asking[row]), pa.array(low[row]), pa.array(above[row]),
                                     pa.array((keys % BINS).astype(np.int32)), pa.array(n)], schema=schema)

    return count


def _reaching(k: int, dtype):
    def keep(queries: pa.Table, partners: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
        if not len(queries) or not len(partners):
            return schema.empty_table()
        asking, ids, scores = _scores(queries, partners, dtype)
        low = queries.column("low").to_numpy()
        row, column = np.nonzero((scores >= low[:, None]) & (scores > np.iinfo(np.int64).min))
        order = np.lexsort((ids[column], -scores[row, column], row))
        row, column = row[order], column[order]
        # Many partners may tie at the k-th score; a block can place its first k at most.
        first = np.searchsorted(row, row)
        kept = np.arange(len(row)) - first < k
        row, column = row[kept], column[kept]
        return pa.Table.from_arrays([pa.array(asking[row]), pa.array(ids[column]), pa.array(scores[row, column])], schema=schema)

    return keep


cloudpickle.register_pickle_by_value(sys.modules[__name__])
