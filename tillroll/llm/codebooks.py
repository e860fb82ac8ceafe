"""Product codes for vectors, by Lloyd's method over cover trees.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry of that part's codebook.  Each task puts its vectors' parts into
cover trees: every node covers the points near its centre, and its children,
which lie apart from each other, cover them within half the radius.  A tree's
points stand in depth-first order beside their running sums, so a node is a range
and its sum a difference.  In every round a node goes to an entry as a whole if
the triangle inequality rules out all others; only ambiguous nodes are opened,
down to exact comparisons.  The trees are built once and serve all rounds.
"""

from __future__ import annotations

import hashlib
import sys
import uuid

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import attach, fits_broadcast, hot_keys
from tillroll.sinks.storage import ensure_checkpoint_dir, shared_folder

#: Larger components would not leave room for exact sums of squares.
LARGEST = 2**26
#: Nodes compared with all entries at a time.
BLOCK = 8192


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The points' depth-first order, and per level where each node's range starts.

    A node's centre is the first point of its range.  On the last level all
    points of a node are equal.
    """
    order = np.arange(len(points))
    start = np.zeros(1, np.int64)
    levels = [start]
    reach = float(((points - points[0]) ** 2).sum(1).max())
    while reach:
        # Below 1 only equal points are covered.
        reach = reach / 4 if reach >= 4 else 0.0
        node = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(points))))
        child, left, turn = np.zeros(len(points), np.int64), np.arange(len(points)), 0
        ordered = points[order]
        while len(left):
            # The first point that no child of its node covers yet becomes the next child's centre.
            first = np.flatnonzero(np.diff(node[left], prepend=-1))
            centre = left[np.repeat(first, np.diff(np.append(first, len(left))))]
            near = ((ordered[left] - ordered[centre]) ** 2).sum(1) <= reach
            child[left[near]] = turn
            left, turn = left[~near], turn + 1
        moved = np.lexsort((child, node))
        order = order[moved]
        start = np.flatnonzero(np.diff(node[moved] * turn + child[moved], prepend=-1))
        levels.append(start)
    return order, levels


def nearest_entries(points: np.ndarray, levels: list[np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For points in the order of their tree: each one's nearest entry, and the entries' sums and counts of points.

    Of equally near entries the first counts.
    """
    running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    code = np.full(len(points), -1, np.int64)
    squares = (entries**2).sum(1)
    for depth, start in enumerate(levels):
        end = np.append(start[1:], len(points))
        radius = np.zeros(len(start))
        if depth < len(levels) - 1:
            apart = ((points - np.repeat(points[start], end - start, axis=0)) ** 2).sum(1)
            radius = np.sqrt(np.maximum.reduceat(apart, start))
        undecided = np.flatnonzero(code[start] < 0)
        for at in range(0, len(undecided), BLOCK):
            nodes = undecided[at:at + BLOCK]
            centre = points[start[nodes]]
            far = (centre**2).sum(1)[:, None] - 2 * (centre @ entries.T) + squares
            best = far.argmin(1)
            if depth < len(levels) - 1 and len(entries) > 1:
                two = np.sqrt(np.partition(far, 1, axis=1)[:, :2])
                sure = two[:, 0] + 2 * radius[nodes] < two[:, 1] * (1 - 1e-9)
                nodes, best = nodes[sure], best[sure]
            first, last = start[nodes], end[nodes]
            np.add.at(sums, best, running[last] - running[first])
            np.add.at(counts, best, last - first)
            size = last - first
            inside = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            code[inside] = np.repeat(best, size)
    return code, sums, counts


def _plant(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """One row per group of a task's vectors: their rows, components and trees."""

    def plant(batches):
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(len(batch), parts, width)
            orders, levels = [], []
            for part in range(parts):
                order, starts = cover_tree(values[:, part])
                orders.append(order.astype("<i4").tobytes())
                levels.append([s.astype("<i4").tobytes() for s in starts])
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0)), pa.array([values.astype("<i8").tobytes()]),
                pa.array([orders], pa.list_(pa.binary())), pa.array([levels], pa.list_(pa.list_(pa.binary())))],
                ["rows", "points", "orders", "levels"])

    row = vectors.schema["row"].dataType.simpleString()
    return vectors.mapInArrow(plant, f"rows array<{row}>, points binary, orders array<binary>, levels array<array<binary>>")


def _groups(batch: pa.RecordBatch, parts: int, width: int):
    """Per row of planted trees: its points, and each part's order and levels."""
    for points, orders, levels in zip(*[batch.column(name).to_pylist() for name in ("points", "orders", "levels")]):
        trees = [(np.frombuffer(o, "<i4"), [np.frombuffer(s, "<i4") for s in ls]) for o, ls in zip(orders, levels)]
        yield np.frombuffer(points, "<i8").reshape(-1, parts, width), trees


def _new_entries(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the floor of its points' mean; entries without points stay."""
    parts, size, width = books.shape

    def assign(batches):
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            for points, planted in _groups(batch, parts, width):
                for part, (order, levels) in enumerate(planted):
                    _, s, c = nearest_entries(points[order, part], levels, books[part])
                    sums[part] += s
                    counts[part] += c
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    found = trees.select("points", "orders", "levels").mapInArrow(assign, "part long, entry long, n long, sums array<long>")
    moved = books.copy()
    totals = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)]
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
        moved[row["part"], row["entry"]] = [int(row[f"s{i}"]) // row["n"] for i in range(width)]
    return moved


def product_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Replace every vector by the numbers of the nearest codebook entries of its parts.

    Components become whole steps of 1/``scale``, rounded down.  The codebooks
    start as the parts of the vectors with the ``entries`` smallest ids (ties by
    value) and move ``rounds`` times to their points' means, rounded down.

    Returns the input's columns with code (binary, one byte per part) and error
    (the squared distances to the entries, in steps, summed), and the codebooks
    as an array (part, entry, component).  Columns of these two names are
    replaced.  Left out are vectors that are NULL or empty, that hold a NULL, a
    non-finite component or one beyond 2**26 steps, and vectors of another
    length than the one with the smallest id.  A NULL id comes last.  Repeated
    rows count and come back each.  Without any vector left the result is empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError(f"a code takes one byte, so a codebook has 1 to 256 entries, not {entries}")
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = vectors.drop("code", "error")
    x = F.col(vector_col)
    steps = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    fine = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) * scale < LARGEST, F.lit(False))) & (F.size(x) > 0)
    whole = vectors.where(fine).select(F.struct("*").alias("row"), steps.alias("x"))
    order = [F.asc_nulls_last(F.col("row")[id_col]), "x"]
    first = whole.orderBy(*order).select(F.size("x").alias("length")).first()
    if first is None:
        none = vectors.limit(0).withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")})
        return none, np.zeros((parts, 0, 0), np.int64)
    length, width = first["length"], first["length"] // parts
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    kept = whole.where(F.size("x") == length)
    start = np.array([r["x"] for r in kept.orderBy(*order).limit(entries).select("x").collect()], np.int64)
    books = np.ascontiguousarray(start.reshape(-1, parts, width).swapaxes(0, 1))

    path = f"{shared_folder(spark)}/cover-trees-{uuid.uuid4().hex}"
    planted = _plant(kept, parts, width)
    planted.write.parquet(path)
    trees = spark.read.schema(planted.schema).parquet(path)
    for _ in range(rounds):
        books = _new_entries(trees, books)

    def encode(batches):
        for batch in batches:
            for row, (points, grown) in enumerate(_groups(batch, parts, width)):
                codes, error = np.empty((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
                for part, (order, levels) in enumerate(grown):
                    code, _, _ = nearest_entries(points[order, part], levels, books[part])
                    codes[order, part] = code
                    error[order] += ((points[order, part] - books[part][code]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row].values, pa.array([c.tobytes() for c in codes]), pa.array(error)],
                                                 ["row", "code", "error"])

    row = planted.schema["rows"].dataType.elementType.simpleString()
    coded = trees.mapInArrow(encode, f"row {row}, code binary, error long")
    return coded.select("row.*", "code", "error"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers joined by commas, by part and entry."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def group_errors(coded: DataFrame, label_col: str = "label") -> DataFrame:
    """``coded`` with label_error, the error summed over all rows of the same label; NULL labels are one group.

    ``coded`` is stored first.  Labels that hold many rows are spread over tasks.
    """
    ensure_checkpoint_dir(coded.sparkSession)
    # A text that tells a NULL label from all others.
    label = F.coalesce(F.concat(F.lit("="), F.col(label_col).cast("string")), F.lit(""))
    coded = coded.drop("label_error").withColumn("__label", label).checkpoint()
    sums = coded.groupBy("__label").agg(F.sum("error").alias("label_error")).checkpoint()
    small = fits_broadcast(sums)
    return attach(coded, sums, "__label", ["label_error"], broadcast=small,
                  hot=None if small else hot_keys(coded, "__label")).drop("__label")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
