"""Interleaving of sources at target weights by proportionate-fair scheduling.

Every source's rows are cut into blocks of equal size, in random order.  Time runs in turns, one block each.
The k-th block of a source with weight w may not start before turn k / w and
must have run by turn (k + 1) / w; among the blocks that may start, the one
with the earliest deadline runs.  After any number of turns t every source has
had less than one block more or less than w * t, for as long as it has blocks.

Weights are whole shares of a frame of turns, so the schedule repeats with
every frame: one frame is scheduled once and applied to all rows as a lookup,
however many blocks there are.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sinks.storage import ensure_checkpoint_dir

BLOCK_ROWS = 256
FRAME_TURNS = 1000
#: Without given weights a source weighs its rows to this power, which lifts small sources.
FLATTENING = 0.7
#: Rows are numbered by ranges of their hashes, with so many rows on average.
RANGE_ROWS = 2048


def frame_shares(weights: Mapping, turns: int) -> dict:
    """Whole turns per source, at least one each, summing to ``turns``: largest remainders first."""
    total = sum(weights.values())
    spare = turns - len(weights)
    exact = {s: w / total * spare for s, w in weights.items()}
    shares = {s: 1 + math.floor(x) for s, x in exact.items()}
    left = turns - sum(shares.values())
    for s in sorted(exact, key=lambda s: (math.floor(exact[s]) - exact[s], str(s)))[:left]:
        shares[s] += 1
    return shares


def frame_schedule(shares: Mapping, turns: int) -> list[tuple]:
    """One frame as (source, k, turn, release, deadline), earliest deadline first."""
    waiting = []
    for source, share in shares.items():
        for k in range(share):
            waiting.append((k * turns // share, -(-(k + 1) * turns // share), str(source), source, k))
    waiting.sort(key=lambda b: b[:3])
    ready, schedule, upcoming = [], [], 0
    for turn in range(turns):
        while upcoming < len(waiting) and waiting[upcoming][0] <= turn:
            release, deadline, name, source, k = waiting[upcoming]
            heapq.heappush(ready, (deadline, name, source is None, k, release, source))
            upcoming += 1
        deadline, _, _, k, release, source = heapq.heappop(ready)
        schedule.append((source, k, turn, release, deadline))
    return schedule


def _block_starts(hashed: DataFrame, block_rows: int) -> DataFrame:
    """Where blocks begin when each source's rows are numbered without gaps in the order of their hashes.

    ``hashed`` has the columns __of (source), __part (range of hashes) and h.
    Returns per source and range the last block that began before it, -1 if
    none did, and the hashes at which others begin in it.
    """
    ensure_checkpoint_dir(hashed.sparkSession)
    lists = hashed.groupBy("__of", "__part").agg(F.sort_array(F.collect_list("h")).alias("hashes")).checkpoint()
    rows = F.size("hashes").cast("long")
    before = (lists.select(F.col("__of").alias("s"), F.col("__part").alias("p"), rows.alias("rows"))
              .select("s", "p", (F.sum("rows").over(Window.partitionBy("s").orderBy("p")) - F.col("rows")).alias("before")))
    begins = F.filter("hashes", lambda h, i: (F.col("before") + i) % block_rows == 0)
    return (lists.join(F.broadcast(before), F.col("__of").eqNullSafe(F.col("s")) & (F.col("__part") == F.col("p")))
            .select("__of", "__part", F.floor((F.col("before") - 1) / block_rows).alias("__last"), begins.alias("__begins")))


def _with_turns(docs: DataFrame, weights: Mapping | None, id_col: str, source_col: str, block_rows: int,
                seed: int) -> DataFrame:
    """``docs`` with a struct ``__mix``: source, weight, block, release, deadline, turn and a random number."""
    source = docs[source_col]
    counts = {r["source"]: r["count"] for r in docs.groupBy(source.alias("source")).count().toLocalIterator()}
    if weights:
        wanted = {s: weights.get(s, min(weights.values())) for s in counts}
    else:
        wanted = {s: n ** FLATTENING for s, n in counts.items()}
    turns = max(FRAME_TURNS, 10 * len(wanted))
    shares = frame_shares(wanted, turns) if wanted else {}
    frame = [(s, shares[s], -(-counts[s] // RANGE_ROWS), k, turn, release, deadline)
             for s, k, turn, release, deadline in (frame_schedule(shares, turns) if shares else [])]
    # The frame has one row per turn: at most ten per source, or FRAME_TURNS.
    kind = docs.schema[source_col].dataType.simpleString()
    # As Arrow columns they reach Spark without Python workers, which would take memory beside those of other operators.
    names = ["s", "share", "parts", "k", "at", "frees", "due"]
    columns = pa.table([pa.array([turn[n] for turn in frame]) for n in range(len(names))], names)
    table = docs.sparkSession.createDataFrame(columns, f"s {kind}, share long, parts long, k long, at long, frees long, due long")
    sources = F.broadcast(table.where("k = 0").select(F.col("s").alias("__s"), F.struct("share", "parts").alias("__source")))
    slots = F.broadcast(table.select(F.col("s").alias("__t"), F.col("k").alias("__k"), F.struct("at", "frees", "due").alias("__slot")))

    # Other columns tell rows apart that share an id or have none.
    values = [docs[id_col], *[docs[c] for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]]
    h = F.xxhash64(F.lit(seed), *values)
    part = F.shiftright((F.shiftright(h, 32) + 2**31) * F.col("__source.parts"), 32)
    sourced = docs.join(sources, source.eqNullSafe(F.col("__s")))
    starts = F.broadcast(_block_starts(sourced.select(source.alias("__of"), part.alias("__part"), h.alias("h")), block_rows))
    block = F.col("__last") + F.size(F.filter("__begins", lambda begin: begin <= h))
    share = F.col("__source.share")
    before = F.floor(block / share) * turns
    mix = F.struct(source.alias("source"), (share / F.lit(turns)).alias("weight"), block.alias("block"),
                   (before + F.col("__slot.frees")).alias("release"), (before + F.col("__slot.due")).alias("deadline"),
                   (before + F.col("__slot.at")).alias("turn"), F.xxhash64(F.lit(seed + 1), *values).alias("random"))
    return (sourced.join(starts, source.eqNullSafe(F.col("__of")) & (part == F.col("__part")))
            .join(slots, source.eqNullSafe(F.col("__t")) & (block % share == F.col("__k")))
            .select(*[docs[c] for c in docs.columns], mix.alias("__mix")))


def mixing_order(docs: DataFrame, weights: Mapping | None = None, id_col: str = "doc_id",
                 source_col: str = "source", block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """The place of every row in a mix of its sources at the target weights.

    ``weights`` maps sources to positive weights; a source it lacks gets the
    smallest of them.  Without it, a source weighs its row count to the power
    FLATTENING.  Returns (<id_col>, source, weight, block, release, deadline,
    turn, row): sorting by turn, then row, gives the mix.  All rows are placed;
    the turns of a source that has run out stay empty.  A NULL source is a
    source of its own.  Blocks have ``block_rows`` rows, a source's last one fewer;
    only rows equal in all columns always share a block.  The driver holds one
    number per source and one frame of turns.
    """
    return places(_with_turns(docs, weights, id_col, source_col, block_rows, seed), id_col)


def places(mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What ``mixing_order`` returns, from rows that ``mix_sources`` laid out ``with_place``."""
    row = F.row_number().over(Window.partitionBy("turn").orderBy("random", "id"))
    return (mixed.select(F.col(id_col).alias("id"), "__mix.*").withColumn("row", row)
            .select(F.col("id").alias(id_col), "source", "weight", "block", "release", "deadline", "turn", "row"))


def mix_sources(docs: DataFrame, weights: Mapping | None = None, id_col: str = "doc_id",
                source_col: str = "source", block_rows: int = BLOCK_ROWS, seed: int = 0, with_place: bool = False) -> DataFrame:
    """``docs`` in mixed order: partitions follow each other in the order of the turns.

    Columns are unchanged, but ``with_place`` adds one that ``places`` reads.
    """
    placed = _with_turns(docs, weights, id_col, source_col, block_rows, seed)
    order = ["__mix.turn", "__mix.random"]
    mixed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return mixed if with_place else mixed.drop("__mix")
