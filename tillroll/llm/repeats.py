"""Long passages that repeat across or within texts, cut out everywhere but where they first stand.

Two places hold the same ``length`` bytes only if the rarest-looking short
string in them, the one with the smallest hash, is the same too.  So every text
is read as stretches around such anchors, and only stretches with a common
anchor are compared:

1. Stretches that are equal as a whole repeat all they hold, except the first.
2. What is left of stretches that share an anchor but differ is compared
   window by window.

What is shuffled are packed arrays of hashes and places.  Places to look at or
to cut are stored by document in shared files that the workers map into memory,
so texts are read in place and never shuffled.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.array_files import map_array, save_array
from tillroll.llm.rows import NUMBER, numbered
from tillroll.llm.text_hashes import Hasher, byte_values, mixed, parts
from tillroll.sinks.storage import shared_folder

LENGTH = 100
ANCHOR = 32
#: Texts longer than this are read in overlapping segments; their places need 24 bits.
SEGMENT = 8 << 20
PLACE_BITS = np.uint64(24)
HELD_STRETCHES = 300_000
#: A start holds the place in the text in its lower bits and above them the number that tells rows with the same id apart.
TEXT_BITS = 31
STRETCH = np.dtype([("anchor", "u8"), ("whole", "u8"), ("doc", "i8"), ("start", "i8"), ("bytes", "u2")])
WINDOW = np.dtype([("hash", "u8"), ("doc", "i8"), ("start", "i8")])
SPAN = np.dtype([("doc", "i8"), ("start", "i8"), ("bytes", "i4")])


def segments(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of the column as (first row, place in its text, bytes, offsets), none longer than SEGMENT."""
    for row, data, offsets in parts(texts):
        for at in range(0, max(1, len(data) - length + 1), SEGMENT - length + 1) if len(data) > SEGMENT else (0,):
            own = data[at:at + SEGMENT]
            yield row, at, own, offsets if len(own) == len(data) else np.array([0, len(own)])


def stretches(hasher: Hasher, data: np.ndarray, offsets: np.ndarray, length: int, anchor: int):
    """(row, start, end, anchor hash, whole hash) of the stretches: runs of windows with the same anchor."""
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    sums = hasher.running(byte_values()[data])
    places = np.arange(len(data) - anchor + 1)
    hashes = hasher.stretches(sums, places, places + anchor)
    least = hashes >> PLACE_BITS << PLACE_BITS | places.astype(np.uint64)
    span, wanted = 1, length - anchor + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (wanted - span)], least[wanted - span:])
    at = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + length <= offsets[row + 1])
    if not len(inside):
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    new = np.flatnonzero(np.r_[True, (at[inside[1:]] != at[inside[:-1]]) | (np.diff(inside) != 1)])
    start, end = inside[new], np.r_[inside[new[1:] - 1], inside[-1]] + length
    return row[start], start, end, hashes[at[start]], hasher.stretches(sums, start, end)


def packed(records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row (key, records) for every key."""
    order = np.argsort(keys, kind="stable")
    own, first = np.unique(keys[order], return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(own.astype(np.int32)), pa.array([x.tobytes() for x in np.split(records[order], first[1:])][:len(own)], pa.binary())],
        ["key", "records"])


def unpacked(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column("records")] or [np.zeros(0, kind)])


def part_of(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def row_keys(docs: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A key to look rows up by: the id itself where the number is 0.  Others may, very rarely, share one."""
    keys = docs.astype(np.uint64)
    return keys + mixed(numbers.astype(np.uint64)) if numbers.any() else keys


def home_of(keys: np.ndarray, count: int) -> np.ndarray:
    """The file that holds a row's places."""
    return part_of(mixed(keys), count)


def homes_of(spans: np.ndarray, count: int) -> np.ndarray:
    return home_of(row_keys(spans["doc"], spans["start"] >> TEXT_BITS), count)


def again(records: np.ndarray, field: str) -> tuple[np.ndarray, np.ndarray]:
    """The records in order of ``field`` and place, and which of them repeat the one before."""
    records = records[np.lexsort((records["start"], records["doc"], records[field]))]
    repeats = np.zeros(len(records), bool)
    repeats[1:] = records[field][1:] == records[field][:-1]
    return records, repeats


def spans_of(records: np.ndarray, length: int | None = None) -> np.ndarray:
    spans = np.zeros(len(records), SPAN)
    spans["doc"], spans["start"] = records["doc"], records["start"]
    spans["bytes"] = length or records["bytes"]
    return spans


class Places:
    """Places by row, in files that a worker maps when it needs them; it holds those of its own rows only."""

    def __init__(self, folder: str, name: str, homes: int):
        self.folder, self.name, self.homes = folder, name, homes

    def store(self, packed_spans: DataFrame) -> "Places":
        def save(key, table):
            spans = unpacked(table, SPAN)
            keys = row_keys(spans["doc"], spans["start"] >> TEXT_BITS)
            order = np.argsort(keys, kind="stable")
            save_array(f"{self.folder}/{self.name}-{key[0].as_py()}.npy", spans[order])
            save_array(f"{self.folder}/{self.name}-keys-{key[0].as_py()}.npy", keys[order])
            return pa.table({"key": key[0:1]})

        self.stored = {r["key"] for r in packed_spans.groupBy("key").applyInArrow(save, "key int").collect()}
        return self

    def of(self, docs: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, span) of all places in the given rows; starts are places in the text alone."""
        kept = self.__dict__.setdefault("kept", {})
        wanted = row_keys(docs, numbers)
        home, rows, spans = home_of(wanted, self.homes), [np.zeros(0, np.int64)], [np.zeros(0, SPAN)]
        for key in set(home.tolist()) & self.stored:
            if key not in kept:
                kept[key] = [map_array(f"{self.folder}/{self.name}-{part}{key}.npy") for part in ("", "keys-")]
            own = np.flatnonzero(home == key)
            every, keys = kept[key]
            first, last = (np.searchsorted(keys, wanted[own], side) for side in ("left", "right"))
            count = last - first
            rows.append(np.repeat(own, count))
            spans.append(every[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())])
        row, span = np.concatenate(rows), np.concatenate(spans)
        same = (span["doc"] == docs[row]) & (span["start"] >> TEXT_BITS == numbers[row])
        row, span = row[same], span[same]
        span["start"] &= (1 << TEXT_BITS) - 1
        return row, span

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "kept"}


def cut_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, id_col: str = "doc_id",
                text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one;
    strings are judged on the texts as given.  Returns (<id_col>, n_bytes,
    n_removed, n_spans, kept_sha256) and, with ``with_text``, the bytes that are
    left.  Texts count as UTF-8 bytes, a NULL text as empty.  Ids are whole
    numbers; a NULL id counts as the largest.  Rows with the same id follow each
    other by their texts' SHA-256, so one of several equal rows keeps its text.
    Other columns are not read.
    """
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/repeats-{uuid.uuid4().hex}"
    # Hashes are compared in small ranges, several to a shuffle partition; documents' places lie in fewer, larger files.
    homes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * homes
    own_id = F.col(id_col).cast("long")
    texts = numbered(docs.select(F.coalesce(own_id, F.lit(2**63 - 1)).alias("id"), F.col(text_col).alias("text"), own_id.alias("own")),
                     "id", "text").select("id", "text", NUMBER, "own")

    def find_stretches(batches):
        """Stretches by anchor; those that repeat one of the same task go straight to their document's file."""
        hasher, held = Hasher(), []

        def send():
            records, repeats = again(np.concatenate(held), "whole")
            yield packed(records[~repeats], part_of(records["anchor"][~repeats], ranges))
            spans = spans_of(records[repeats])
            out = packed(spans, ranges + homes_of(spans, homes))
            if len(out):
                yield out

        for batch in batches:
            ids, numbers = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for row, at, data, offsets in segments(batch.column(1), length):
                own, start, end, anchors, whole = stretches(hasher, data, offsets, length, anchor)
                records = np.zeros(len(own), STRETCH)
                records["anchor"], records["whole"], records["doc"] = anchors, whole, ids[row + own]
                records["start"], records["bytes"] = start - offsets[own] + at | numbers[row + own] << TEXT_BITS, end - start
                held.append(records)
                if sum(map(len, held)) > HELD_STRETCHES:
                    yield from send()
                    held = []
        if sum(map(len, held)):
            yield from send()

    def compare_stretches(key, table):
        """Spans to cut under keys from 0 on; spans to look into under keys from ``homes`` on."""
        if key[0].as_py() >= ranges:
            return pa.table({"key": pa.array([key[0].as_py() - ranges] * len(table), pa.int32()), "records": table.column("records")})
        records, repeats = again(unpacked(table, STRETCH), "whole")
        cut, first = spans_of(records[repeats]), records[~repeats]
        _, group, sizes = np.unique(first["anchor"], return_inverse=True, return_counts=True)
        look = spans_of(first[sizes[group] > 1])
        return pa.Table.from_batches([packed(cut, homes_of(cut, homes)), packed(look, homes + homes_of(look, homes))])

    compared = f"{folder}/stretches.parquet"
    form = "key int, records binary"
    texts.mapInArrow(find_stretches, form).groupBy("key").applyInArrow(compare_stretches, form).write.parquet(compared)
    spans = spark.read.schema(form).parquet(compared)
    whole = Places(folder, "whole", homes).store(spans.where(F.col("key") < homes))
    look = Places(folder, "look", homes).store(spans.where(F.col("key") >= homes).withColumn("key", F.col("key") - homes))

    def find_windows(batches):
        hasher = Hasher()
        for batch in batches:
            ids, numbers = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for row, at, data, offsets in segments(batch.column(1), length):
                own, spans = look.of(*(x[row:row + len(offsets) - 1] for x in (ids, numbers)))
                start = spans["start"] - at + offsets[own]
                fits = (start >= 0) & (start + spans["bytes"] <= len(data))
                own, start, count = own[fits], start[fits], spans["bytes"][fits].astype(np.int64) - length + 1
                if not len(own):
                    continue
                place = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                own = np.repeat(own, count)
                windows = np.zeros(len(place), WINDOW)
                windows["hash"] = hasher.stretches(hasher.running(byte_values()[data]), place, place + length)
                windows["doc"], windows["start"] = ids[row + own], place - offsets[own] + at | numbers[row + own] << TEXT_BITS
                yield packed(windows, part_of(windows["hash"], ranges))

    def compare_windows(key, table):
        records, repeats = again(unpacked(table, WINDOW), "hash")
        spans = spans_of(records[repeats], length)
        return pa.Table.from_batches([packed(spans, homes_of(spans, homes))])

    single = Places(folder, "single", homes).store(
        texts.mapInArrow(find_windows, form).groupBy("key").applyInArrow(compare_windows, form))

    def cut(batches):
        for batch in batches:
            ids, numbers = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for row, data, offsets in parts(batch.column(1)):
                change = np.zeros(len(data) + 1, np.int32)
                for places in (whole, single):
                    own, spans = places.of(*(x[row:row + len(offsets) - 1] for x in (ids, numbers)))
                    start = spans["start"] + offsets[own]
                    np.add.at(change, start, 1)
                    np.add.at(change, start + spans["bytes"], -1)
                gone = np.cumsum(change[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = offsets[:-1][offsets[:-1] < len(data)]
                begins[edges] = gone[edges]
                removed, runs = (np.r_[0, np.cumsum(x)][offsets] for x in (gone, begins))
                left = [data[a:b][~gone[a:b]].tobytes() if n else data[a:b].tobytes()
                        for a, b, n in zip(offsets[:-1], offsets[1:], np.diff(removed))]
                columns = [batch.column(3).slice(row, len(left)), pa.array(np.diff(offsets)), pa.array(np.diff(removed)),
                           pa.array(np.diff(runs)), pa.array([hashlib.sha256(x).hexdigest() for x in left])]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(left, pa.binary())] * with_text,
                                                 ["id", "n", "removed", "spans", "sha", "left"][:5 + with_text])

    result = texts.mapInArrow(cut, "id long, n long, removed long, spans long, sha string" + ", left binary" * with_text)
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_bytes"), F.col("removed").alias("n_removed"), F.col("spans").alias("n_spans"),
                         F.col("sha").alias("kept_sha256"), *[F.col("left").alias("kept")] * with_text)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
