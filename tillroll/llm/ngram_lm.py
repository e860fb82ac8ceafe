"""Perplexity of texts under an interpolated modified Kneser-Ney bigram model.

Counting: each task reduces its texts to sorted arrays of distinct keys with
their counts, cut by key range, and one task per range merges them, so what is
shuffled are a few packed arrays and a frequent word is one entry per task.
Words are counted first; a word's place in the sorted array of word hashes is
its number, and two numbers make the key of a word pair.

Scoring: workers map the arrays into memory and look up the sorted keys of many
texts at a time, so a worker holds its texts only, however large the model is.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.array_files import map_array, save_array
from tillroll.llm.text_hashes import Hasher, parts, word_hashes
from tillroll.sinks.storage import shared_folder

#: The hash of the token that ends every text; it also stands before the first word.
END = np.uint64(0)
PART_BYTES = 3 << 20
#: A task passes on its counts once it holds so many distinct keys.
HELD_KEYS = 2_000_000
PACKED = "range int, keys binary, counts binary"


def tokens_of(hasher: Hasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts of a part, an end after each text, and where the texts start."""
    words, bounds = word_hashes(hasher, data, offsets)
    texts = len(offsets) - 1
    tokens = np.full(len(words) + texts, END, np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(texts), np.diff(bounds))] = words
    return tokens, bounds[:-1] + np.arange(texts)


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    every, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, n = every[order], n[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]][:len(every)])
    return every[first], np.add.reduceat(n, first) if len(first) else n


def packed(keys: np.ndarray, counts: np.ndarray, ranges: np.ndarray) -> pa.RecordBatch:
    """One row per key range; ``ranges`` holds each key's range, in ascending order."""
    own, start = np.unique(ranges, return_index=True)
    ends = [*start[1:], len(keys)]
    return pa.RecordBatch.from_arrays(
        [pa.array(own.astype(np.int32)), pa.array([keys[a:b].tobytes() for a, b in zip(start, ends)], pa.binary()),
         pa.array([counts[a:b].astype(np.int64).tobytes() for a, b in zip(start, ends)], pa.binary())],
        ["range", "keys", "counts"])


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return merged([np.frombuffer(x.as_py(), np.uint64) for x in table.column("keys")],
                  [np.frombuffer(x.as_py(), np.int64) for x in table.column("counts")])


def counted(batches: Iterator[pa.RecordBatch], keys_of: Callable, range_of: Callable) -> Iterator[pa.RecordBatch]:
    """The keys of all texts of a task, merged as far as they fit in memory."""
    keys, counts, hasher = [], [], Hasher()
    for batch in batches:
        for _, data, offsets in parts(batch.column(0), PART_BYTES):
            new, n = np.unique(keys_of(*tokens_of(hasher, data, offsets)), return_counts=True)
            keys.append(new)
            counts.append(n)
            if sum(map(len, keys)) > HELD_KEYS:
                one, n = merged(keys, counts)
                keys, counts = [one], [n]
                if len(one) > HELD_KEYS // 2:
                    yield packed(one, n, range_of(one))
                    keys, counts = [], []
    one, n = merged(keys, counts)
    if len(one):
        yield packed(one, n, range_of(one))


def discounts(n: np.ndarray) -> list[float]:
    """What is taken from counts of 1, 2 and more, from how many keys have counts of 1 to 4."""
    n1, n2, n3, n4 = (max(float(x), 0.5) for x in n)
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), k) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def discounted(counts: np.ndarray, less: list[float]) -> np.ndarray:
    return counts - np.array([0.0, *less])[np.minimum(counts, 3)]


@dataclass
class BigramModel:
    """Where the arrays of a model lie, and its totals.

    Range r of ``ranges`` holds the words whose hashes fall in it (``words``,
    ``counts``), what follows them (``pairs``, ``pair_counts``), how much they
    leave to the single-word model (``spared``), and their own probability there
    (``alone``).
    """

    folder: str
    ranges: int
    first_number: np.ndarray
    tokens: int
    pair_discounts: list[float] = field(default_factory=list)
    unseen: float = 1.0

    def array(self, name: str, number: int) -> np.ndarray:
        kept = self.__dict__.setdefault("kept", {})
        if (name, number) not in kept:
            kept[name, number] = map_array(f"{self.folder}/{name}-{number}.npy")
        return kept[name, number]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "kept"}

    def range_of_hash(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)).astype(np.int64)

    def range_of_number(self, numbers: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_number, numbers, "right") - 1

    def pieces(self, ranges: np.ndarray) -> Iterator[tuple[int, slice]]:
        """The stretches of an ascending array of ranges."""
        own, start = np.unique(ranges, return_index=True)
        for r, a, b in zip(own.tolist(), start.tolist(), [*start[1:].tolist(), len(ranges)]):
            yield r, slice(a, b)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of sorted word hashes; -1 where a word is unknown."""
        found = np.full(len(hashes), -1, np.int64)
        for r, own in self.pieces(self.range_of_hash(hashes)):
            at = lookup(self.array("words", r), hashes[own])
            found[own] = np.where(at < 0, -1, at + self.first_number[r])
        return found

    def values(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """An array's values at ascending word numbers."""
        found = np.zeros(len(numbers))
        for r, own in self.pieces(self.range_of_number(numbers)):
            found[own] = self.array(name, r)[numbers[own] - self.first_number[r]]
        return found


def lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where sorted ``wanted`` stand in sorted ``keys``; -1 if absent."""
    if not len(keys):
        return np.full(len(wanted), -1, np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def pair_keys(tokens: np.ndarray, starts: np.ndarray, numbers: np.ndarray, end: int) -> np.ndarray:
    """Keys of each token and the one before it; the end stands before a text's first word."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[starts] = end
    return before.astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64)


def train(texts: DataFrame) -> BigramModel:
    """Count and smooth a model over all texts of a one-column frame.

    The arrays are written under the cluster's shared folder.  There are as many
    key ranges as the session has shuffle partitions.
    """
    spark = texts.sparkSession
    folder = f"{shared_folder(spark)}/bigrams-{uuid.uuid4().hex}"
    model = BigramModel(folder, int(spark.conf.get("spark.sql.shuffle.partitions")), np.zeros(1, np.int64), 0)

    def count_words(batches):
        return counted(batches, lambda tokens, starts: tokens, model.range_of_hash)

    def store_words(key, table):
        words, counts = unpacked(table)
        save_array(f"{folder}/words-{key[0].as_py()}.npy", words)
        save_array(f"{folder}/counts-{key[0].as_py()}.npy", counts)
        return pa.table({"range": key[0:1], "words": [len(words)], "tokens": [int(counts.sum())]})

    stored = (texts.mapInArrow(count_words, PACKED).groupBy("range")
              .applyInArrow(store_words, "range int, words long, tokens long").collect())
    sizes = np.zeros(model.ranges, np.int64)
    for r in stored:
        sizes[r["range"]] = r["words"]
    for r in set(range(model.ranges)) - {r["range"] for r in stored}:
        save_array(f"{folder}/words-{r}.npy", np.zeros(0, np.uint64))
        save_array(f"{folder}/counts-{r}.npy", np.zeros(0, np.int64))
    model.first_number = np.cumsum(sizes) - sizes
    model.tokens = sum(r["tokens"] for r in stored)
    if sizes.sum() >= 2**32:
        raise ValueError("more than 2^32 distinct words")
    return _with_pairs(model, texts, sizes)


def _with_pairs(model: BigramModel, texts: DataFrame, sizes: np.ndarray) -> BigramModel:
    folder = model.folder
    spark = texts.sparkSession

    def count_pairs(batches):
        def keys(tokens, starts):
            distinct, place = np.unique(tokens, return_inverse=True)
            numbers = model.numbers(distinct)
            return pair_keys(tokens, starts, numbers[place], int(numbers[0]))

        return counted(batches, keys, lambda k: model.range_of_number((k >> np.uint64(32)).astype(np.int64)))

    def store_pairs(key, table):
        r = key[0].as_py()
        pairs, counts = unpacked(table)
        save_array(f"{folder}/pairs-{r}.npy", pairs)
        save_array(f"{folder}/pair_counts-{r}.npy", counts.astype(np.min_scalar_type(int(counts.max()))))
        # Every distinct pair is one more word that its second word follows.
        second, follows = np.unique(pairs & np.uint64(0xFFFFFFFF), return_counts=True)
        out = packed(second, follows, model.range_of_number(second.astype(np.int64)))
        seen = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        return pa.Table.from_batches([out]).append_column("seen", pa.array([seen.tolist()] + [None] * (len(out) - 1), pa.list_(pa.int64())))

    # Read twice below, but made once: the pairs' files are written on the way.
    path = f"{folder}/followers.parquet"
    (texts.mapInArrow(count_pairs, PACKED).groupBy("range").applyInArrow(store_pairs, PACKED + ", seen array<long>")
     .write.parquet(path))
    followers = spark.read.parquet(path)
    seen = followers.where("seen is not null").select(*[F.coalesce(F.sum(F.get("seen", F.lit(i))), F.lit(0)) for i in range(4)]).first()
    model.pair_discounts = less = discounts(np.array(seen))

    def store_followed(key, table):
        r = key[0].as_py()
        words, follows = unpacked(table)
        dense = np.zeros(sizes[r], np.int64)
        dense[words.astype(np.int64) - model.first_number[r]] = follows
        save_array(f"{folder}/followed-{r}.npy", dense)
        seen = np.bincount(np.minimum(follows, 5), minlength=6)[1:5]
        return pa.table({"pairs": [int(follows.sum())], "seen": pa.array([seen.tolist()], pa.list_(pa.int64())),
                         "many": [int((follows > 2).sum())]})

    rows = followers.drop("seen").groupBy("range").applyInArrow(store_followed, "pairs long, seen array<long>, many long").collect()
    total = max(1, sum(r["pairs"] for r in rows))
    seen = np.array([r["seen"] for r in rows]).reshape(-1, 4).sum(axis=0)
    less_alone = discounts(seen)
    spared = (less_alone[0] * seen[0] + less_alone[1] * seen[1] + less_alone[2] * sum(r["many"] for r in rows)) / total
    model.unseen = float(spared if rows else 1.0) / (int(sizes.sum()) + 1)

    def smooth(batches):
        for batch in batches:
            for r in batch.column(0).to_pylist():
                if not sizes[r]:
                    continue
                counts = model.array("pair_counts", r).astype(np.int64)
                context = (model.array("pairs", r) >> np.uint64(32)).astype(np.int64) - model.first_number[r]
                left = np.bincount(context, np.array([0.0, *less])[np.minimum(counts, 3)], sizes[r])
                save_array(f"{folder}/spared-{r}.npy", left / np.bincount(context, counts, sizes[r]))
                followed = model.array("followed", r)
                save_array(f"{folder}/alone-{r}.npy", discounted(followed, less_alone) / total + model.unseen)
            yield batch

    spark.range(0, model.ranges, 1, model.ranges).mapInArrow(smooth, "id long").count()
    return model


def score_batches(model: BigramModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: tokens, known tokens, and the log10 probabilities of the text by word counts alone and by the model."""
    hasher, less = Hasher(), model.pair_discounts
    words = int(model.first_number[-1]) + len(model.array("words", model.ranges - 1))
    for batch in batches:
        for row, data, offsets in parts(batch.column(1), PART_BYTES):
            tokens, starts = tokens_of(hasher, data, offsets)
            distinct, place = np.unique(tokens, return_inverse=True)
            numbers = model.numbers(distinct)
            known = numbers >= 0
            counts, alone, spared = np.zeros(len(distinct)), np.full(len(distinct), model.unseen), np.ones(len(distinct))
            for name, values in (("counts", counts), ("alone", alone), ("spared", spared)):
                values[known] = model.values(name, numbers[known])
            base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (words + 1)))[place]

            before = np.empty_like(place)
            before[1:] = place[:-1]
            before[starts] = 0  # the end has the lowest hash
            chance = alone[place] * spared[before]
            both = np.flatnonzero(known[place] & known[before])
            keys = numbers[before[both]].astype(np.uint64) << np.uint64(32) | numbers[place[both]].astype(np.uint64)
            order = np.argsort(keys)
            keys, both = keys[order], both[order]
            for r, own in model.pieces(model.range_of_number((keys >> np.uint64(32)).astype(np.int64))):
                at = lookup(model.array("pairs", r), keys[own])
                met = at >= 0
                n, here = model.array("pair_counts", r)[at[met]].astype(np.int64), both[own][met]
                chance[here] += discounted(n, less) / counts[before[here]]
            sums = [np.add.reduceat(x, starts) for x in (known[place].astype(np.int64), base, np.log10(chance))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(starts)), pa.array(np.diff(np.r_[starts, len(tokens)])), *map(pa.array, sums)],
                ["id", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``learns`` holds and score all rows.

    Returns (<id_col>, n_tokens, n_known, train_tokens, base_score, score,
    perplexity).  Tokens are the words between ASCII white space, A-Z in lower
    case, and an end after each text; a NULL text has only its end.  Scores are
    log10 probabilities of the whole text.  With no training rows every token is
    unknown.  Rows are scored alone, so repeated rows repeat.
    """
    model = train(docs.where(F.coalesce(learns, F.lit(False))).select(text_col))
    kind = docs.schema[id_col].dataType.simpleString()
    scored = (docs.select(F.col(id_col).alias("id"), text_col)
              .mapInArrow(lambda batches: score_batches(model, batches),
                          f"id {kind}, n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.tokens).alias("train_tokens"),
                         "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
