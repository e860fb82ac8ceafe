"""Drawing documents that look like a target collection.

Every run of words is a feature, thrown into a bucket by its CRC-32.  A bucket
gains what the target holds more of it than the documents do, a document weighs
the sum of its features' gains, and documents are drawn without replacement by
weight plus Gumbel noise: the highest scores stay.

A text is read once, as its words with one space between them, keeping the
running CRC at every word.  The CRC of any run of words then follows from the
running ones at its two ends: CRCs are linear over GF(2), so what stands before
the run cancels out once it is shifted by the run's length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.rows import ranked_rows
from tillroll.llm.text_hashes import parts
from tillroll.sinks.storage import ensure_checkpoint_dir

#: Letters, digits and everything beyond ASCII make words; A-Z count as lower case, the rest as spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Lengths are shifted by six binary digits at a time.
DIGIT = 6


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by what it makes of each value of each byte."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def shift_tables(digits: int = 6) -> np.ndarray:
    """By place and digit, the map that shifts a CRC by digit * 64**place zero bytes."""
    low = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        low = np.where(low & 1, low >> 1 ^ np.uint32(0xEDB88320), low >> 1)
    # One zero byte: the lowest byte is folded in, the others move down.
    step = np.stack([low] + [np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3)])
    tables = np.empty((digits, 1 << DIGIT, 4, 256), np.uint32)
    for place in tables:
        place[0] = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
        for digit in range(1, 1 << DIGIT):
            place[digit] = _apply(step, place[digit - 1])
        step = _apply(step, place[-1])
    return tables


class RunFinder:
    """Finds the CRC-32 of every run of words in texts."""

    def __init__(self, longest: int):
        self.longest = longest
        self.tables = shift_tables()

    def shifted(self, crc: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Each CRC after ``length`` more zero bytes."""
        crc = crc.copy()
        for place, table in enumerate(self.tables):
            digit = length >> DIGIT * place & (1 << DIGIT) - 1
            some = np.flatnonzero(digit)
            if not len(some):
                continue
            d, c = digit[some], crc[some]
            crc[some] = table[d, 0, c & 255] ^ table[d, 1, c >> 8 & 255] ^ table[d, 2, c >> 16 & 255] ^ table[d, 3, c >> 24]
        return crc

    def runs(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For 1 word, 2 words and so on: CRCs of all runs, the text each stands in, and texts' word counts."""
        split = [text.translate(NORMAL).split() for text in texts]
        counts = np.array([len(words) for words in split], np.int64)
        text = np.repeat(np.arange(len(texts)), counts)
        words = [word for words in split for word in words]
        after = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
        before = self.shifted(after[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
        end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        start = np.concatenate([[0], end[:-1]])[:len(words)] + 1
        for n in range(1, self.longest + 1):
            first = np.arange(max(0, len(words) - n + 1))
            first = first[text[first] == text[first + n - 1]]
            last = first + n - 1
            yield after[last + 1] ^ self.shifted(before[first], end[last] - start[first]), text[first], counts


def _text_parts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[bytes]]]:
    for row, data, offsets in parts(batch.column(column)):
        stored = data.tobytes()
        yield row, [stored[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        finder, total = RunFinder(longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in _text_parts(batch, 0):
                for crc, _, _ in finder.runs(texts):
                    total += np.bincount(crc % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """Thousandths of the log of each bucket's share in ``target`` over its share in ``docs``, one added to all counts."""
    here, there = (bucket_counts(df, longest, buckets, text_col).astype(float) for df in (docs, target))
    ratio = (there + 1) * (here.sum() + buckets) / ((here + 1) * (there.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, n_features and weight, the sum of the gains over a text's features (none: 0)."""
    added = ["n_words", "n_features", "weight"]
    docs = docs.drop(*added)
    column = docs.columns.index(text_col)

    def weigh_batches(batches):
        finder = RunFinder(longest)
        for batch in batches:
            for row, texts in _text_parts(batch, column):
                found, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
                for crc, text, words in finder.runs(texts):
                    found += np.bincount(text, minlength=len(texts))
                    weight += np.bincount(text, gains[crc % len(gains)], len(texts)).astype(np.int64)
                part = batch.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(words), pa.array(found), pa.array(weight)],
                                                 [*part.schema.names, *added])

    return docs.mapInArrow(weigh_batches, StructType([*docs.schema, *[StructField(name, LongType()) for name in added]]))


def score(weight: str, id_col: str, seed: str) -> Column:
    """The weight plus Gumbel noise that depends on the seed and the id alone; a NULL id counts as empty."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.col(weight) + F.floor(-1000 * F.log(-F.log((h + 0.5) / 2.0**32)))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
                   min_words: int = 20, seed: str = "2024", id_col: str = "doc_id", text_col: str = "text",
                   gains: np.ndarray | None = None) -> DataFrame:
    """Weight and score of every document, and the rank of those drawn to look like ``target``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, rounded down: those with the highest scores, ties to the smaller
    id.  Returns <id_col>, n_features, weight, score and rank (from 1; NULL if
    not drawn).  Features are all runs of 1 to ``longest`` words.  A NULL text
    has none and weighs 0; a NULL id comes last among equals; equal rows are
    drawn one by one; an empty table gives an empty result.  Only these few
    columns are sorted and stored, never the texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    if gains is None:
        gains = bucket_gains(docs, target, longest, buckets, text_col)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = weigh(narrow, gains, longest).withColumn("score", score("weight", "id", seed)).drop("text").checkpoint()
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = ranked_rows(scored, [long_enough.desc(), F.desc("score"), F.asc_nulls_last("id"), F.desc("n_features")], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: str = "2024", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The whole rows of the documents that ``rank_documents`` draws, in no special order.

    They are found by the last drawn score and id, so no text is shuffled.  Rows
    that share both stay together, so repeated ids can exceed the number drawn.
    """
    gains = bucket_gains(docs, target, longest, buckets, text_col)
    ranks = rank_documents(docs, target, percent, longest, buckets, min_words, seed, id_col, text_col, gains)
    last = ranks.where("rank IS NOT NULL").orderBy(F.desc("rank")).select("score", id_col).first()
    if last is None:
        return docs.limit(0)
    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    weighed = weigh(whole, gains, longest).withColumn("score", score("weight", "id", seed))
    # A NULL id comes last among equal scores.
    tie = F.lit(True) if last[1] is None else F.coalesce(F.col("id") <= last[1], F.lit(False))
    return (weighed.where((F.col("n_words") >= min_words) & ((F.col("score") > last[0]) | (F.col("score") == last[0]) & tie))
            .select("row.*"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
