"""Packing, vector codes and resampling against brute-force versions, on small rows with odd ones among them.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import codebooks, packing, queries, resampling
from tillroll.sinks.storage import shared_folder

#: Columns named like those that operators make for themselves.
SCHEMA = "doc_id long, text string, id long, weight string, row int, score string, n_words int, length int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 7, "x", 1, "y", 2, 3) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(7)
    vocabulary = ["alpha", "Beta", "gamma,", "délta", "Straße", "42", "it's", "ζῆτα", "日本", "over-under", "É", "don't!'s"]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(1, 90))) for _ in range(60)]
    texts += [None, "", " ", "\n\t", "x" * 70_000, " ".join(["again"] * 5000), "a\x1cb\x01c\x7f", "İstanbul Σ ΑΣ J̌",
              "<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>b", " no break\u0085"]
    rows = list(enumerate(texts))
    return rows + [rows[3], rows[3], (None, texts[5]), (None, None)]


def test_binary_lengths():
    assert packing.binary_lengths(2048 * 2 + 13, 2048) == [2048, 2048, 8, 4, 1]
    assert packing.binary_lengths(1, 1) == [1]


@pytest.mark.parametrize("longest", [1, 64, 2048])
def test_packed_sequences_join_up_to_each_documents_ids(spark, rows, longest):
    rows = rows if longest > 1 else rows[:20]
    packed = packing.pack_documents(frame(spark, rows), queries.word_vocabulary(), longest=longest, end_id=9)
    stored = packing.write_buckets(packed, f"{shared_folder(spark)}/{uuid.uuid4().hex}").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for i, text in rows:
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [9], 0
        for length in packing.binary_lengths(len(ids), longest):
            expected[i, at, length, np.array(ids[at:at + length], "<u4").tobytes(), len(ids)] += 1
            at += length
    assert Counter((r["doc_id"], r["start"], r["length"], bytes(r["ids"]), r["doc_tokens"]) for r in stored) == expected
    assert len({r["sequence_id"] for r in stored}) == len(stored)


def test_packing_needs_a_power_of_two_and_takes_an_empty_table(spark, rows):
    with pytest.raises(ValueError):
        packing.pack_documents(frame(spark, rows), queries.word_vocabulary(), longest=1000)
    none = packing.pack_documents(frame(spark, rows).limit(0), queries.word_vocabulary())
    assert packing.write_buckets(none, f"{shared_folder(spark)}/{uuid.uuid4().hex}").count() == 0


def test_cover_tree_covers_and_separates():
    points = np.random.default_rng(1).integers(-50, 50, (400, 3))
    points[300:] = points[0]
    order, levels = codebooks.cover_tree(points)
    assert sorted(order) == list(range(400))
    ordered = points[order]
    reach = ((points - points[0]) ** 2).sum(1).max()
    for upper, start in zip(levels, levels[1:]):
        reach = reach / 4 if reach >= 4 else 0
        assert set(upper) <= set(start)
        for a, b in zip(start, [*start[1:], 400]):
            assert ((ordered[a:b] - ordered[a]) ** 2).sum(1).max() <= reach
        for a, b in zip(upper, [*upper[1:], 400]):
            centres = ordered[start[(start >= a) & (start < b)]]
            apart = ((centres[:, None] - centres) ** 2).sum(2)
            assert (apart[~np.eye(len(centres), dtype=bool)] > reach).all()


def brute_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of integer vectors in the order of their ids, comparing everything."""
    cut = np.array(vectors, np.int64).reshape(len(vectors), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        far = ((cut[:, :, None] - books) ** 2).sum(3)
        code = far.argmin(2)
        if turn < rounds:
            for part in range(parts):
                for entry in set(code[:, part]):
                    own = cut[code[:, part] == entry, part]
                    books[part, entry] = own.sum(0) // len(own)
    return code, far.min(2).sum(1), books


@pytest.mark.parametrize("entries", [1, 5, 200])
def test_codes_equal_brute_force(spark, entries):
    pick = random.Random(entries)
    good = [(i, [pick.choice([-2.0, -0.5, 0.25, pick.uniform(-1, 1)]) for _ in range(8)], pick.choice([None, 1, 2])) for i in range(80)]
    good += [(i, good[0][1], 1) for i in range(80, 120)] + [good[7], good[7]] + [(130, [250_000.0, -250_000.0] * 4, 2)]
    odd = [(-1, None, 1), (-2, [0.5] * 7 + [None], 1), (-3, [0.5] * 7 + [math.nan], 2), (-4, [math.inf] * 8, 2), (-5, [], 1),
           (-6, [1e300] * 8, 1), (200, [0.5] * 4, 1)]
    given = spark.createDataFrame([(i, v, label, "r", "c") for i, v, label in good + odd],
                                  "vec_id long, embedding array<double>, label int, row string, code string").repartition(4)
    coded, books = codebooks.product_codes(given, parts=4, entries=entries, rounds=2)
    got = codebooks.group_errors(coded).collect()
    good.sort(key=lambda r: r[0])
    code, error, expected = brute_codes([[math.floor(256 * x) for x in v] for _, v, _ in good], 4, entries, 2)
    assert (books == expected).all()
    sums = Counter()
    for (_, _, label), e in zip(good, error):
        sums[label] += int(e)
    assert Counter((r["vec_id"], r["row"], bytes(r["code"]), r["error"], r["label_error"]) for r in got) == Counter(
        (i, "r", bytes(c.astype(np.uint8)), int(e), sums[label]) for (i, _, label), c, e in zip(good, code, error))
    assert codebooks.books_digest(books) == hashlib.sha256(",".join(str(x) for x in expected.ravel()).encode()).hexdigest()


def test_codes_of_no_vectors(spark):
    coded, books = codebooks.product_codes(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.columns == ["vec_id", "embedding", "code", "error"] and coded.count() == 0 and books.size == 0


def test_crc_of_every_run_of_words():
    texts = ["One twoé THREE", "", "x", "a-b c " + "long" * 40_000 + " d e"]
    found = resampling.RunFinder(3).runs([t.encode() for t in texts])
    for n, (crc, text, _) in enumerate(found, 1):
        split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower()) for t in texts]
        expected = [(zlib.crc32(" ".join(w[i:i + n]).encode()), t) for t, w in enumerate(split) for i in range(len(w) - n + 1)]
        assert list(zip(crc.tolist(), text.tolist())) == expected


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, rows, longest):
    target = ["alpha beta over under", "Alpha straße", None]

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    here, there = Counter(), Counter()
    for _, text in rows:
        here.update(features(text)[1])
    for text in target:
        there.update(features(text)[1])
    s, t = sum(here.values()), sum(there.values())
    gain = [math.floor(1000 * math.log((there[b] + 1) * (s + 50) / ((here[b] + 1) * (t + 50)))) for b in range(50)]
    scored = []
    for i, text in rows:
        words, found = features(text)
        h = int(hashlib.sha256(f"s:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scored.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words, text))
    drawn = sorted((r for r in scored if r[4] >= 5), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = drawn[:len(drawn) * 30 // 100]
    expected = Counter((*r[:4], n) for n, r in enumerate(drawn, 1))
    undrawn = Counter(r[:4] for r in scored) - Counter(r[:4] for r in drawn)
    expected.update((*r, None) for r in undrawn.elements())

    docs, benchmark = frame(spark, rows), spark.createDataFrame([(text,) for text in target], "text string")
    settings = dict(percent=30, longest=longest, buckets=50, min_words=5, seed="s")
    assert Counter(map(tuple, resampling.rank_documents(docs, benchmark, **settings).collect())) == expected
    sample = resampling.resample(docs, benchmark, **settings)
    assert sample.columns == docs.columns
    assert {tuple(r) for r in sample.collect()} == {(r[0], r[5], 7, "x", 1, "y", 2, 3) for r in drawn}


def test_resampling_nothing(spark, rows):
    docs = frame(spark, rows)
    assert resampling.rank_documents(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs.where(F.col("text") == ""), docs).count() == 0
