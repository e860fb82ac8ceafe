"""The corpus operators against brute-force versions, on small texts with odd rows.

All texts, addresses, numbers and secrets are made up for the tests.
"""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import time
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.llm import bpe, exact_dedup, mixing, near_dedup, ngram_lm, pii, queries, repeats, sharding, topk, toxicity
from tillroll.sinks.storage import shared_folder

#: Columns named like those that operators make for themselves.
SCHEMA = "doc_id long, text string, source string, id long, keep_id string, turn int, shard string, score string, component string, n int"


def frame(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, s, 7, "x", 1, "y", "z", "c", 3) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma,", "délta", "Straße", "42", "it's", "ζῆτα", "日本", "over", "under", "é"]
    base = [" ".join(pick.choices(vocabulary, k=pick.randint(1, 90))) for _ in range(60)]
    near = [t.replace("over", "OVER", 1) + " end" for t in base[:20]]
    shared = " ".join(pick.choices(vocabulary, k=40))
    passages = [f"{pick.random()} {shared} {pick.random()}" for _ in range(12)]
    return base + near + passages + base[:5] + [t.upper() for t in base[5:8]] + [
        None, "", " ", "\n\t", "one", "ONE", "x" * 70_000, "ab" * 300, " ".join(["again"] * 3000), "İstanbul Σ ΑΣ a\x1cb", None]


def test_exact_duplicates(spark, texts):
    got = {r["doc_id"]: r for r in exact_dedup.duplicate_marks(frame(spark, texts), salts=3).collect()}
    groups: dict = {}
    for i, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i])[1:] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.drop_exact_duplicates(frame(spark, texts))
    assert kept.columns == frame(spark, texts).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(max, groups.values()))


@pytest.mark.parametrize("group_texts", [near_dedup.GROUP_TEXTS, 3])
def test_near_duplicates_equal_all_pairs(spark, texts, group_texts, monkeypatch):
    """Also when groups of more than three texts are taken apart."""
    monkeypatch.setattr(near_dedup, "GROUP_TEXTS", group_texts)
    got = {r["doc_id"]: r for r in near_dedup.near_duplicate_groups(frame(spark, texts), 0.8, 4).collect()}
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    for i, s in enumerate(sets):
        assert tuple(got[i]) == (i, len(s), group[i], group[i] == i)


@pytest.mark.parametrize("group_texts", [near_dedup.GROUP_TEXTS, 50])
def test_near_duplicates_of_a_large_group(spark, monkeypatch, group_texts):
    """Hundreds of variants of one text form one group, also when pairs are formed in turns."""
    monkeypatch.setattr(near_dedup, "GROUP_TEXTS", group_texts)
    monkeypatch.setattr(near_dedup, "PAIRS_PER_ENTRY", 1)
    body = [f"w{i}" for i in range(120)]
    variants = [" ".join(body[:k] + [f"edit{k}"] + body[k + 1:]) for k in range(0, 120, 1)] + ["something else entirely here"]
    got = near_dedup.near_duplicate_groups(frame(spark, variants)).collect()
    assert Counter(r["component_id"] for r in got) == {0: 120, 120: 1}


def test_sets_are_linked_as_by_all_pairs():
    """Variants of a few sets at every similarity, with some ids twice."""
    pick = np.random.default_rng(3)
    for _ in range(20):
        bases = pick.integers(0, 2**63, (3, 150)).astype(np.uint64)
        sets = [np.unique(np.concatenate([b[pick.random(150) > pick.random() * 0.3], pick.integers(0, 2**63, 8).astype(np.uint64)]))
                for b in bases[pick.integers(0, 3, 60)]]
        ids = pick.integers(0, 500, 60)
        group = ids.copy()
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                both = len(np.intersect1d(a, b))
                if ids[i] == ids[j] or 100 * both >= 80 * (len(a) + len(b) - both):
                    group[group == max(group[i], group[j])] = min(group[i], group[j])
        assert near_dedup.link_sets(ids, sets, 0.8).tolist() == group.tolist()


def without_repeats(rows):
    """The result for (id, text) pairs, read in the given order."""
    seen = set()
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        yield i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept


def test_repeated_passages(spark, texts):
    got = repeats.cut_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert list(map(tuple, got)) == list(without_repeats(enumerate(texts)))


def test_repeated_passages_of_rows_that_share_or_lack_an_id(spark, texts):
    pick = random.Random(8)
    rows = [(pick.choice([None, 3, 5, i + 10, 2**63 - 2]), t) for i, t in enumerate(texts)]
    rows += rows[:30] + rows[60:90] * 2
    got = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, hashlib.sha256((r[1] or "").encode()).hexdigest()))
    assert Counter(map(tuple, got)) == Counter(without_repeats(rows))


def test_repeats_in_texts_longer_than_a_segment(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT", 1000)
    pick = random.Random(1)
    passage, other = ("".join(pick.choices("abcdefgh ", k=n)) for n in (700, 5000))
    row = repeats.cut_repeats(frame(spark, [other + passage + other[:600] + passage])).first()
    assert (row["n_removed"], row["n_spans"]) == (1300, 1)


def test_encoding_equals_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        got = {r["doc_id"]: r for r in bpe.encode_texts(frame(spark, texts + ["<|endoftext|>hello<|startoftext|>"]), file.read()).collect()}
    for i, text in enumerate(texts + ["<|endoftext|>hello<|startoftext|>"]):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["token_ids"] == ids and got[i]["n_tokens"] == len(ids)
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_encoding_knows_the_letters_that_the_library_knows():
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(queries.word_vocabulary())
    # Letters of recent Unicode versions, special tokens within words, and spaces beyond ASCII.
    made = ["a\u1c89b \ua7cbc", "x<|endoftext|>Y <|ENDOFTEXT|>", "a\u0085b\u3000c \u0130\u0301"]
    for text, (ids, decoded) in zip(made, bpe.WordEncoder(queries.word_vocabulary()).encode(made), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert memoryview(ids).cast("I").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_new_words_take_little_time_to_encode():
    from tokenizers import Tokenizer

    pick = random.Random(3)
    # Made-up words, nearly all of which stand in one place only.
    parts = ["th", "er", "on", "an", "re", "ing", "st", "ou"]
    made = [" ".join("".join(pick.choices(parts, k=pick.randint(2, 6))) for _ in range(400)) for _ in range(100)]
    library, own = [], []
    for _ in range(3):
        encoders = Tokenizer.from_str(queries.word_vocabulary()), bpe.WordEncoder(queries.word_vocabulary())
        start = time.process_time()
        expected = [encoders[0].encode(t, add_special_tokens=False).ids for t in made]
        middle = time.process_time()
        got = list(encoders[1].encode(made))
        library.append(middle - start)
        own.append(time.process_time() - middle)
        assert [memoryview(ids).cast("I").tolist() for ids, _ in got] == expected
    assert min(own) < 1.5 * min(library)


def test_encoding_stays_the_same_when_words_are_forgotten(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.WordEncoder(file.read())
    texts = [t or "" for t in texts]
    first = list(encoder.encode(texts))
    learned = len(encoder.chunk_ids)
    assert list(encoder.encode(texts[:20])) == first[:20]
    encoder.forget_rare()
    assert 0 < len(encoder.chunk_ids) < learned
    assert list(encoder.encode(texts)) == first


def test_mixing_sends_its_schedule_without_python_workers(spark, monkeypatch):
    docs = frame(spark, ["x"] * 6, ["a", None, "b"] * 2)

    def refuse(*_, **__):
        raise AssertionError("rows sent as Python objects are unpacked by Python workers")

    monkeypatch.setattr(type(spark.sparkContext), "parallelize", refuse)
    assert sorted(r["source"] or "" for r in mixing.mixing_order(docs).collect()) == ["", "", "a", "a", "b", "b"]


def test_shards_are_even_and_gapless(spark, texts):
    docs = frame(spark, texts).select("doc_id", "text", "n")
    got = sharding.shuffle_into_shards(docs, 8, seed=3, bucket_rows=10).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    slots: dict = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_into_shards(docs.repartition(5), 8, seed=3, bucket_rows=10).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in got} == {(r["doc_id"], r["shard"], r["slot"]) for r in again}


def test_shards_hold_whole_documents_in_slot_order(spark, texts, tmp_path):
    docs = frame(spark, texts).drop("shard")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before = set(glob.glob(f"{urlparse(shared_folder(spark)).path}/shards-*"))
    got = {r["doc_id"]: r for r in queries.sharded_documents(spark, str(tmp_path)).collect()}
    folder, = set(glob.glob(f"{urlparse(shared_folder(spark)).path}/shards-*")) - before
    stored = []
    for shard in range(queries.SHARDS):
        rows = [r for file in sorted(glob.glob(f"{folder}/shard={shard}/*.parquet")) for r in pq.ParquetFile(file).read().to_pylist()]
        assert [r.pop("slot") for r in rows] == list(range(len(rows)))
        assert all((got[r["doc_id"]]["shard"], got[r["doc_id"]]["slot"]) == (shard, slot) for slot, r in enumerate(rows))
        stored += rows
    assert sorted(stored, key=lambda r: r["doc_id"]) == [r.asDict() for r in docs.orderBy("doc_id").collect()]


def test_large_records_get_small_buckets(spark):
    docs = frame(spark, ["x" * 1000] * 64)
    sharded = sharding.shuffle_into_shards(docs, 2, size_col=F.octet_length("text"), bucket_bytes=4000)
    assert sharded.rdd.getNumPartitions() == 16 and sharded.count() == 64


def test_no_source_is_a_block_off_its_share(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)
    sources = ["big"] * 700 + ["mid"] * 200 + ["small"] * 60 + [None] * 40
    docs = frame(spark, [str(i) for i in range(1000)], sources)
    order = mixing.mixing_order(docs, {"big": 5, "mid": 3, "small": 1, None: 1}, block_rows=4).collect()
    assert sorted(r["doc_id"] for r in order) == list(range(1000))
    blocks = {r["turn"]: r["source"] for r in order}
    weight = {r["source"]: r["weight"] for r in order}
    had: Counter = Counter()
    for turn in range(min(max(t for t, s in blocks.items() if s == source) for source in weight)):
        had[blocks.get(turn)] += turn in blocks
        if turn in blocks:
            assert all(had[s] < weight[s] * (turn + 1) + 1 for s in weight)
    assert all(r["release"] <= r["turn"] < r["deadline"] for r in order)
    rows = Counter((r["source"], r["block"]) for r in order)
    assert rows == {(s, b): 4 for s, n in Counter(sources).items() for b in range(n // 4)}
    assert mixing.mix_sources(docs).columns == docs.columns and mixing.mix_sources(docs).count() == 1000


def test_mixed_documents_are_stored_whole_in_order(spark, texts, tmp_path):
    docs = frame(spark, texts, [("a", "b", None)[i % 3] for i in range(len(texts))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before = set(glob.glob(f"{urlparse(shared_folder(spark)).path}/mixed-*"))
    got = queries.mixed_documents(spark, str(tmp_path)).orderBy("turn", "row").collect()
    folder, = set(glob.glob(f"{urlparse(shared_folder(spark)).path}/mixed-*")) - before
    stored = [r for file in sorted(glob.glob(f"{folder}/*.parquet")) for r in pq.ParquetFile(file).read().to_pylist()]
    assert [r["doc_id"] for r in stored] == [r["doc_id"] for r in got]
    assert all(r["text"] == texts[r["doc_id"]] for r in stored) and len(stored) == len(texts)


def test_nearest_vectors_equal_sorting(spark):
    pick = random.Random(2)
    rows = [(i, [pick.randint(-9, 9) for _ in range(4)]) for i in range(300)] + [(i, [5, 5, 5, 5]) for i in range(300, 420)]
    odd = [(None, [1, 1, 1, 1]), (500, None), (550, [1, None, 1, 1]), (600, [3, 4]), (650, [1, 2])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = topk.nearest_vectors(vectors, F.col("vec_id") % 50 == 0, 5, query_block=3, vector_block=40).collect()
    expected = []
    for group in (rows, [(600, [3, 4]), (650, [1, 2])]):
        for i, v in group:
            if i % 50 == 0:
                best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in group if j != i)[:5]
                expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_bigram_probabilities_sum_to_one(spark):
    corpus = ["a b a c", "a b", "b c a b d", "c c a d", None, ""]
    docs = frame(spark, corpus + ["a b", "a unheard"])
    learns = F.col("doc_id") < len(corpus)
    got = {r["doc_id"]: r for r in ngram_lm.score_texts(docs, learns).collect()}
    assert (got[4]["n_tokens"], got[4]["n_known"]) == (1, 1) and (got[7]["n_tokens"], got[7]["n_known"]) == (3, 2)
    assert got[0]["train_tokens"] == sum(len(words(t)) + 1 for t in corpus)
    assert got[6]["score"] > got[7]["score"]

    model = ngram_lm.train(docs.where(learns).select("text"))
    every = {name: np.concatenate([model.array(name, r) for r in range(model.ranges) if len(model.array("words", r))])
             for name in ("alone", "spared", "counts", "pairs", "pair_counts")}
    assert every["alone"].sum() + model.unseen == pytest.approx(1)
    context = (every["pairs"] >> np.uint64(32)).astype(int)
    taken = np.bincount(context, ngram_lm.discounted(every["pair_counts"].astype(int), model.pair_discounts))
    assert taken / every["counts"] + every["spared"] == pytest.approx(np.ones(len(taken)))


def test_personal_data(spark):
    texts = ["mail jo.doe+x@mail.example.com or a@b", "call +1 (274) 555-0129 now", "at 10.0.0.255 not 10.0.0.256",
             "card 4111 1111 1111 1111 not 4111 1111 1111 1112", None, "", "é" * 10 + " 127.0.0.1", "1" * 50_000, "a@b.c_d@e.f", "." * 9000 + "@"]
    got = {r["doc_id"]: r["checked"] for r in pii.personal_data(frame(spark, texts)).collect()}
    found = {i: [(s["kind"], (texts[i] or "")[s["from"]:s["to"]]) for s in spans] for i, spans in got.items()}
    assert found == {0: [("email", "jo.doe+x@mail.example.com")], 1: [("phone", "+1 (274) 555-0129")], 2: [("ip", "10.0.0.255")],
                     3: [("card", "4111 1111 1111 1111")], 4: [], 5: [], 6: [("ip", "127.0.0.1")], 7: [],
                     8: [("email", "a@b.c"), ("email", "_d@e.f")], 9: []}
    clean = {r["doc_id"]: r["text"] for r in pii.redact(frame(spark, texts)).collect()}
    assert clean[0] == "mail <email> or a@b" and clean[4] is None


def test_every_example_teaches_what_personal_data_looks_like(spark, monkeypatch):
    """Made-up addresses, more than a small sample would hold."""
    taught, count = [], pii.counted

    def counted(examples):
        groups = count(examples)
        taught.append(groups.agg(F.sum("weight")).first()[0])
        return groups

    monkeypatch.setattr(pii, "counted", counted)
    texts = [" ".join(f"n{i}@host{j}.example" for i in range(100)) for j in range(70)]
    pii.personal_data(frame(spark, texts))
    assert taught == [7000]


def test_threshold_is_the_lowest_with_few_false_alarms(spark):
    scores = [(0.9, 1.0, 97.0), (0.8, 0.0, 1.0), (0.7, 1.0, 1.0), (0.6, 0.0, 3.0)]
    assert pii._threshold(spark.createDataFrame(scores, "p double, label double, weight double")) == pytest.approx(0.7, abs=1e-4)


def test_redaction_keeps_to_each_rows_own_spans(spark):
    """Made-up addresses in rows that share an id or lack one."""
    rows = [(1, "write to bob@example.org"), (1, "nothing here but ann@example.org"), (None, "a@b.example x"), (None, "xxxx yyyy c@d.example"),
            (None, None), (2, "192.0.2.7 and 192.0.2.8"), (1, "write to bob@example.org"), (3, "clean")]
    got = pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, "write to <email>"), (1, "nothing here but <email>"), (None, "<email> x"), (None, "xxxx yyyy <email>"), (None, None),
        (2, "<ip> and <ip>"), (1, "write to <email>"), (3, "clean")], key=str)


def test_shouting_is_found_in_linear_time():
    """The plain pattern takes minutes on a long text in capitals; on short ones both agree."""
    plain = re.compile(r"\b[A-Z]{4,}\b[^.?]*!")
    pick = random.Random(4)
    for _ in range(3000):
        text = "".join(pick.choices(["LOUD", "ABC", " ", "!", ".", "?", "x", "1", "_"], k=pick.randint(0, 12)))
        assert bool(toxicity.STYLES["~shouted"](text)) == bool(plain.search(text)), text
    started = time.monotonic()
    assert not toxicity.STYLES["~shouted"]("LOUD WORDS " * 100_000) and toxicity.STYLES["~shouted"]("LOUD WORDS " * 100_000 + "!")
    assert time.monotonic() - started < 5


def test_toxicity_on_held_out_labels(spark, data_root):
    """At least nine of ten toxic texts with unseen labels are found, and clean ones are left alone."""
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    weights = toxicity.fit(docs, labels.where(toxicity.learns()))
    measured = (toxicity.score(docs, weights).join(labels, "doc_id").where(~toxicity.learns())
                .groupBy("toxic", "predicted").count().collect())
    n = {(r["toxic"], r["predicted"]): r["count"] for r in measured}
    assert n[1, 1] >= 0.9 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.01 * n[0, 0]
    odd = frame(spark, [None, "", "you idiot, you stupid moron"])
    assert [r["doc_id"] for r in toxicity.drop_toxic(odd, weights).orderBy("doc_id").collect()] == [0, 1]


def test_empty_tables(spark):
    nothing = frame(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    results = [exact_dedup.duplicate_marks(nothing), near_dedup.near_duplicate_groups(nothing), repeats.cut_repeats(nothing),
               sharding.shuffle_into_shards(nothing, 8), mixing.mixing_order(nothing), mixing.mix_sources(nothing),
               ngram_lm.score_texts(nothing, F.lit(True)), pii.personal_data(nothing), toxicity.score(nothing, toxicity.fit(nothing, labels)),
               topk.nearest_vectors(vectors, F.lit(True), 5)]
    assert all(r.count() == 0 for r in results)


def test_rows_that_share_or_lack_an_id_are_dropped_by_their_own_text(spark):
    copy, near = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(61))
    rows = [(1, copy), (None, copy), (None, "without an id"), (None, "also without an id"), (5, copy), (5, "its own words stay here"),
            (9, "twice the very same"), (9, "twice the very same"), (None, "no id and twice"), (None, "no id and twice"), (7, ""), (7, "")]
    alone = [(None, "without an id"), (None, "also without an id"), (5, "its own words stay here"), (9, "twice the very same"),
             (None, "no id and twice"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert Counter(map(tuple, exact_dedup.drop_exact_duplicates(docs).collect())) == Counter(alone + [(5, copy)])
    docs = spark.createDataFrame([(i, near if i == 5 and t == copy else t) for i, t in rows], docs.schema).repartition(4)
    assert Counter(map(tuple, near_dedup.drop_near_duplicates(docs).collect())) == Counter(alone + [(1, copy)])


def test_workers_hold_no_texts_after_their_last_batch():
    class Frame:
        columns, schema = ["doc_id", "text"], None

        def mapInArrow(self, work, schema):
            return work

    def batches():
        yield pa.RecordBatch.from_pydict({"doc_id": range(2000), "text": ["a calm text " * 100] * 2000})

    before, rows = pa.total_allocated_bytes(), 0
    for batch in toxicity.drop_toxic(Frame(), {"": -3.0})(batches()):
        rows += len(batch)
    assert rows == 2000
    # Spark's writer, like this loop, still holds the last batch here.
    assert pa.total_allocated_bytes() - before < 100_000
