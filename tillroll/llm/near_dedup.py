"""Near-duplicate texts by the Jaccard similarity of their word shingles.

One hash function orders all shingles, and a text's sketch is the smallest
hashes of its set.  Similar sets keep mostly the same hashes, so texts meet in
the inverted lists of kept hashes; each text is listed under the rarest of its
hashes, because passages that many texts share tell nothing about the rest.
The sketch of the union estimates a pair's similarity, and only likely pairs
are compared on their full sets.

What is asked is which texts are linked, not by which pairs.  Texts that lists
connect, directly or through others, form a group; no link leaves it.  A task
receives a group's full sets once and compares only texts that are not linked
yet, so pairs never become rows.  A group beyond a task's memory is taken apart
instead: its members are first compared with a random member of their lists,
and the remaining pairs are formed between texts that are not linked yet.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import BROADCAST_IDS, NUMBER, numbered, without_ids
from tillroll.llm.text_hashes import Hasher, mixed, parts, word_hashes
from tillroll.llm.workers import returning_memory
from tillroll.operators.graph import components_of_edges, connected_components
from tillroll.sinks.storage import ensure_checkpoint_dir

WORDS = 5
SIMILARITY = 0.8
#: Hashes in a sketch.  A pair at the threshold keeps fewer than SHARED_LEAST of them in common once in ten million.
SKETCH = 32
SHARED_LEAST = 13
#: Bytes of text hashed at a time, unless a single text is longer; a worker needs about 60 times as much.
HASHED_BYTES = 1 << 18
#: A group of at most so many texts, and bytes of shingle hashes, is compared within one task.
GROUP_TEXTS = 20_000
GROUP_BYTES = 32 << 20
#: In a larger group, pairs are formed at once when there are at most so many per listed text.
PAIRS_PER_ENTRY = 8
#: They are also formed once a turn leaves more than this share of them open: what is left in the lists is mostly unrelated.
LITTLE_GAIN = 0.9


def shingle_sets(hasher: Hasher, data: np.ndarray, offsets: np.ndarray, words: int):
    """Per text the sorted hashes of its distinct shingles."""
    hashes, bounds = word_hashes(hasher, data, offsets)
    joined = np.zeros(len(hashes), np.uint64)
    for n in range(words):
        joined[:len(hashes) - n] += mixed(hashes[n:] + np.uint64(n + 1)) if n < len(hashes) else np.uint64(0)
    joined = mixed(joined)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= words:
            yield np.unique(joined[start:end - words + 1])
        elif end > start:
            digest = hashlib.blake2b(hashes[start:end].tobytes(), digest_size=8).digest()
            yield np.frombuffer(digest, np.uint64)
        else:
            yield hashes[:0]


def _estimates(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Similarity by the sketch of the union; sketches are rows, filled up with the largest number."""
    both = np.sort(np.concatenate([first, second], axis=1), axis=1)
    real = both != np.iinfo(np.uint64).max
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    rank = np.cumsum(~again & real, axis=1)
    size = np.minimum(rank[:, -1], np.maximum(SKETCH, 1))
    return (again & (rank <= SKETCH)).sum(axis=1) / np.maximum(size, 1)


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    matrix = np.full((len(column), SKETCH), np.iinfo(np.uint64).max, np.uint64)
    for row, value in zip(matrix, column):
        kept = np.frombuffer(value.as_py(), np.uint64)
        row[:len(kept)] = kept
    return matrix


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(id, n, same, sketch): size of the set, a digest of it, and its smallest hashes."""

    def sketch(batches):
        hasher = Hasher()
        for batch in batches:
            for row, data, offsets in parts(batch.column(1), HASHED_BYTES):
                sets = list(shingle_sets(hasher, data, offsets, words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([s[:SKETCH].tobytes() for s in sets], pa.binary())], ["id", "n", "same", "sketch"])

    return docs.mapInArrow(returning_memory(sketch), "id long, n long, same binary, sketch binary")


def _listed(texts: DataFrame, similarity: float) -> DataFrame:
    """(hash, id, n): every text under the rarest hashes of its sketch, where others are listed too."""

    def spread(batches):
        for batch in batches:
            kept = [np.frombuffer(s.as_py(), np.int64) for s in batch.column(2)]
            row = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*kept, np.zeros(0, np.int64)])), batch.column(0).take(pa.array(row)),
                                              batch.column(1).take(pa.array(row))], ["hash", "id", "n"])

    entries = texts.select("id", "n", "sketch").mapInArrow(returning_memory(spread), "hash long, id long, n long")
    common = entries.groupBy("hash").count().where("count > 1")
    # Ordered by rarity, two similar sketches share one of their first hashes.  Hashes of one text alone come first.
    shared = (entries.join(common, "hash").groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("count", "hash"))).alias("hashes")))
    size = F.least("n", F.lit(SKETCH))
    needed = F.when(F.col("n") <= SKETCH, F.floor(size * (similarity - 0.1))).otherwise(SHARED_LEAST)
    alone = size - F.size("hashes")
    first = F.greatest(size - needed + 1 - alone, F.lit(0)).cast("int")
    return shared.select("id", "n", F.explode(F.slice("hashes", F.lit(1), first)).alias("h")).select("h.hash", "id", "n")


def _likely(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose sizes and sketches allow the similarity, with the estimate."""
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(end), F.col("sketch").alias(f"{end}_sketch")), end)

    def estimate(batches):
        for batch in batches:
            value = _estimates(*(_sketch_matrix(batch.column(i)) for i in (2, 3)))
            likely = pa.array(value >= min(similarity / 2, SHARED_LEAST / SKETCH))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(value)], ["a", "b", "estimate"]).filter(likely)

    return pairs.select("a", "b", "a_sketch", "b_sketch").mapInArrow(returning_memory(estimate), "a long, b long, estimate double")


def link_sets(ids: np.ndarray, sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the smallest id that it is linked with, directly or through others, or its own.

    Sets are sorted hashes.  A set is compared with all others or belongs to the
    largest component, so that one of any two unlinked sets has met the other.
    """
    names, root = np.unique(ids, return_inverse=True)
    size = np.array([len(s) for s in sets])
    kept = np.minimum(size, SKETCH)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(size)[:-1])
    sketches = np.full((len(sets), SKETCH), np.iinfo(np.uint64).max, np.uint64)
    for row, s in zip(sketches, sets):
        row[:min(len(s), SKETCH)] = s[:SKETCH]
    listed = np.concatenate([c[:SKETCH] for c in codes])
    order = np.argsort(listed, kind="stable")
    members = np.repeat(np.arange(len(sets)), kept)[order]
    ends = np.searchsorted(listed[order], np.arange(len(values) + 1))
    percent, least = round(similarity * 100), min(similarity / 2, SHARED_LEAST / SKETCH)
    waiting, inside = np.ones(len(sets), bool), np.zeros(len(values), bool)
    while len(rest := np.flatnonzero(waiting & (root != np.bincount(root).argmax()))):
        one = rest[0]
        waiting[one] = False
        shared = np.bincount(np.concatenate([members[ends[c]:ends[c + 1]] for c in codes[one][:SKETCH]]), minlength=len(sets))
        fits = np.minimum(size, size[one]) * 100 >= percent * np.maximum(size, size[one])
        others = np.flatnonzero((shared > 0) & fits & (root != root[one]))
        others = others[_estimates(np.broadcast_to(sketches[one], (len(others), SKETCH)), sketches[others]) >= least]
        inside[codes[one]] = True
        for other in others[np.argsort(-shared[others], kind="stable")]:
            if root[other] != root[one]:
                both = np.count_nonzero(inside[codes[other]])
                if 100 * both >= percent * (size[one] + size[other] - both):
                    low, high = sorted((root[one], root[other]))
                    root[root == high] = low
        inside[codes[one]] = False
    return names[root]


def _linked_within(docs: DataFrame, members: DataFrame, few: bool, similarity: float, words: int) -> DataFrame:
    """(node, component) of the texts among ``members`` (id, group), each group compared in one task."""

    def full_sets(batches):
        hasher, seen = Hasher(), set()
        for batch in batches:
            for row, data, offsets in parts(batch.column(1), HASHED_BYTES):
                sets = [s.tobytes() for s in shingle_sets(hasher, data, offsets, words)]
                part = pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), batch.column(2).slice(row, len(sets)),
                                                   pa.array(sets, pa.binary())], ["id", "group", "set"])
                # A row that is repeated with its id is sent on once.
                keys = [(i, hashlib.blake2b(s, digest_size=16).digest()) for i, s in zip(part.column(0).to_pylist(), sets)]
                new = []
                for key in keys:
                    new.append(key not in seen)
                    seen.add(key)
                yield part.filter(pa.array(new, pa.bool_()))

    def link(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["set"]]
        return pa.table({"node": ids, "component": link_sets(ids, sets, similarity)})

    sets = (docs.join(F.broadcast(members) if few else members, "id").select("id", "text", "group")
            .mapInArrow(returning_memory(full_sets), "id long, group long, set binary"))
    return sets.groupBy("group").applyInArrow(link, "node long, component long").distinct()


def _similar(pairs: DataFrame, docs: DataFrame, similarity: float, words: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    pairs = pairs.select("a", "b").checkpoint()
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    percent = round(similarity * 100)

    def full_sets(batches):
        hasher = Hasher()
        for batch in batches:
            for row, data, offsets in parts(batch.column(1), HASHED_BYTES):
                sets = [s.tobytes() for s in shingle_sets(hasher, data, offsets, words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary())], ["id", "set"])

    def compare(batches):
        for batch in batches:
            kept = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sets = docs.join(ids, "id", "left_semi").mapInArrow(returning_memory(full_sets), "id long, set binary")
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("set").alias(f"{end}_set")), end)
    return pairs.select("a", "b", "a_set", "b_set").mapInArrow(returning_memory(compare), "a long, b long").checkpoint()


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which texts are linked, directly or through others, by similar shingle sets.

    Returns (<id_col>, n_shingles, component_id, kept), one row per row of
    ``docs``: the size of its set, the smallest id it is linked with, itself
    included, and whether that is its own.  Words are separated by ASCII white
    space, A-Z in lower case; a text shorter than a shingle is one shingle, and
    one without words, or NULL, is linked with nothing.  Ids are whole numbers;
    a row with a NULL id is kept alone.  Rows that repeat an id count as one text each
    and share the component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = _sketches(docs, words).checkpoint()
    texts = (sketched.where("n > 0 and id is not null").groupBy("same", "n")
             .agg(F.min(F.struct("id", "sketch")).alias("first")).select("same", "n", "first.*").checkpoint())
    linked = _links(docs, texts, similarity, words)
    component = F.coalesce("component", "first")
    groups = (texts.select("same", F.col("id").alias("first")).join(linked, F.col("first") == F.col("node"), "left")
              .select("same", component.alias("component")))
    found = sketched.drop("sketch").join(groups, "same", "left")
    own = F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    own = F.when(F.col("id").isNotNull(), own)
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"),
                        own.eqNullSafe(F.col("id")).alias("kept"))


def _links(docs: DataFrame, texts: DataFrame, similarity: float, words: int) -> DataFrame:
    """(node, component) of all linked texts with different sets."""
    entries = _listed(texts, similarity).checkpoint()
    groups = connected_components(entries.select(F.col("id").alias("node"), F.col("hash").alias("attr")))
    members = (entries.select("id", "n").distinct().join(groups, F.col("id") == F.col("node"))
               .select("id", "n", F.col("component").alias("group")).checkpoint())
    large = (members.groupBy("group").agg(F.count(F.lit(1)).alias("texts"), (F.sum("n") * 8).alias("bytes"))
             .where((F.col("texts") > GROUP_TEXTS) | (F.col("bytes") > GROUP_BYTES)).select("group").checkpoint())
    few = members.count() <= BROADCAST_IDS
    if not large.count():
        return _linked_within(docs, members.drop("n"), few, similarity, words).checkpoint()
    small = _linked_within(docs, members.drop("n").join(large, "group", "left_anti"), few, similarity, words)
    apart = entries.join(members.join(large, "group", "left_semi").select("id").distinct(), "id", "left_semi")
    return small.union(_links_across(docs, texts, apart.select("hash", "id", "n").checkpoint(), similarity, words)).checkpoint()


def _links_across(docs: DataFrame, texts: DataFrame, entries: DataFrame, similarity: float, words: int) -> DataFrame:
    """(node, component) of the linked texts among ``entries``, whose groups no task could hold."""
    members, size = entries.count(), "least(m.n, o.n) >= {0} * greatest(m.n, o.n)".format(similarity)
    links = None
    components = None
    before = float("inf")
    turn = 0
    while True:
        turn += 1
        now = entries.withColumn("c", F.col("id"))
        if components is not None:
            now = (entries.join(components, F.col("id") == F.col("node"), "left")
                   .select("hash", "id", "n", F.coalesce("component", "id").alias("c")).checkpoint())
        shares = now.groupBy("hash", "c").count()
        lists = (shares.groupBy("hash").agg(F.sum("count").alias("size"), F.max_by("c", F.struct("count", "c")).alias("main"),
                                            F.max("count").alias("most"), F.count(F.lit(1)).alias("parts"))
                 .where("parts > 1").checkpoint())
        open_pairs = lists.agg(F.sum((F.col("size") - F.col("most")) * F.col("size"))).first()[0] or 0
        if not open_pairs:
            return components if components is not None else components_of_edges(entries.selectExpr("id a", "id b"))
        last = open_pairs <= PAIRS_PER_ENTRY * max(members, 1) or open_pairs > LITTLE_GAIN * before
        before = open_pairs
        now = now.join(lists.select("hash", "main"), "hash")
        if last:
            # One of two texts that aren't linked yet is outside of the list's largest group.
            pairs = (now.where("c != main").alias("m").join(now.alias("o"), F.expr(f"m.hash = o.hash and m.c != o.c and {size}"))
                     .select(F.least("m.id", "o.id").alias("a"), F.greatest("m.id", "o.id").alias("b")).distinct())
            pairs = _likely(pairs, texts, similarity)
        else:
            chosen = now.groupBy("hash").agg(F.min_by(F.struct("id", "n", "c"), F.xxhash64("id", "hash", F.lit(turn))).alias("o"))
            pairs = (now.alias("m").join(chosen, "hash").where(F.expr(f"m.c != o.c and {size}"))
                     .select(F.col("m.id").alias("a"), F.col("o.id").alias("b")).distinct())
            pairs = (_likely(pairs, texts, similarity).groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b")))
        found = _similar(pairs, docs, similarity, words)
        links = found if links is None else links.union(found)
        components = components_of_edges(links)
        if last:
            return components


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of near duplicates; columns unchanged.

    Every row is judged by its own text, also if it shares its id or has none.
    Of equal rows one stays, even without words.
    """
    rows = numbered(docs, id_col, text_col)
    own = F.col(id_col).cast("long")
    least, most, last = rows.agg(F.coalesce(F.min(own), F.lit(0)), F.coalesce(F.max(own), F.lit(0)), F.coalesce(F.max(NUMBER), F.lit(0))).first()
    # Rows without an id of their own get free numbers above all ids, or below them if there are too few.
    free = F.lit(most + 1) + F.col(NUMBER) if most + 1 + last < 2**63 else F.lit(least - 1) - F.col(NUMBER)
    alone = (F.col(NUMBER) == 0) & own.isNotNull()
    shared = rows.where(F.col(NUMBER) > 0).select(free.alias("row"), F.col(id_col).alias("id"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("digest"))
    first = shared.groupBy("id", "digest").agg(F.min("row").alias("row"))
    rows = rows.withColumn(NUMBER, F.when(alone, own).otherwise(free))
    groups = near_duplicate_groups(rows, similarity, words, NUMBER, text_col)
    dropped = groups.where(~F.col("kept")).select(NUMBER).union(shared.select("row").exceptAll(first.select("row")))
    return without_ids(rows, dropped, NUMBER).drop(NUMBER)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
