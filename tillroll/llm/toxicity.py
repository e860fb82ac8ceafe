"""Toxicity scores learned from many weak votes.

Words and word beginnings that stand out in toxic texts become lexicon voters,
a few patterns of style vote too, and so does the given label itself, which may
be wrong.  A generative model estimates how often each voter is right and how
far voters repeat each other, and gives every training text a probability of
being toxic.  A linear classifier learns from these probabilities and scores
all texts; it looks at the text alone.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import returning_memory
from tillroll.sinks.storage import ensure_checkpoint_dir

#: Labelled rows that the model is fitted on, about; more are thinned out evenly by a hash of their ids.
TRAINING_ROWS = 12_000
VOTERS = 600
THRESHOLD = 0.7
#: English insults, which vote even if no labelled text holds them.
INSULTS = ["idiot", "stupid", "moron", "loser", "trash", "scum", "pathetic", "worthless", "disgusting", "clown", "dumb", "filth"]
WORD = re.compile(r"[^\W\d_]+")
CAPITALS = re.compile(r"\b[A-Z]{4,}\b")
#: A task remembers the forms of so many words.
REMEMBERED_WORDS = 150_000
#: Rows are filtered so many at a time, because what stays is a copy.
FILTERED_ROWS = 1000


def _shouted(text: str) -> bool:
    """Whether a word in capitals has an exclamation mark after it in the same sentence; looks at each sentence once."""
    ends = ((sentence, sentence.rfind("!")) for sentence in re.split("[.?]", text)) if "!" in text else ()
    return any(CAPITALS.search(sentence, 0, end) for sentence, end in ends if end > 0)


STYLES = {"~masked": re.compile(r"\w[*#@$]{2,}\w").search, "~shouted": _shouted, "~urged": re.compile(r"[!?]{3,}").search}
#: A voter asks whether a text has at least so many matching words.
LEVELS = (1, 2, 4)
#: Or, for all words of the lexicon together, whether one in so many words matches.
DENSITIES = (100, 50, 25, 10)
BEGINNINGS = (3, 4, 5, 6)


def _forms(word: str) -> list[str]:
    return [word] + [word[:n] + "-" for n in BEGINNINGS if len(word) >= n]


def votes(text: str, forms_of) -> list[str]:
    """The voters that a text triggers, named by word or beginning and least count."""
    counts: Counter = Counter()
    words = WORD.findall(text.lower())
    for forms in filter(None, map(forms_of, words)):
        counts.update(forms)
        counts["~any"] += 1
    dense = [f"~dense {n}" for n in DENSITIES if counts["~any"] * n >= len(words) > 0]
    return (dense + [f"{form} {level}" for form, n in counts.items() for level in LEVELS if n >= level]
            + [name for name, style in STYLES.items() if style(text)])


def _sample(docs: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """A bounded, even part of the labelled rows with their texts: (id, text, toxic)."""
    known = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id is not null and toxic is not null")
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    thinned = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).groupBy("id").agg(F.max("toxic").alias("toxic"))
    # At most about TRAINING_ROWS rows of two numbers.
    return docs.join(F.broadcast(thinned), "id")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[str, float]:
    """Weights of a linear classifier by voter; ``""`` names the constant.

    ``labels`` holds <id_col> and toxic (0 or 1) for some of the rows of
    ``docs``.  Rows with a NULL id or label are left out.  If either class is
    missing, the built-in insults decide.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = _sample(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")), labels, id_col)

    def tally(batches):
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                counts[toxic.as_py()].update(votes(text.as_py(), _forms))
                counts[toxic.as_py()][""] += 1
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)],
                                         ["voter", "clean", "toxic"])

    tallied = sample.select("text", "toxic").mapInArrow(returning_memory(tally), "voter string, clean long, toxic long")
    totals = tallied.groupBy("voter").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    clean, toxic = next(((r["clean"], r["toxic"]) for r in totals.where("voter = ''").collect()), (0, 0))
    if not clean or not toxic:
        return {"": -3.0} | {f"{w} {n}": 1.5 for w in INSULTS for n in LEVELS}
    # Share of toxic texts found, less what false alarms cost.
    use = F.col("toxic") / toxic - 3 * F.col("clean") / clean
    best = (totals.where(~F.col("voter").rlike("^(~.*)?$") & (F.col("toxic") >= 3)).withColumn("use", use)
            .orderBy(F.desc("use"), "voter").limit(VOTERS).collect())
    voters = list(dict.fromkeys([r["voter"] for r in best] + [f"{w} 1" for w in INSULTS] + list(STYLES)
                                + [f"~any {n}" for n in LEVELS] + [f"~dense {n}" for n in DENSITIES]))

    cast, given = _ballots(sample, voters)
    chance = label_model(cast, given)
    weights = logistic(cast, chance)
    return dict(zip(["", *voters], weights.tolist()))


def _ballots(sample: DataFrame, voters: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Votes of the sample's texts (texts by voters) and their labels."""
    scan = _scanner(voters)
    place = {v: n for n, v in enumerate(voters)}

    def cast(batches):
        for batch in batches:
            rows = [[place[v] for v in votes(t.as_py(), scan) if v in place] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch.column(1)], ["votes", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(returning_memory(cast), "votes array<int>, toxic int").collect()
    ballots = np.zeros((len(rows), len(voters)), np.float32)
    for ballot, row in zip(ballots, rows):
        ballot[row["votes"]] = 1
    return ballots, np.array([r["toxic"] for r in rows], float)


def _scanner(voters: list[str]):
    """A function from a word to the voters' forms it has; it remembers words."""
    wanted = {v.rpartition(" ")[0] for v in voters if v[:1] != "~"}

    class Known(dict):
        def __missing__(self, word):
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            # Most words have none of the forms and share one empty tuple.
            self[word] = found = tuple(f for f in _forms(word) if f in wanted)
            return found

    return Known().__getitem__


def label_model(ballots: np.ndarray, given: np.ndarray, rounds: int = 15) -> np.ndarray:
    """The probability of each text to be toxic, by expectation maximisation.

    Every voter has a rate of voting in each class.  Voters that go together
    within a class count as the fewer independent ones.  The given label is one
    more voter, right in 19 of 20 cases at first.
    """
    chance, right = np.where(given > 0, 0.95, 0.05), 0.95
    for _ in range(rounds):
        sides = []
        for weight in (1 - chance, chance):
            rate = (weight @ ballots + 0.5) / (weight.sum() + 1)
            apart = (ballots - rate) * np.sqrt(weight / max(weight.sum(), 1e-9))[:, None]
            scale = np.sqrt((apart**2).sum(axis=0)) + 1e-6
            together = np.abs(apart.T @ apart) / np.outer(scale, scale)
            sides.append((rate, np.where(together > 0.1, together, 0)))
        (clean, a), (toxic, b) = sides
        alone = 1 / np.maximum(1, np.maximum(a, b).sum(axis=1))
        odds = (ballots @ (alone * np.log(toxic / clean)) + (1 - ballots) @ (alone * np.log((1 - toxic) / (1 - clean)))
                + np.where(given > 0, 1, -1) * np.log(right / (1 - right)) + np.log(chance.mean() / (1 - chance.mean())))
        chance = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4)
        right = np.clip(np.where(given > 0, chance, 1 - chance).mean(), 0.6, 0.99)
    return chance


def logistic(ballots: np.ndarray, chance: np.ndarray, penalty: float = 0.3, rounds: int = 25) -> np.ndarray:
    """Logistic regression on probabilities by Newton's method; the constant comes first."""
    x = np.column_stack([np.ones(len(ballots), np.float32), ballots])
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[0] = 1e-3
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - guess) - ridge * weights
        curve = (x * (guess * (1 - guess) + 1e-6)[:, None].astype(np.float32)).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def scores(texts: pa.Array, weights: dict[str, float], scan) -> np.ndarray:
    sums = [weights[""] + sum(weights.get(v, 0.0) for v in votes(t.as_py() or "", scan)) for t in texts]
    return 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))


def score(docs: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(<id_col>, score, predicted) for every row; a NULL text scores as an empty one.

    ``predicted`` is 1 from a score of THRESHOLD on.  Other columns are not read.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(list(weights))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1), weights, scan))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(returning_memory(add_up), f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, weights: dict[str, float], text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores THRESHOLD or more; columns unchanged."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(list(weights))
        for batch in batches:
            for start in range(0, len(batch), FILTERED_ROWS):
                rows = batch.slice(start, FILTERED_ROWS)
                yield rows.filter(pa.array(scores(rows.column(place), weights, scan) < THRESHOLD))

    return docs.mapInArrow(returning_memory(keep), docs.schema)


def learns(id_col: str = "doc_id") -> Column:
    """Two thirds of the ids, whose labels may be learned from; the rest is for measuring."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 3 != 1


cloudpickle.register_pickle_by_value(sys.modules[__name__])
