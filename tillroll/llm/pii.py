"""Personal data in whole texts: spans to redact, found by patterns and boosted trees.

Generous patterns propose spans that may overlap.  E-mail addresses, IP
addresses, card and phone numbers that pass their format's checks are always
taken.  The same checks tell gradient-boosted trees what personal data looks
like and stands next to; of the other proposals, the trees add those that score
above a threshold set for few false alarms.  All work is done by Spark's own
expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.learn import counted
from tillroll.sinks.storage import ensure_checkpoint_dir

LOCAL, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Proposals by kind.  Possessive quantifiers keep the time linear on long runs.
#: The first four are the checked kinds, in the order of the result.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"(?<![0-9+(])[(0-9][0-9() .-]{6,30}[0-9](?![0-9])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+",
}
CHECKED = list(PATTERNS)[:4]
#: Words before a span that speak of personal data.
HINTS = r"(?i)(password|passwd|pwd|secret|token|api.?key|phone|tel|call|mobile|fax|card|account|ssn|iban)[\"' ]*[:=]?[\"' ]*$"
PRECISION = 0.98
#: Thresholds that are tried between 0 and 1.
STEPS = 10_000
FEATURES = ["length", "digits", "upper", "lower", "breaks", "dots", "variety", "hint", "joined", "groups"]


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    backwards = F.reverse(digits)

    def value(i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _passes(kind: Column, span: Column, digits: Column) -> Column:
    """Whether a span of a checked kind passes its format's checks."""
    octets = span.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    count = F.length(digits)
    return (F.when(kind == "email", True).when(kind == "ip", octets)
            .when(kind == "card", F.when(count.between(13, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", count.between(9, 15)).otherwise(False))


def proposals(texts: DataFrame) -> DataFrame:
    """Every proposed span of (key, text) rows: key, kind, from, to, passes and the trees' features.

    Places count code points, the end excluded.
    """
    text = F.col("text")

    def found(kind: str, pattern: str) -> Column:
        spans, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
        steps = F.transform(between, lambda b: F.struct(F.length(b).alias("gap"), F.substring(b, -24, 24).alias("before")))
        return F.struct(F.lit(kind).alias("kind"), F.arrays_zip(spans.alias("span"), steps.alias("step")).alias("steps"))

    kinds = F.explode(F.array(*[found(k, p) for k, p in PATTERNS.items()]))
    # Most texts hold neither a digit nor an @.
    each = (texts.where(text.rlike("[0-9@]")).select("key", kinds.alias("k"))
            .select("key", "k.kind", F.posexplode("k.steps").alias("at", "s"))
            .select("key", "kind", "at", "s.span", "s.step.gap", "s.step.before").where("span is not null"))
    run = Window.partitionBy("key", "kind").orderBy("at")
    # Repeated rows bring the same spans again.
    each = each.withColumn("again", F.lag("at").over(run).eqNullSafe(F.col("at"))).where("not again")
    end = F.sum(F.col("gap") + F.length("span")).over(run)
    span, digits = F.col("span"), F.regexp_replace("span", "[^0-9]", "")

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(span, f"[^{characters}]", "")).cast("double")

    return (each.withColumn("to", end).withColumn("from", F.col("to") - F.length(span))
            .select("key", "kind", "from", "to", _passes(F.col("kind"), span, digits).alias("passes"),
                    F.length(span).cast("double").alias("length"), count("0-9").alias("digits"), count("A-Z").alias("upper"),
                    count("a-z").alias("lower"), count(" ()-").alias("breaks"), count(".").alias("dots"),
                    (F.size(F.array_distinct(F.split(F.substring(span, 1, 64), ""))) / F.least(F.length(span), F.lit(64))).alias("variety"),
                    F.col("before").rlike(HINTS).cast("double").alias("hint"), F.col("before").rlike("[^ \n]$").cast("double").alias("joined"),
                    F.size(F.split(span, "[^0-9]+")).cast("double").alias("groups")))


def _chosen(spans: DataFrame) -> DataFrame:
    """The proposals of other kinds that boosted trees take for personal data."""
    others = spans.where(~F.col("kind").isin(CHECKED))
    # Numbers of two digits and the like are no use as examples.
    examples = spans.where("length >= 7").withColumn("label", (F.col("passes") | (F.col("hint") > 0)).cast("double"))
    # Two thirds fit the trees, the rest sets the threshold.
    split = (F.pmod(F.xxhash64("key", "kind", "from"), F.lit(3)) > 0).alias("fits")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = assemble.transform(counted(examples.select(*FEATURES, "label", split))).cache()
    try:
        classes = known.select("fits", "label").distinct().count()
        if classes < 4:
            return others.limit(0)
        trees = GBTClassifier(maxIter=12, maxDepth=4, seed=1, featuresCol="features", weightCol="weight").fit(known.where("fits"))
        threshold = _threshold(trees.transform(known.where("not fits")).select(_likely().alias("p"), "label", "weight"))
    finally:
        known.unpersist()
    return trees.transform(assemble.transform(others)).where(_likely() >= max(threshold, 0.5))


def _likely() -> Column:
    return vector_to_array("probability")[1]


def _threshold(measured: DataFrame) -> float:
    """The lowest score, in steps, from which on at least PRECISION of all examples (p, label, weight) are right."""
    steps = (measured.groupBy(F.floor(F.col("p") * STEPS).alias("step"))
             .agg(F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("label")).alias("right")).collect())
    threshold, count, right = 1.0, 0.0, 0.0
    for row in sorted(steps, key=lambda r: -r["step"]):
        count, right = count + row["all"], right + row["right"]
        if right >= PRECISION * count:
            threshold = row["step"] / STEPS
    return threshold


def _key(id_col: Column, text: Column) -> Column:
    """What tells texts apart: the id, which may be NULL or repeated, and the text itself."""
    return F.struct(F.coalesce(id_col.cast("string"), F.lit("")).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(<id_col>, checked, added) for every row: arrays of spans (kind, from, to).

    ``checked`` holds the spans that pass their format's checks, by kind in the
    order of CHECKED, then by place; ``added`` those that the trees add and that
    overlap none of them.  A NULL text has none.  Rows that repeat an id with
    the same text have the same spans.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    nothing = F.array().cast("array<struct<n:int,from:bigint,to:bigint,kind:string>>")
    return (texts.select("id", _key(F.col("id"), F.col("text")).alias("key")).join(_span_lists(texts), "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("checked", nothing).alias("checked"), F.coalesce("added", nothing).alias("added")))


def _span_lists(texts: DataFrame) -> DataFrame:
    """(key, checked, added) of the texts (id, text) that hold any personal data."""
    ensure_checkpoint_dir(texts.sparkSession)
    key = _key(F.col("id"), F.col("text"))
    spans = proposals(texts.select(key.alias("key"), "text").where(F.col("text").rlike("[0-9@]"))).checkpoint()
    taken = spans.where("passes").select("key", "kind", "from", "to").unionByName(_chosen(spans).select("key", "kind", "from", "to"))
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    lists = taken.groupBy("key").agg(F.sort_array(F.collect_set(F.struct(order.alias("n"), "from", "to", "kind"))).alias("spans"))
    checked = F.filter("spans", lambda s: s["n"] <= len(CHECKED))
    added = F.filter("spans", lambda s: (s["n"] > len(CHECKED)) & ~F.exists("checked", lambda c: (c["from"] < s["to"]) & (s["from"] < c["to"])))
    return lists.withColumn("checked", checked).withColumn("added", added).select("key", "checked", "added")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(<id_col>, <text_col>) with every found span replaced by its kind in angle brackets.

    One row per row of ``docs``.  Each text is cut at its own spans, also where
    rows share an id or have none.  A NULL text stays NULL.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = _span_lists(texts.select("id", F.coalesce("text", F.lit("")).alias("text")))
    ordered = F.array_sort(F.concat("checked", "added"), lambda a, b: (b["from"] - a["from"]).cast("int"))

    def cut(done: Column, s: Column) -> Column:
        # From the last span to the first; a span ends where the one after it was cut, if they overlap.
        end = F.least(s["to"], done["cut"]).cast("int")
        text = F.concat(F.substring(done["text"], F.lit(1), s["from"].cast("int")), F.lit("<"), s["kind"], F.lit(">"),
                        F.substring(done["text"], end + 1, F.length(done["text"])))
        return F.struct(text.alias("text"), s["from"].cast("long").alias("cut"))

    start = F.struct(F.col("text"), F.length("text").cast("long").alias("cut"))
    clean = F.aggregate(ordered, start, cut)["text"]
    return (texts.withColumn("key", _key(F.col("id"), F.col("text"))).join(found, "key", "left")
            .select(F.col("id").alias(id_col), F.when(F.col("checked").isNull(), F.col("text")).otherwise(clean).alias(text_col)))
