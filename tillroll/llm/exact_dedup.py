"""Exact duplicates of whole texts, found by combining copies in two salted steps.

Copies are first merged inside each input partition and salt, then the
winners of the salts are merged per text.  Both steps group by the digest and
the full normalised text, so two texts are only ever merged when every
character agrees, and a text with millions of copies reaches its final group
as at most ``salts`` rows per input partition.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import NUMBER, numbered, without_ids

SALTS = 16


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character untouched; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def duplicate_marks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    salts: int = SALTS) -> DataFrame:
    """For every row: which row of its group of equal texts stays.

    Returns (<id_col>, keep_id, group_size, kept, text_sha256), one row per input
    row.  Texts are equal when identical after lower-casing A-Z; a NULL text
    equals an empty one.  The largest id stays.  NULL ids lose to any other id;
    rows that repeat an id together with its text share one decision.  Other
    columns of ``docs``, whatever their names, are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("content"))
    texts = texts.withColumn("digest", F.sha2("content", 256))
    salted = (texts.groupBy("digest", "content", F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"))
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))
    groups = (salted.groupBy("digest", "content")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
              .select("digest", "keep_id", "group_size"))
    return (texts.select("id", "digest").join(groups, "digest")
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, one with the largest id; columns unchanged."""
    rows = numbered(docs, id_col, text_col)
    rows = rows.withColumn(NUMBER, F.struct(F.col(id_col).alias("id"), F.col(NUMBER).alias("number")))
    marks = duplicate_marks(rows, NUMBER, text_col)
    return without_ids(rows, marks.where(~F.col("kept")).select(NUMBER), NUMBER).drop(NUMBER)
