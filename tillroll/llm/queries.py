"""Ready-made corpus jobs over the tables of one folder.

Each function takes (spark, source_dir) and applies one operator of this
package to a whole table, returning one row per document with identifiers,
counts and digests in place of texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe, codebooks, exact_dedup, mixing, near_dedup, ngram_lm, packing, pii, repeats, resampling, sharding, topk, toxicity,
)
from tillroll.sinks.storage import shared_folder

SHARDS = 8
NEAREST = 5


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_vocabulary(folder: str | None = None) -> str:
    """The content of the word tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return bpe.encode_texts(_table(spark, source_dir, "documents"), word_vocabulary(), with_content=False)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.duplicate_marks(_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by four-word shingle sets at least 80% alike."""
    return near_dedup.near_duplicate_groups(_table(spark, source_dir, "documents"), similarity=0.8, words=4)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents in a random order cut into equal shards; shard and slot of each, as read back."""
    sharded = sharding.shuffle_into_shards(_table(spark, source_dir, "documents"), SHARDS, size_col=F.octet_length("text"))
    folder = f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}"
    sharding.write_shards(sharded, folder)
    text = F.coalesce("text", F.lit(""))
    return (spark.read.schema(sharded.schema).parquet(folder)
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                    F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents in a mix of the sources at flattened weights; place of each, as read back."""
    mixed = mixing.mix_sources(_table(spark, source_dir, "documents"), with_place=True)
    folder = f"{shared_folder(spark)}/mixed-{uuid.uuid4().hex}"
    mixed.write.parquet(folder)
    return mixing.places(spark.read.schema(mixed.schema).parquet(folder))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one, by inner product in steps of 1/256."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.abs(v) < float("inf"))
    vectors = (_table(spark, source_dir, "embeddings").where(finite)
               .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector")))
    return topk.nearest_vectors(vectors, F.col("vec_id") % 50 == 0, NEAREST)


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model that has not seen a fifth of them."""
    docs = _table(spark, source_dir, "documents")
    held_out = _fold("doc_id", 5) == 1
    scores = ngram_lm.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
                         "perplexity")


def _fold(id_col: str, folds: int) -> Column:
    """A fold from 0 on, by the CRC-32 of the id's text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier that has not seen the labels of a third of them."""
    docs = _table(spark, source_dir, "documents")
    learns = toxicity.learns("doc_id")
    weights = toxicity.fit(docs, _table(spark, source_dir, "labels").where(learns))
    return toxicity.score(docs, weights).select("doc_id", (~learns).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = pii.personal_data(_table(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["from"], s["to"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, pii.CHECKED), F.sha2(listed(F.col("checked")), 256).alias("base_sha256"),
                        listed(F.concat("checked", "added")).alias("spans"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the strings of 100 bytes that an earlier place holds too."""
    return repeats.cut_repeats(_table(spark, source_dir, "documents"), length=100, with_text=False)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' tokens as sequences of power-of-two length; place and digest of each, as read back."""
    packed = packing.pack_documents(_table(spark, source_dir, "documents"), word_vocabulary(), longest=2048)
    stored = packing.write_buckets(packed, f"{shared_folder(spark)}/sequences-{uuid.uuid4().hex}")
    return stored.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen codes of 64 entries for every embedding, with its error and that of its label."""
    coded, books = codebooks.product_codes(_table(spark, source_dir, "embeddings"), parts=16, entries=64, rounds=2)
    return codebooks.group_errors(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks.books_digest(books)).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark, by single words."""
    return resampling.rank_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), percent=10)
