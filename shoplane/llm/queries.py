"""The corpus operators applied to whole tables of a data folder.

Each function takes a session and the folder and returns the operator's result,
with digests in place of texts, ids and files. Tokenizer files lie in the folder
that ``tokenizers`` names, by default that of the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import (
    bpe_codec, exact_dedup, filter_audit, hard_negatives, merge_replay, ngram_join, packing, quality, sharding,
    token_counts, token_output, toxicity, warc,
)

#: Texts that score this or more count as toxic.
TOXIC_SCORE = 0.3
SEQUENCE_TOKENS = 2048
MODEL_TOKENS = 512
SHARDS = 16
BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the size of its 5-word shingle set and its component of near duplicates."""
    return ngram_join.ngram_join(_table(spark, source, "documents"))


def packed_ids_job(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids with positions and segment bounds."""
    return token_output.packed_sequences(
        _table(spark, source, "documents"), tokenizer(BYTE_LEVEL, tokenizers), capacity=SEQUENCE_TOKENS
    )


def toxicity_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was kept from the model."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, _table(spark, source, "labels"))
    return scored.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def exact_duplicates_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, source, "documents"))


def quality_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's repetition counts and verdict."""
    return quality.quality_report(_table(spark, source, "documents"))


def packing_job(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return packing.pack_documents(
        _table(spark, source, "documents"), tokenizer(BYTE_LEVEL, tokenizers), capacity=SEQUENCE_TOKENS
    )


def codec_job(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_codec.codec_digests(_table(spark, source, "documents"), tokenizer(WORD_LEVEL, tokenizers))


def sharding_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's shard and slot, and its shard if one more were there."""
    return sharding.shard_documents(_table(spark, source, "documents"), [1.0] * SHARDS)


def token_counts_job(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, and whether a model's window holds it."""
    return token_counts.token_counts(
        _table(spark, source, "documents"), tokenizer(BYTE_LEVEL, tokenizers), limit=MODEL_TOKENS
    )


def archives_job(spark: SparkSession, source: str) -> DataFrame:
    """Every web page's record as read back from the archives that it was written to."""
    return warc.archive_round_trip(_table(spark, source, "pages"))


def byte_codec_job(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids under a rank file and of the bytes decoded from them."""
    return merge_replay.codec_digests(_table(spark, source, "documents"), tokenizer(BYTE_RANKS, tokenizers))


def filter_audit_job(spark: SparkSession, source: str) -> DataFrame:
    """What five filters remove from the corpus in every order, by language."""
    return filter_audit.audit_filters(_table(spark, source, "documents"), _table(spark, source, "labels"))


def hard_negatives_job(spark: SparkSession, source: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh row's label is moved on by one, as noise to withstand."""
    vec_id, label = F.col("vec_id"), F.col("label")
    noisy = F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    return hard_negatives.mine_hard_negatives(_table(spark, source, "embeddings").withColumn("label", noisy), vec_id % 50 == 0)
