"""Prepares a corpus for training: toxicity, quality, exact and near duplicates, packing.

``STAGES`` names the stages in order. Each takes the session, the documents that
the stage before it kept and the data folder, and returns the documents that it
keeps; the last returns where each document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import exact_dedup, ngram_join, packing, quality, queries, toxicity
from shoplane.llm.rows import free_name
from shoplane.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that score below the toxic threshold."""
    labels = spark.read.parquet(f"{source.rstrip('/')}/labels.parquet")
    score = free_name(docs, "toxicity")
    scored = toxicity.score_documents(docs, labels, score_col=score)
    return scored.where(F.col(score) < queries.TOXIC_SCORE).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the repetition rules keep."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs, stored=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of every component of near duplicates."""
    return ngram_join.drop_near_duplicates(docs, stored=True)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The place of every document's pieces in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer(queries.BYTE_LEVEL), capacity=queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Run all stages over ``documents``; each stage's result is written to the shared folder and read again."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
