"""The training-corpus pipeline: five stages over the documents table, each written before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.bytepair import RANK_FILE, decode_tokens, encode_documents
from gridlens.llm.decontaminate import find_benchmark
from gridlens.llm.secrets import redact_secrets
from gridlens.llm.simhash import near_duplicates
from gridlens.llm.toxicity import score_toxicity
from gridlens.session import materialize

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose toxicity score is TOXIC_FROM or more."""
    scored = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.filter(scored.toxicity < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, where null comes last; of equal ids any one."""
    rows = materialize(docs.withColumn("row key", F.monotonically_increasing_id()))  # written, so that every reader sees the same keys
    groups = near_duplicates(rows.select(F.col("row key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row key")
    kept = rows.select("row key", "doc_id").join(groups, "row key").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row key")
    return rows.join(kept, "row key", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item. They are known by a hash of their text, so ids may be null or repeat."""
    keyed = docs.withColumn("text hash", F.xxhash64("text"))
    leaks = find_benchmark(keyed.select(F.col("text hash").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("text hash")).distinct(), "text hash", "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in every text; no document is dropped."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token_ids and the bytes that they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return decode_tokens(encode_documents(docs, rank_file), rank_file)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what a stage returns is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
