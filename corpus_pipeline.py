"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next one starts, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm.common import read, saved
from crashcast.llm.decontaminate import drop_leaking
from crashcast.llm.jobs import ranks_file
from crashcast.llm.packing import pack, token_pieces
from crashcast.llm.quality import keep_acceptable
from crashcast.llm.secret_scan import redact_secrets
from crashcast.llm.simhash import keep_one_of_each


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_acceptable(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaking(docs, read(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts and keep their character counts right."""
    return redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences, one row per piece with its ids."""
    return pack(token_pieces(docs.select("doc_id", "text"), ranks_file()))


STAGES = [
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
