"""Corpus jobs: each applies one operator to a whole table and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm import (
    decontaminate, main_text, packing, pii, quality, ranked_search, repeats, secret_scan, shards, simhash, url_filter)
from crashcast.llm.common import read, saved, span_list


def ranks_file() -> str:
    """Rank file of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read(spark, data_dir, "documents").select("doc_id", "text"), ranks_file())
    placed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         "ids_crc32", "sequence_id", "offset")


# Hosts and paths that the URL job allows and blocks.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the longest listed host and path that covers its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


SHARDS = 24


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document among 24, its slot there, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    sized = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shards.assign_shards(sized, shards.topology(SHARDS))
    grown = shards.assign_shards(placed, shards.topology(SHARDS + 1, planned=SHARDS), column="grown_shard")
    slotted = shards.number_slots(saved(grown, "shards"), "shard", ["doc_id", "text_crc32", "size"])
    return slotted.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                          F.col("slot").cast("long").alias("slot"), "grown_shard")


def _digest(spans: Column) -> Column:
    return F.sha2(span_list(spans), 256)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by known form, and all spans."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(_count("secrets", k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        _digest(known).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by known form, and all spans."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "context")
    return found.select("doc_id", *(_count("spans", k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")),
                        _digest(known).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, word for word or with other numbers, names and units."""
    leaks = decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return leaks.drop("text_hash")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document from its text, its source and its language section.

    Sources are hosts, and each source keeps one path per language.
    """
    judged = quality.judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again anywhere."""
    stripped = repeats.remove_repeats(read(spark, data_dir, "documents"))
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    return stripped.select("doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
                           F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item by their words."""
    found = ranked_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")
