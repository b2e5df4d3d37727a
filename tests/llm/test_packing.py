"""Packing keeps every token, and uses few sequences."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashcast.llm import packing


@pytest.fixture(scope="module")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_tokens_survive_cutting_and_packing(odd_docs, odd_rows, no_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    rows = packing.pack(packing.token_pieces(odd_docs, ranks, capacity=256), capacity=256).collect()

    texts = {}
    sequences = {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 256
        texts.setdefault((r["doc_id"], r["start"]), []).append(ids)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc_id, text, *_ in odd_rows:
        if doc_id is not None:
            starts = sorted(start for d, start in texts if d == doc_id)
            whole = [i for start in starts for i in texts[doc_id, start][0]]
            assert whole == plain.encode(text or "", add_special_tokens=False).ids + [0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack(packing.token_pieces(no_docs, ranks)).count() == 0


def test_packing_in_rounds_is_tight(spark):
    pieces = spark.range(6000).select("id", (F.pmod(F.xxhash64("id"), F.lit(700)) + 1).cast("int").alias("length"))
    placed = packing.pack(pieces, capacity=1000, items_per_task=500)
    used = placed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in used) == 6000 and max(r["used"] for r in used) <= 1000
    assert len(used) <= 1.02 * -(-sum(r["used"] for r in used) // 1000)


def test_half_full_bins_never_gather_in_one_task(spark, monkeypatch):
    tasks, save = [], packing.saved

    def noted(df, purpose):
        if purpose == "bins":
            tasks.append(df.rdd.getNumPartitions())
        return save(df, purpose)

    monkeypatch.setattr(packing, "saved", noted)
    pieces = spark.range(5000).select("id", F.lit(600).alias("length"))  # no two fit together
    placed = packing.pack(pieces, capacity=1000, items_per_task=500)
    assert placed.select("sequence_id").distinct().count() == 5000
    assert tasks and min(tasks) >= 10
