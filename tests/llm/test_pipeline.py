"""The whole pipeline on the smallest tables."""

import os

import pytest


def test_stages_hand_on_documents_and_end_in_sequences(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs = corpus_pipeline.read(spark, sf0001, "documents")
    seen = {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        result = corpus_pipeline.saved(stage(spark, docs, sf0001), name)
        left = {r[0] for r in result.select("doc_id").collect()}
        assert left and left <= seen
        if name != "packing":
            assert result.columns == docs.columns and result.count() == len(left)
        else:
            assert left == seen
        docs, seen = result, left
