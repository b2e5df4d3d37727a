"""Ranked search equals scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from crashcast.llm import ranked_search
from crashcast.llm.ranked_search import accumulate, count_words, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, queries, k):
    counts = [(doc, Counter(words(text))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    total, held = sum(c.total() for _, c in counts), Counter(w for _, c in counts for w in c)
    ranking = set()
    for query in {q for q, _ in queries}:
        own = {w for q, text in queries if q == query for w in words(text)}
        scored = []
        for doc, c in counts:
            damping = 100 - 50 + 50 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 20 * damping)) for w in own & c.keys())
            scored.append((-score, doc is None, doc or 0, doc))
        ranking |= {(query, rank, r[3], -r[0]) for rank, r in enumerate(sorted(scored)[:k], 1) if r[0] < 0}
    return ranking


def test_ranking_equals_a_full_scan(spark, odd_docs, odd_rows, monkeypatch):
    chosen = random.Random(3)
    common = [f"w{int(i ** 0.5)}" for i in range(400)]
    docs = [(i, " ".join(chosen.choices(common, k=chosen.randrange(60))) + " É,É-ß A9") for i in range(300)]
    docs += docs[:1] * 30 + [(None, "w3 w4"), (900, None), (901, "..."), (902, "W3")]
    queries = [(q, " ".join(chosen.choices(common, k=9))) for q in range(12)] + [(3, "éÉ ß"), (40, None), (41, "-"), (None, "w3"), (3, "w19")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    monkeypatch.setattr(ranked_search, "WORDS_AT_ONCE", 40)  # several blocks of queries
    assert {tuple(r) for r in rank_documents(table, items, k=7).collect()} == plain_ranking(docs, queries, 7)

    odd_queries = [(1, "river 12 stone"), (2, "é 😀 x" + "x" * 99_999)]
    found = rank_documents(odd_docs, spark.createDataFrame(odd_queries, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == plain_ranking([r[:2] for r in odd_rows], odd_queries, 50)


def test_empty_tables_give_no_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(odd_docs, items.limit(0)).count() == 0


def test_common_words_open_no_accumulators():
    rare = (np.arange(10), np.full(10, 900))
    common = (np.arange(1000), np.full(1000, 5))
    score, opened = accumulate([0, 1, 2], {0: rare, 1: common, 2: common}, 1000, 10, 0)
    assert opened == 10 and set(score[:10]) == {910}
    assert accumulate([0, 1], {0: rare, 1: common}, 1000, 11, 0)[1] == 1000


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = ("one Two-three " * 50).encode()
    whole = count_words(text)
    monkeypatch.setattr(ranked_search, "CHARS_AT_ONCE", 7)
    assert count_words(text) == whole == Counter({b"one": 50, b"two": 50, b"three": 50})
