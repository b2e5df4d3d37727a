"""The documents that best match each query, by the words they share.

Words are matched without case.  A rare word weighs more than a common one, and a
second occurrence adds less than the first, the more so the longer the document is.
All scores are whole numbers, so they do not depend on the order of additions.

Documents are first reduced to the query words they hold.  Each task then works
through its documents word by word, for each query from the rarest word to the most
common.  A document gets an accumulator when it meets its first word; once the words
that are left could not lift a new one to the k-th best score, no more are opened,
and only the open ones are added up.  Tasks hand on at most k documents a query and
batch, so very common words cost no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashcast.llm.common import saved

#: Words are runs of ASCII letters and digits and of any character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
CHARS_AT_ONCE = 4_000_000
#: Query words that are looked up in one pass over the documents.
WORDS_AT_ONCE = 500_000


def query_words(text: Column) -> Column:
    """The distinct words of a text column."""
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(folded, F.lit(WORD), F.lit(0)))


def count_words(text: bytes) -> Counter:
    """Occurrences of each word in a UTF-8 text of any length."""
    counts: Counter = Counter()
    folded, start = text.translate(_FOLD), 0
    while start < len(folded):
        end = len(folded) if len(folded) - start <= CHARS_AT_ONCE else folded.find(b" ", start + CHARS_AT_ONCE)
        end = len(folded) if end < 0 else end
        counts.update(folded[start:end].split())
        start = end
    return counts


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, words, terms, counts)``: each document's length and the numbered words that it holds."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                found = count_words(text.as_buffer().to_pybytes() if text.is_valid else b"")
                lengths.append(found.total())
                held = found.keys() & numbers.keys()
                terms.append([numbers[word] for word in held])
                counts.append([found[word] for word in held])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "words", "terms", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(emit, f"doc_id {id_type}, words long, terms array<int>, counts array<long>"))


def accumulate(query: list[int], inverted: dict, rows: int, k: int, least: int) -> tuple[np.ndarray, int]:
    """Scores of the documents that may be among a query's ``k`` best, and how many accumulators were opened.

    ``query`` lists its words from the rarest on; ``inverted`` gives each word's documents and
    what it adds to them; ``least`` is a score that ``k`` documents are known to reach.
    """
    present = [inverted[word] for word in query if word in inverted]
    left = np.cumsum([gains.max() for _, gains in reversed(present)])[::-1]
    score, opened, creating = np.zeros(rows, np.int64), np.zeros(rows, bool), True
    for (docs, gains), bound in zip(present, left):
        if creating:
            partial = score[opened]
            if len(partial) >= k:
                least = max(least, int(np.partition(partial, -k)[-k]))
            creating = bound >= least
        if not creating:
            open_ones = opened[docs]
            docs, gains = docs[open_ones], gains[open_ones]
        score[docs] += gains
        opened[docs] = True
    return score, int(opened.sum())


def _best(table: DataFrame, queries: list[list[int]], weights: np.ndarray, n_docs: int, n_words: int, k: int) -> DataFrame:
    """``(query, doc_id, score)``: each batch's documents that may be among the ``k`` best."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * len(queries)  # the k highest scores of this task so far
        for batch in batches:
            ids, words, terms, counts = batch.columns
            if not len(terms.flatten()):
                continue
            # Places of the documents in order of their ids, nulls last, to settle equal scores.
            order = np.empty(len(ids), np.int64)
            order[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
            owner = np.repeat(np.arange(len(ids)), pc.list_value_length(terms).to_numpy())
            damping = 100 - 50 + 50 * words.to_numpy() * n_docs // n_words
            term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * damping[owner]))
            by_term = np.argsort(term, kind="stable")
            names, first = np.unique(term[by_term], return_index=True)
            inverted = {int(name): (owner[part], gain[part]) for name, part in zip(names, np.split(by_term, first[1:]))}
            found = []
            for number, query in enumerate(queries):
                known = best[number]
                least = int(known[0]) if len(known) == k else 0
                score, _ = accumulate(query, inverted, len(ids), k, least)
                chosen = np.flatnonzero(score >= max(least, 1))
                chosen = chosen[np.lexsort((order[chosen], -score[chosen]))][:k]
                best[number] = np.sort(np.concatenate([known, score[chosen]]))[-k:]
                found.append((np.full(len(chosen), number), chosen, score[chosen]))
            numbers, places, scores = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), ids.take(pa.array(places)), pa.array(scores)],
                                             names=["query", "doc_id", "score"])

    id_type = table.schema["doc_id"].dataType.simpleString()
    return table.mapInArrow(emit, f"query int, doc_id {id_type}, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text: str = "text",
                   query_column: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``(query_id, rank, doc_id, score)``.

    Documents that share no weighty word with a query are never listed; equal scores go
    by ascending document id, nulls last.  Null and empty texts hold no words and do not count as
    documents.  Repeated rows are documents of their own; queries with the same id are one
    query with all their words.  Other columns may have any names.  Empty tables give no rows.

    Queries are taken in blocks of about ``WORDS_AT_ONCE`` words, each with one pass over the texts.
    """
    spark = docs.sparkSession
    pairs = saved(queries.select(F.col(f"`{query_column}`").alias("query_id"), F.explode(query_words(F.col(f"`{query_text}`"))).alias("word"))
                  .distinct(), "query-words")
    texts = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    query_type, id_type = (t.simpleString() for t in (pairs.schema["query_id"].dataType, texts.schema["doc_id"].dataType))
    ranked = spark.createDataFrame([], f"query_id {query_type}, doc_id {id_type}, score long")
    blocks = -(-pairs.count() // WORDS_AT_ONCE)
    for block in range(blocks):
        rows = pairs.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect()
        numbers = {word.encode(): i for i, word in enumerate(sorted({r["word"] for r in rows}))}
        table = saved(postings(texts, numbers), "postings")
        totals = table.agg(F.count_if(F.col("words") > 0).alias("docs"), F.sum("words").alias("words")).first()
        if not totals["words"]:
            continue
        held = np.zeros(len(numbers), np.int64)
        for r in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * int(n) + 1))) for n in held], np.int64)
        words: dict = {}
        for r in rows:
            words.setdefault(r["query_id"], []).append(numbers[r["word"].encode()])
        rarest_first = [sorted(own, key=lambda term: (held[term], term)) for own in words.values()]
        ids = spark.createDataFrame(list(enumerate(words)), f"query int, query_id {query_type}")
        found = _best(table, rarest_first, weights, totals["docs"], totals["words"], k)
        ranked = ranked.unionByName(found.join(ids, "query").select("query_id", "doc_id", "score"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (ranked.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
