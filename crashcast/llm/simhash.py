"""Near-duplicate groups from SimHash fingerprints, found by generalised pigeonhole search.

The 64 bits are grouped so that correlated bits share a part.  Each part gets
its own threshold by dynamic programming over estimated candidate counts: a part
whose values are spread evenly is searched with more slack, and a poor one is
left out.  Two fingerprints within the distance then agree on at least one mask
of the plan, which turns the search into an equality join that is verified by
counting bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.llm.common import components, matching, saved

BITS = 64
SEED = 42
#: A mask value shared by more fingerprints than this is searched by meeting points, not pairs.
DENSE = 64


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(text, shingle_words: int = 3):
    """Column of SimHash fingerprints of a text column."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for frame in frames:
            values = frame["fingerprint"].to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
            for first in range(0, len(values), 65_536):
                bits = np.unpackbits(values[first:first + 65_536], axis=1)[:, ::-1].astype(np.float32)
                total += bits.T @ bits
        i, j = np.triu_indices(BITS)
        yield pd.DataFrame({"i": i, "j": j, "n": total[i, j].astype(np.int64)})

    rows = prints.select("fingerprint").mapInPandas(count, "i int, j int, n bigint").groupBy("i", "j").sum("n")
    both = np.zeros((BITS, BITS))
    for i, j, n in rows.collect():
        both[i, j] = both[j, i] = n
    return prints.count(), both


def plan_masks(count: int, both: np.ndarray, max_distance: int, parts: int) -> tuple[float, list[int]]:
    """Masks such that fingerprints within the distance agree on at least one, and their estimated cost."""
    n = max(count, 1)
    ones = np.diag(both) / n
    p11 = both / n
    p10, p01 = ones[:, None] - p11, ones[None, :] - p11
    agree_pair = p11 ** 2 + p10 ** 2 + p01 ** 2 + (1 - p11 - p10 - p01) ** 2
    agree = ones ** 2 + (1 - ones) ** 2
    tie = np.abs(np.log(agree_pair / np.outer(agree, agree)))
    np.fill_diagonal(tie, 0)

    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(left, key=lambda b: (tie[b, sorted(left)].max(), -b))]
        left.discard(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (tie[b, group].max(), -b))
            group.append(best)
            left.discard(best)
        groups.append(group)

    def agreement(bits: list[int]) -> float:
        """Chance that two fingerprints agree on these bits, each tied to its closest predecessor."""
        chance = 1.0
        for i, bit in enumerate(bits):
            near = max(bits[:i], key=lambda b: tie[bit, b], default=None)
            chance *= agree[bit] if near is None else agree_pair[bit, near] / agree[near]
        return chance

    def masks(group: list[int], slack: int) -> list[list[int]]:
        return [[b for b in group if b not in out] for out in combinations(group, slack)]

    # Units are a part's threshold plus one; together they must exceed the distance by one.
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        options = {0: (0.0, [])}
        for slack in range(min(max_distance, len(group) - 1, 2) + 1):
            chosen = masks(group, slack)
            options[slack + 1] = (sum(n + n * n / 2 * agreement(m) for m in chosen),
                                  [sum(1 << b for b in m) for m in chosen])
        best = {total: min((best[total - u][0] + cost, best[total - u][1] + chosen)
                           for u, (cost, chosen) in options.items() if total - u in best)
                for total in range(max_distance + 2) if any(total - u in best for u in options)}
    return best[max_distance + 1]


def close_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within the distance.

    Two fingerprints are reachable from each other over the links if and only if
    they are over pairs within the distance.  Sparse mask values give every such
    pair.  Fingerprints of dense ones are linked through points half-way between
    them, which each have at most 65 neighbours, so a large group costs rows in
    proportion to its size.
    """
    count, both = bit_counts(prints)
    _, masks = min(plan_masks(count, both, max_distance, parts) for parts in range(2, max_distance + 4))
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    value = F.col("fingerprint")
    keyed = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), value.bitwiseAND(F.lit(m)).alias("value"))
        for i, m in enumerate(signed)))).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    near = saved(keyed.join(shared, "key"), "candidates")

    sparse = near.where(F.col("count") <= DENSE)
    pairs = (sparse.select("key", F.col("fingerprint").alias("a"))
             .join(sparse.select("key", F.col("fingerprint").alias("b")), "key")
             .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))

    # One side steps half the distance, the other the rest; of two that step the
    # longer way only those are linked that also meet one of the shorter way.
    short, long = max_distance // 2, max_distance - max_distance // 2
    steps = [(sum(1 << b for b in flips), len(flips) <= short)
             for size in range(long + 1) for flips in combinations(range(BITS), size)]
    steps = [(m - (1 << BITS) if m >> (BITS - 1) else m, s) for m, s in steps]
    met = (near.where(F.col("count") > DENSE).select("fingerprint").distinct()
           .select("fingerprint", F.explode(F.array(*(F.struct(F.lit(m).alias("flip"), F.lit(s).alias("short"))
                                                      for m, s in steps))).alias("step"))
           .select("fingerprint", value.bitwiseXOR(F.col("step.flip")).alias("point"), "step.short"))
    centres = (met.groupBy("point").agg(F.min(F.when(F.col("short"), value)).alias("centre"),
                                        F.count("*").alias("members")).where("members > 1"))
    through = (met.join(centres, "point").where(F.col("fingerprint") != F.col("centre"))
               .select(value.alias("a"), F.col("centre").alias("b")))
    return pairs.unionByName(through)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of few differing bits.

    Returns one row per input row: the id, ``text_hash`` (XXH64 of the text),
    ``fingerprint`` (signed long) and ``component_id``, the smallest id of the
    group.  Null and blank texts have fingerprint zero and are grouped like any
    other.  A null id is never the smallest; a group of only null ids has a null
    component.  Repeated rows stay repeated.  Other columns are not read.
    """
    prints = saved(docs.select(F.col(f"`{id_column}`").alias(id_column), F.xxhash64(f"`{text}`").alias("text_hash"),
                               fingerprints(F.col(f"`{text}`"), shingle_words).alias("fingerprint")), "fingerprints")
    lowest = saved(prints.groupBy("fingerprint").agg(F.min(id_column).alias("low")), "fingerprints")
    roots = components(close_pairs(lowest, max_distance)).withColumnRenamed("node", "fingerprint")
    linked = lowest.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = linked.groupBy("root").agg(F.min("low").alias("component_id"))
    named = linked.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_column, "text_hash", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                     shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group, with its columns unchanged.

    The one with the smallest id stays; null ids come last and ties are settled
    by the text's hash.  Of rows that are equal in both, one stays.
    """
    groups = near_duplicate_groups(docs, id_column, text, shingle_words, max_distance)
    # A group without ids is told apart by its fingerprint's texts.
    group = F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("fingerprint "), F.col("fingerprint")))
    kept = (groups.groupBy(group.alias("group"))
            .agg(F.min(F.struct(F.col(f"`{id_column}`").isNull(), F.col(f"`{id_column}`").alias("id"), "text_hash")).alias("first"))
            .select("first.id", "first.text_hash"))
    return matching(docs, kept, id_column, text, "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")
