"""Judge URLs by a list of allowed and blocked hosts and paths.

A listed entry covers its host, all subdomains and every path that starts with
its own.  Each distinct URL is spelled out as the entries that could cover it.  A
blocked Bloom filter of the listed ones drops nearly all of these on the spot,
and an exact hash join with the list removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
#: Upper bound of the filter's size: 2^18 words of 8 bytes.  A longer list only passes more to the exact join.
MAX_WORDS = 1 << 18


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Canonical host and path of a URL; both are empty for null or text without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*(/[^?#]*)?", 1)
    return F.coalesce(_ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _bits(key: Column) -> Column:
    """Four of the 64 bits of a key's word."""
    hashed = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for i in range(4):
        place = F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(F.lit(WORD_BITS - 1)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, place))
    return mask


def bloom_words(keys: DataFrame, key: str, words: int) -> DataFrame:
    """Blocked Bloom filter of a key column: one row ``(word, mask)`` per word that has bits set."""
    return (keys.select(_word(F.col(key), words).alias("word"), _bits(F.col(key)).alias("mask"))
            .groupBy("word").agg(F.bit_or("mask").alias("mask")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest rule that fits
    wins (by host, then by path; of equal rules, the smallest verdict).  Without
    one, ``rule`` is null and the verdict is ``otherwise``: the URL is not
    listed.  Null and malformed URLs have an empty host, which no rule fits.
    Repeated rows stay; input columns with an output's name are replaced.
    """
    listed = (rules.where("host <> ''").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
              .withColumn("entry", F.concat("host", "path")))
    size = listed.agg(F.count("*"), F.array_sort(F.collect_set(F.length("path")))).first()
    words = min(MAX_WORDS, max(1, size[0] // 4))
    bloom = F.broadcast(bloom_words(listed, "entry", words))

    host, path = host_and_path(F.col(f"`{url}`"))
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, size[1] or [0])), lambda n: n <= F.length("path")),
                         lambda n: F.substr(F.col("path"), F.lit(1), n))
    entries = (judged.select("host", "path").where("host <> ''").distinct()
               .select("host", "path", F.explode(suffixes).alias("of_host"), starts.alias("starts"))
               .select("host", "path", "of_host", F.explode("starts").alias("of_path"))
               .withColumn("entry", F.concat("of_host", "of_path")))
    possible = (entries.withColumns({"word": _word(F.col("entry"), words), "bits": _bits(F.col("entry"))})
                .join(bloom, "word").where(F.col("mask").bitwiseAND(F.col("bits")) == F.col("bits")))
    exact = listed.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "verdict")
    longest = F.struct(F.length("of_host"), F.length("of_path"), F.concat("of_host", "of_path").alias("rule"), "verdict")
    found = (possible.join(exact, ["of_host", "of_path"]).groupBy("host", "path").agg(F.max(longest).alias("best"))
             .select("host", "path", "best.rule", "best.verdict"))
    return (judged.join(found, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
            .select(*judged.columns, "rule", "verdict"))
