"""Steps that several corpus operators share: saved tables, regex spans, connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.session import new_run_dir
from crashcast.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    It cuts the lineage: later steps reread the files, so a lost executor costs
    a file read instead of a recomputation, and several readers see the same rows.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """A table as ``(row, id, text_hash)``: whole rows in a struct, so none of their names can clash."""
    return docs.select(F.struct("*").alias("row"), F.col(f"`{id_column}`").alias("id"),
                       F.xxhash64(f"`{text}`").alias("text_hash"))


def matching(docs: DataFrame, found: DataFrame, id_column: str, text: str, how: str) -> DataFrame:
    """Rows of :func:`keyed` documents that ``found`` lists (``left_semi``) or does not list (``left_anti``).

    ``found`` has ``id`` and ``text_hash``; null ids match null ids.
    """
    rows, listed = keyed(docs, id_column, text), found.toDF("found_id", "found_hash")
    return rows.join(listed, F.col("id").eqNullSafe(F.col("found_id"))
                     & (F.col("text_hash") == F.col("found_hash")), how)


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def match_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of a Java pattern, with their places.

    Gives ``array<struct<start, end, match, before>>`` in order: code points,
    end exclusive; ``before`` is the text between the previous match and this
    one.  The pattern must not match the empty string.  Null text has no match.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("match"), F.slice(gaps, 1, F.size(found)).alias("before"))
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,match:string,before:string>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"),
                        pair["match"].alias("match"), pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    placed = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), placed).otherwise(none)


def span_list(spans: Column) -> Column:
    """Join spans with ``kind``, ``start`` and ``end`` as ``kind:start:end,...``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges ``(a, b)`` with ``b < a``."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lows = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))
    large = (both.where("b > a").join(lows, "a")
             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    return (large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("b < a").distinct())


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links ``(a, b)`` of longs.

    Returns ``(node, root)`` for every node that a link touches, with the
    smallest node of its component as root.  Star contraction halves the
    remaining depth each round, and no step gathers one node's links in a list.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("b < a").distinct(), "links")
    size = mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if (size, mark) == tuple(now):
            break
        size, mark = now
        edges = saved(star_round(edges), "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
