"""Duration cut and vocabularies kept current as accidents arrive.

Each run reads only the files that no earlier run has read.  A micro-batch is
reduced to counts per category value and band of durations, and added to the
counts saved before it.  Bands make the counts small and the cut can still move
anywhere, because a band is fine where few rows are longer:

* a duration that makes up more than ``BAND_SHARE`` of the rows at least as long
  has a band of its own;
* other neighbouring durations share a band while the number of rows at least as
  long falls by less than that share.

A band holds at most twice that share of the rows at least as long, so the only
unknown is how the bands that the cut runs through divide.  They hold at most
2 * BAND_SHARE * (1 - p) of all rows, in whatever parts and order these came.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast.operators import vocabulary
from crashcast.operators.running import with_running_totals
from crashcast.operators.vocabulary import DEFAULT_SPECS, VocabularySpec
from crashcast.plans import features as feat
from crashcast.session import model_dir, use_utc
from crashcast.sources.tables import stream_table
from crashcast.streaming import sinks

#: With p = 0.99 the counts and the cut's rank are off by at most 0.00008 of all rows.
BAND_SHARE = 0.004

COUNT_KEY = ["column_name", "value", "shortest", "longest"]


def duration_bands(positive: DataFrame) -> DataFrame:
    """``(Duration, shortest, longest)``: the band of every duration that occurs."""
    counts = positive.groupBy("Duration").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("all").alias("all"), (-F.col("Duration")).alias("shorter"), "Duration", "rows")
    at_least = F.col("rows_upto")
    heavy = F.col("rows") > BAND_SHARE * at_least
    banded = with_running_totals(counts, "all", "shorter", ["rows"]).select(
        "Duration", F.when(heavy, F.col("Duration")).alias("own"), F.floor(F.log(at_least) / BAND_SHARE).alias("band"))
    shared = banded.where("own IS NULL").groupBy("band").agg(F.min("Duration").alias("low"), F.max("Duration").alias("high"))
    return banded.join(shared, "band", "left").select(
        "Duration", F.coalesce("own", "low").alias("shortest"), F.coalesce("own", "high").alias("longest"))


def banded_counts(history: DataFrame, specs: Sequence[VocabularySpec] = DEFAULT_SPECS) -> DataFrame:
    """Rows of positive duration per column, value and band of durations."""
    positive = feat.positive_durations(history)
    values = F.array(*[F.struct(F.lit(s.column).alias("column_name"), vocabulary.spec_value(s).cast("string").alias("value"))
                       for s in specs])
    exact = (positive.select("Duration", F.inline(values)).groupBy("Duration", "column_name", "value")
             .agg(F.count(F.lit(1)).alias("rows")))
    return exact.join(duration_bands(positive), "Duration").groupBy(*COUNT_KEY).agg(F.sum("rows").alias("rows"))


def vocabularies_from(counts: DataFrame, specs: Sequence[VocabularySpec] = DEFAULT_SPECS, p: float = feat.DURATION_P) -> DataFrame:
    """The vocabularies over rows up to the duration cut, with the cut, from banded counts."""
    spans = (counts.where(F.col("column_name") == specs[0].column).groupBy("longest").agg(F.sum("rows").alias("rows"))
             .withColumn("all", F.lit("all")))
    rows = spans.agg(F.sum("rows")).first()[0] or 0
    running = with_running_totals(spans, "all", "longest", ["rows"])
    cut = running.where(F.col("rows_upto") >= math.ceil(p * rows)).agg(F.min("longest")).first()[0]
    kept = counts.where(F.col("longest") <= F.lit(cut)).groupBy("column_name", "value").agg(F.sum("rows").alias("rows"))
    parts = [vocabulary.top_values(kept.where(F.col("column_name") == s.column), "value", s.n) for s in specs]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("column_name", "rank", "value", "rows", F.lit(cut).cast("double").alias("cut"))


def start_refresh(history: DataFrame, counts_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add arriving accidents to the running counts under ``counts_dir``.

    Version ``b`` of the counts is the version before it and batch ``b``; it replaces the
    older of two slots, so a replayed batch counts nothing twice.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = banded_counts(batch)
            saved = sinks.latest_version(batch.sparkSession, counts_dir, below=batch_id)
            if saved is not None:
                counts = (counts.unionByName(saved.drop(sinks.BATCH_COL)).groupBy(*COUNT_KEY)
                          .agg(F.sum("rows").alias("rows")))
            sinks.write_slot(counts, counts_dir, batch_id)
        finally:
            batch.unpersist()

    needed = ["start_time", "end_time", *[s.column for s in DEFAULT_SPECS]]
    return (history.select(*needed).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_vocabularies(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The current vocabularies and cut; empty before any accident has a positive duration."""
    counts = sinks.latest_version(spark, counts_dir)
    if counts is None:
        return spark.createDataFrame([], vocabulary.SCHEMA + ", cut double")
    return vocabularies_from(counts)


def refresh_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the cut and vocabularies up to date with the accidents that arrived since the last run."""
    use_utc(spark)
    out = f"{model_dir(spark, data_dir)}-refresh"
    sinks.finish(start_refresh(stream_table(spark, data_dir, "accident_history"), f"{out}/counts", f"{out}/_checkpoint"))
    return read_vocabularies(spark, f"{out}/counts")
