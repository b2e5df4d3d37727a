"""The shared feature definition: indexes match the fitted indexer, and training and
scoring derive the same features for the same record."""

from pyspark.sql import functions as F

from crashcast.operators import vocabulary
from crashcast.plans import features as feat
from crashcast.plans import history
from crashcast.sources.tables import read_table


def test_training_and_scoring_derive_the_same_features(spark, sf001):
    hist = read_table(spark, sf001, "accident_history")
    trimmed = history._trimmed(spark, sf001)
    lists = vocabulary.vocabulary_lists(vocabulary.learn_vocabularies(trimmed))
    trained = feat.training_rows(trimmed, lists).drop("Duration", *feat.LABELS)
    # The same accidents presented as incoming records (no weather observation column).
    as_incoming = hist.select(F.col("id").alias("record_id"), *[
        c for c in hist.columns if c in {f.name for f in read_table(spark, sf001, "incoming_accidents").schema}
        and c != "record_id"])
    scored = feat.scoring_table(as_incoming, lists, keep=["record_id"]).withColumnRenamed("record_id", "id")
    compare = [c for c in feat.FEATURE_COLUMNS if c not in ("Weather_Hour", "Weather_Day")]
    left = trained.select("id", *compare).distinct()
    right = scored.select("id", *compare).distinct()
    assert left.count() > 1000
    assert left.subtract(right).count() == 0
