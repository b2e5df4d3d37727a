"""Which features the saved forests rely on."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.operators import split
from crashcast.operators.shuffling import with_shuffled_values
from crashcast.plans import features as feat
from crashcast.plans import models as mdl
from crashcast.session import model_dir, use_utc
from crashcast.sources.tables import read_table

IMPORTANCES = "model string, feature string, accuracy double, shuffled_accuracy double, importance double"


def held_out_rows(history: DataFrame, models: mdl.Models) -> DataFrame:
    """The test side's feature rows, prepared with the cut and vocabularies of the models' train side."""
    positive = mdl.parsed_history(history)
    try:
        train, test = split.split_by_key(positive, "id", mdl.SPLIT_SEED, mdl.SPLIT_WEIGHTS)
        cut = feat.duration_cut(train)
    finally:
        positive.unpersist()
    return feat.training_rows(feat.trim(test, cut), models.vocab_lists)


def permutation_importance(rows: DataFrame, models: mdl.Models, seed: int = 42) -> DataFrame:
    """Accuracy of each forest on ``rows``, and with one feature's values shuffled among them.

    Every row is predicted once as it is and once for each shuffled feature, in one
    narrow pass; a category is shuffled by its index, which stands for its value.
    """
    labels = list(mdl.MODELS.values())
    width = len(feat.FEATURE_COLUMNS)
    indexed = models.features.transform(rows).select("id", *labels, vector_to_array("features").alias("values"))
    shuffled = with_shuffled_values(indexed, ["id", *labels], "values", width, seed)
    # Variant 0 is the row itself; in variant k, feature k has its shuffled value.
    variants = F.transform(F.sequence(F.lit(0), F.lit(width)), lambda variant: F.transform(
        "values", lambda own, k: F.when(k + 1 == variant, F.get("shuffled", k)).otherwise(own)))
    tried = shuffled.select(*labels, F.posexplode(variants).alias("variant", "tried")).select(
        *labels, "variant", array_to_vector("tried").alias("features"))
    for forest in models.forests.values():
        tried = forest.transform(tried)
    hits = [F.count_if(F.col(f"{name}_prediction") == F.col(label)).alias(name) for name, label in mdl.MODELS.items()]
    # One row per feature and one more.
    counted = {r["variant"]: r for r in tried.groupBy("variant").agg(F.count(F.lit(1)).alias("rows"), *hits).collect()}
    found = []
    for name in mdl.MODELS if counted else ():
        accuracy = counted[0][name] / counted[0]["rows"]
        for k, feature in enumerate(feat.FEATURE_COLUMNS, 1):
            after = counted[k][name] / counted[k]["rows"]
            found.append((name, feature, accuracy, after, accuracy - after))
    return rows.sparkSession.createDataFrame(found, IMPORTANCES)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the saved forests' accuracy on unseen accidents falls when one feature is shuffled."""
    use_utc(spark)
    models = mdl.load_or_train(spark, data_dir, model_dir(spark, data_dir))
    return permutation_importance(held_out_rows(read_table(spark, data_dir, "accident_history"), models), models)
