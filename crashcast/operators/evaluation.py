"""Classifier evaluation from one confusion table.

All four metrics come from ``groupBy(label, prediction).count()``, a table of
at most classes x classes rows (per model), so evaluating a model costs one
aggregation over its predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     group: Sequence[str] = ()) -> DataFrame:
    """Rows per (label, prediction) pair that occurs (per ``group``)."""
    return (df.groupBy(*group, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("rows")))


def metrics_from_confusion(confusion: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """rows, accuracy, weighted_precision, weighted_recall, weighted_f1 (per ``group``).

    For each label class c: precision t_c / p_c (0 when c is never predicted),
    recall t_c / n_c and F1 = 2PR / (P + R) (0 when both are 0).  The weighted
    metrics sum over label classes with weight n_c / N; classes that are only
    predicted weigh nothing.  Weighted recall therefore equals accuracy.
    """
    g = list(group)
    everything = Window.partitionBy(*(g or [F.lit(1)]))
    per_label = Window.partitionBy(*g, "label")
    per_pred = Window.partitionBy(*g, "prediction")
    c = (confusion
         .withColumn("N", F.sum("rows").over(everything))
         .withColumn("n_c", F.sum("rows").over(per_label))
         .withColumn("p_c", F.sum("rows").over(per_pred))
         .withColumn("hit", F.col("label").cast("double") == F.col("prediction").cast("double")))
    classes = (c.groupBy(*g, "label").agg(
        F.first("N").alias("N"), F.first("n_c").alias("n_c"),
        F.sum(F.when(F.col("hit"), F.col("rows")).otherwise(0)).alias("t_c"),
        F.max(F.when(F.col("hit"), F.col("p_c"))).alias("p_c")))
    precision = F.when(F.coalesce(F.col("p_c"), F.lit(0)) > 0,
                       F.col("t_c") / F.col("p_c")).otherwise(0.0)
    recall = F.col("t_c") / F.col("n_c")
    scored = classes.withColumns({"P": precision, "R": recall}).withColumn(
        "F", F.when((F.col("P") + F.col("R")) > 0,
                    2 * F.col("P") * F.col("R") / (F.col("P") + F.col("R"))).otherwise(0.0))
    w = F.col("n_c") / F.col("N")
    return scored.groupBy(*g).agg(
        F.first("N").cast("long").alias("rows"),
        (F.sum("t_c") / F.first("N")).alias("accuracy"),
        F.sum(w * F.col("P")).alias("weighted_precision"),
        F.sum(w * F.col("R")).alias("weighted_recall"),
        F.sum(w * F.col("F")).alias("weighted_f1"),
    )


def evaluate(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return metrics_from_confusion(confusion_counts(df, label, prediction))


METRICS = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]


def metrics_long(metrics: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """One row per (group, metric, value)."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in METRICS])
    return metrics.select(*group, F.explode(pairs).alias("m")).select(*group, "m.metric", "m.value")
