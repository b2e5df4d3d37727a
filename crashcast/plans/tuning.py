"""Choosing forest settings by cross-validation on the training side.

Three folds are dealt by a seeded hash of the accident id.  For each fold the
duration cut, vocabularies, category indexes and forests are learned from the
other two folds only, so a held-out value never tells what it should not.  All
candidates of a fold share its vectors, are fitted side by side, and are judged
in one pass over the held-out rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crashcast.operators import evaluation, split
from crashcast.plans import models as mdl
from crashcast.session import model_dir, use_utc
from crashcast.sources.tables import input_fingerprint, read_table

FOLDS = 3
FOLD_SEED = 43  # differs from the split's seed, so folds are even within the train side

# Settings to compare, as (trees, depth): the usual forest, a smaller and a deeper one.
CANDIDATES = ((10, 5), (20, 5), (20, 8))
FITS_AT_ONCE = 3

SCORES = "model string, num_trees int, max_depth int, accuracy double, weighted_f1 double, chosen boolean"


def fold_data(train_side: DataFrame, fold: int) -> mdl.TrainingData:
    """What is learned without one fold, and that fold's rows as the test side."""
    own = split.side_of(F.col("id"), FOLD_SEED, [1] * FOLDS, [str(i) for i in range(FOLDS)]) == str(fold)
    return mdl.learn_sides(train_side, train_side.filter(~own), train_side.filter(own))


def fold_scores(data: mdl.TrainingData, candidates: Sequence[tuple[int, int]]) -> list[Row]:
    """Metrics of every model and candidate on the held-out side; none when a side has no rows."""
    if data.train.isEmpty() or data.test.isEmpty():
        return []
    prep, vectors = mdl.train_vectors(data.train)
    try:
        def fit(job):
            name, (trees, depth) = job
            return mdl.fit_forest(vectors, name, f"{name}_{trees}_{depth}", numTrees=trees, maxDepth=depth)

        jobs = list(product(mdl.MODELS, candidates))
        with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
            forests = dict(zip(jobs, pool.map(fit, jobs)))
        predicted = mdl.apply_forests(data.test, prep, forests)
        pairs = F.array(*[
            F.struct(F.lit(name).alias("model"), F.lit(trees).alias("num_trees"), F.lit(depth).alias("max_depth"),
                     F.col(mdl.MODELS[name]).cast("double").alias("label"),
                     F.col(f"{name}_{trees}_{depth}_prediction").alias("prediction"))
            for name, (trees, depth) in jobs])
        group = ["model", "num_trees", "max_depth"]
        confusion = evaluation.confusion_counts(predicted.select(F.inline(pairs)), group=group)
        # One row per model and candidate.
        return evaluation.metrics_from_confusion(confusion, group).select(*group, "accuracy", "weighted_f1").collect()
    finally:
        vectors.unpersist()


def cross_validate(train_side: DataFrame, candidates: Sequence[tuple[int, int]] = CANDIDATES) -> list[tuple]:
    """``(model, trees, depth, accuracy, weighted_f1, chosen)`` for every model and candidate.

    Scores are means over the folds.  The highest weighted F1 is chosen; ties go
    to fewer trees, then to less depth.
    """
    scores: dict[tuple, list] = {}
    for fold in range(FOLDS):
        for r in fold_scores(fold_data(train_side, fold), candidates):
            scores.setdefault((r["model"], r["num_trees"], r["max_depth"]), []).append((r["accuracy"], r["weighted_f1"]))
    if not scores:
        raise ValueError("the training side has no complete rows to validate on")
    means = {key: tuple(sum(values) / len(folds) for values in zip(*folds)) for key, folds in scores.items()}
    best = {name: min((key for key in means if key[0] == name), key=lambda key: (-means[key][1], key)) for name in mdl.MODELS}
    return [(*key, *means[key], key == best[key[0]]) for key in sorted(means)]


def tuned_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the refitted forests; ``models.load`` reads it like the folder that scoring uses."""
    return f"{model_dir(spark, data_dir)}-tuned"


def tune_models(spark: SparkSession, data_dir: str,
                candidates: Sequence[tuple[int, int]] = CANDIDATES) -> DataFrame:
    """Compare forest settings by cross-validation, refit the best ones on the whole train
    side and save them apart from the models that scoring uses."""
    use_utc(spark)
    history = read_table(spark, data_dir, "accident_history")
    positive = mdl.parsed_history(history)
    train_side, test_side = split.split_by_key(positive, "id", mdl.SPLIT_SEED, mdl.SPLIT_WEIGHTS)
    try:
        rows = cross_validate(train_side, candidates)
        chosen = {name: {"numTrees": trees, "maxDepth": depth} for name, trees, depth, *_, best in rows if best}
        data = mdl.learn_sides(positive, train_side, test_side)
        prep, forests = mdl.fit(data, settings=chosen)
        mdl.save(tuned_model_dir(spark, data_dir), prep, forests, data.vocabulary, input_fingerprint(history))
    finally:
        positive.unpersist()
    return spark.createDataFrame(rows, SCORES)
