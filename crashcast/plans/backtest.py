"""How models trained on past years do on the year after."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.operators import evaluation
from crashcast.plans import models as mdl
from crashcast.session import use_utc
from crashcast.sources.tables import read_table

SCORES = ("model string, test_year int, train_rows bigint, test_rows bigint, "
          "accuracy double, weighted_f1 double, majority_share double")


def year_scores(data: mdl.TrainingData, year: int) -> list[tuple]:
    """Scores of both forests on the test side, one row per model; none when a side has no rows.

    ``majority_share`` is what always answering the train side's commonest label would reach.
    """
    train = data.train.persist(StorageLevel.MEMORY_AND_DISK)
    test = data.test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train, n_test = train.count(), test.count()
        if not n_train or not n_test:
            return []
        prep, vectors = mdl.train_vectors(train)
        with ThreadPoolExecutor(max_workers=len(mdl.MODELS)) as pool:
            forests = dict(zip(mdl.MODELS, pool.map(lambda name: mdl.fit_forest(vectors, name), mdl.MODELS)))
        vectors.unpersist()
        scored = mdl.apply_forests(test, prep, forests)
        rows = []
        for name, label in mdl.MODELS.items():
            common = train.groupBy(label).count().orderBy(F.desc("count"), label).first()[label]
            metrics = evaluation.evaluate(scored, label, f"{name}_prediction").first()
            share = test.agg(F.avg((F.col(label) == common).cast("double"))).first()[0]
            rows.append((name, year, n_train, n_test, metrics["accuracy"], metrics["weighted_f1"], share))
        return rows
    finally:
        train.unpersist()
        test.unpersist()


def backtest(history: DataFrame) -> list[tuple]:
    """Test every year but the first with forests that learned from all years before it.

    Quantile, vocabularies, category indexes and forests come from the earlier years
    alone, so no score depends on later accidents.
    """
    positive = mdl.parsed_history(history)
    year = F.year("Start_TS")
    try:
        years = sorted(r[0] for r in positive.select(year).distinct().collect())
        rows = []
        for test_year in years[1:]:
            data = mdl.learn_sides(positive, positive.where(year < test_year), positive.where(year == test_year))
            rows += year_scores(data, test_year)
        return rows
    finally:
        positive.unpersist()


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of both forests on each year, learned from the years before it."""
    use_utc(spark)
    return spark.createDataFrame(backtest(read_table(spark, data_dir, "accident_history")), SCORES)
