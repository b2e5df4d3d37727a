"""Judge documents by their text and by what their host and path usually carry.

A classifier learned from labelled documents gives each text's evidence.  Summed
over hosts and over paths within hosts, the evidence gives posteriors for how much
acceptable text a site carries.  A path with few documents is shrunk towards its
host and a small host towards all hosts, by as much as the sites themselves vary.
The path's posterior then replaces the overall rate as each document's prior.  A
document's own evidence is left out of the posteriors it is judged by, so that it
counts once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.llm.common import matching, saved

#: Words, and runs of other characters between them.
TOKENS = r"\p{L}+|[^\p{L}\s]+"

#: A path with more than this share of all documents is hot; there are fewer than 1,000 such paths.
HOT_SHARE = 0.001


def _logit(p: Column) -> Column:
    safe = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(safe / (1 - safe))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _telling_words(examples: DataFrame, misses: dict[str, Column], known: set[str], least_examples: int, pull: float) -> list[str]:
    """Words not yet known that would get a weight: those on which a classifier misses by more than ``pull`` in sum.

    Words close to that come with them, since they may get one in the next fit.
    """
    missed = examples.select(F.explode("_tokens").alias("word"), *(m.alias(c) for c, m in misses.items()))
    strongest = F.array_max(F.array(*(F.abs(F.sum(c)) for c in misses)))
    words = missed.groupBy("word").agg(F.count("*").alias("n"), strongest.alias("pull"))
    close = words.where((F.col("n") >= least_examples) & (F.col("pull") > 0.8 * pull)).select("word", "pull").collect()
    found = {r["word"]: r["pull"] for r in close if r["word"] not in known}
    return sorted(found) if any(p > pull for p in found.values()) else []


def fit_classifier(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                   targets: dict[str, int] | None = None, max_examples: int = 20_000,
                   strength: float = 0.04) -> tuple[PipelineModel, dict[str, str]] | None:
    """Fit one sparse logistic regression per label column on the words that a text contains.

    ``targets`` maps each label column to its acceptable value.  At most
    ``max_examples`` labelled documents are used, chosen by a hash of their ids,
    so the training set is small enough to send to every executor; every word that
    at least five of them contain counts.  The penalty on weights is ``strength``
    over the root of the number of examples.  Returns the model and, for each label
    column, its probability column; None without labels of both kinds or without
    words that tell them apart.

    The penalty leaves most words without a weight.  So the fit starts with the
    words that pull harder than the penalty when nothing is known, and is repeated
    with those that still do, until the words left out would all get none.
    """
    targets = targets or {"quality": 1, "toxic": 0}
    ids = F.col(f"`{id_column}`")
    chosen = (labels.select(ids.alias("_labelled"), *((F.col(c) == good).cast("double").alias(f"_{c}") for c, good in targets.items()))
              .dropna().orderBy(F.xxhash64("_labelled"), "_labelled").limit(max_examples))
    tokenizer = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKENS, gaps=False)
    labelled = (docs.select(ids.alias("_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
                .join(F.broadcast(chosen), F.col("_id") == F.col("_labelled")))
    examples = saved(tokenizer.transform(labelled).select(F.array_distinct("_tokens").alias("_tokens"), *(f"_{c}" for c in targets)),
                     "examples")
    count, *rates = examples.agg(F.count("*"), *(F.avg(f"_{c}") for c in targets)).first()
    misses = {c: F.col(f"_{c}") - rate for c, rate in zip(targets, rates) if count and 0 < rate < 1}
    if not misses:
        return None
    penalty = strength / count ** 0.5
    words, fitted, judged = [], [], examples
    while more := _telling_words(judged, misses, set(words), min(5, count), 1.01 * penalty * count):
        words += more
        vectors = CountVectorizerModel.from_vocabulary(words, "_tokens", "_words", binary=True)
        ready = vectors.transform(examples).coalesce(4).persist()  # few small tasks: each step of the fit is a job
        fitted = [LogisticRegression(featuresCol="_words", labelCol=f"_{c}", probabilityCol=f"_p_{c}",
                                     rawPredictionCol=f"_raw_{c}", predictionCol=f"_is_{c}", elasticNetParam=1.0,
                                     regParam=penalty, maxIter=60, standardization=False).fit(ready) for c in misses]
        ready.unpersist()
        judged = PipelineModel([vectors, *fitted]).transform(examples)
        misses = {c: F.col(f"_{c}") - vector_to_array(f"_p_{c}")[1] for c in misses}
    return (PipelineModel([tokenizer, vectors, *fitted]), {c: f"_p_{c}" for c in misses}) if fitted else None


def _prior_weight(groups: DataFrame, total: str, good: str, parent_total: Column, parent_good: Column) -> float:
    """How many documents the parent's rate is worth as a prior for its groups, by the method of moments.

    The less the groups' rates vary around their own parent's beyond chance, the
    more it is worth.  A group that is all of its parent tells nothing.
    """
    rate = parent_good / parent_total
    free = 1 - F.col(total) / parent_total
    chance = rate * (1 - rate)
    spread, expected, size, typical = groups.agg(
        F.sum(F.col(total) * F.pow(F.col(good) / F.col(total) - rate, F.lit(2))), F.sum(chance * free),
        F.sum(F.col(total) * free), F.sum(chance * F.col(total)) / F.sum(total)).first()
    if not size:
        return 1.0
    return max(1.0, typical / max((spread - expected) / size, 1e-6) - 1)


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                  host: str = "source", path: str = "lang", least: float = 0.5, **fitting) -> DataFrame:
    """Evidence, site posteriors and verdict of every document.

    Returns one row per input row: the id, ``text_hash``, ``evidence`` (the
    classifier's probability that the text is acceptable), ``host_rate`` and
    ``path_rate`` (shrunken posteriors of the site's other documents), ``acceptable`` (all combined) and
    ``keep``.  Null hosts and paths are sites like any other, null text is empty
    text.  Without labels of both kinds, or words that tell them apart, the evidence is one half everywhere and
    every document is kept.
    """
    fitted = fit_classifier(docs, labels, id_column, text, **fitting)
    rows = docs.select(F.col(f"`{id_column}`").alias("_id"), F.xxhash64(f"`{text}`").alias("text_hash"),
                       F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("_host"),
                       F.coalesce(F.col(f"`{path}`").cast("string"), F.lit("")).alias("_path"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    evidence = F.lit(0.5)
    if fitted:
        model, columns = fitted
        rows = model.transform(rows)
        evidence = F.lit(1.0)
        for column in columns.values():
            evidence = evidence * vector_to_array(column)[1]
    scored = saved(rows.select("_id", "text_hash", "_host", "_path", evidence.alias("evidence")), "evidence")

    paths = scored.groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    sites = saved(paths.join(hosts, "_host"), "sites")
    count, good = hosts.agg(F.sum("host_n"), F.sum("host_good")).first()
    overall = good / count if count else 0.5
    host_weight = _prior_weight(hosts, "host_n", "host_good", F.lit(count), F.lit(good))
    path_weight = _prior_weight(sites, "n", "good", F.col("host_n"), F.col("host_good"))

    # Documents of hot paths meet their site by broadcast, all others by shuffle.
    hot = F.broadcast(sites.where(F.col("n") > HOT_SHARE * (count or 0)))
    keys = ["_host", "_path"]
    placed = scored.join(hot, keys).unionByName(scored.join(hot, keys, "left_anti").join(sites, keys))
    own = F.col("evidence")
    host_rate = (F.col("host_good") - own + overall * host_weight) / (F.col("host_n") - 1 + host_weight)
    path_rate = (F.col("good") - own + F.col("host_rate") * path_weight) / (F.col("n") - 1 + path_weight)
    acceptable = _sigmoid(_logit(own) + _logit(F.col("path_rate")) - _logit(F.lit(overall)))
    return (placed.withColumn("host_rate", host_rate).withColumn("path_rate", path_rate).withColumn("acceptable", acceptable)
            .select(F.col("_id").alias(id_column), "text_hash", "evidence", "host_rate", "path_rate", "acceptable",
                    (F.col("acceptable") >= least).alias("keep")))


def keep_acceptable(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep the acceptable documents, with their columns unchanged."""
    rejected = (judge_quality(docs, labels, id_column, text, **options).where("not keep")
                .select(f"`{id_column}`", "text_hash").distinct())
    return matching(docs, rejected, id_column, text, "left_anti").select("row.*")
