"""The quality classifier on held-out documents, and its site posteriors."""

import random
from collections import defaultdict
from math import exp, log

import pytest

from crashcast.llm.quality import judge_quality, keep_acceptable

GOOD = "report explains measured results carefully with sources tables figures and methods".split()
BAD = "click winner free casino bonus cheap pills subscribe now hot deal".split()


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up documents of mixed words; one site carries mostly good ones, another mostly bad ones."""
    chosen = random.Random(2)
    docs, truth = [], {}
    for i in range(600):
        site = i % 3
        good = chosen.random() < (0.95, 0.5, 0.1)[site]
        words = [chosen.choice(GOOD if (chosen.random() < 0.75) == good else BAD) for _ in range(30)]
        docs.append((i, " ".join(words), f"site-{site}", "en"))
        truth[i] = good
    labels = [(i, int(truth[i]), 0) for i in range(0, 600, 3)] + [(i, int(truth[i]), 0) for i in range(1, 600, 3)]
    return (spark.createDataFrame(docs, "doc_id long, text string, source string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), truth)


def test_held_out_accuracy(made_up):
    docs, labels, truth = made_up
    rows = judge_quality(docs, labels).collect()
    held_out = [r for r in rows if r["doc_id"] % 3 == 2]
    assert sum(r["keep"] == truth[r["doc_id"]] for r in held_out) / len(held_out) > 0.95
    rates = {r["doc_id"] % 3: r["path_rate"] for r in rows}
    assert rates[0] > rates[1] > rates[2]


def worth_slowly(groups):
    """Prior weight of (group documents, group sum, parent documents, parent sum)."""
    size = sum(n * (1 - n / pn) for n, _, pn, _ in groups)
    chance = [(pg / pn) * (1 - pg / pn) for _, _, pn, pg in groups]
    if not size:
        return 1.0
    extra = sum(n * (g / n - pg / pn) ** 2 - c * (1 - n / pn) for (n, g, pn, pg), c in zip(groups, chance)) / size
    typical = sum(c * g[0] for c, g in zip(chance, groups)) / sum(g[0] for g in groups)
    return max(1.0, typical / max(extra, 1e-6) - 1)


def test_posteriors_equal_plain_python(spark, made_up):
    """Two thirds of the documents lie on one path; many others are alone on their host."""
    docs, labels, _ = made_up
    rows = [(r["doc_id"], r["text"], "hot" if r["doc_id"] % 3 else f"host-{r['doc_id'] % 90 if r['doc_id'] < 400 else r['doc_id']}",
             f"path-{r['doc_id'] % 4}" if r["doc_id"] % 3 == 0 else "all") for r in docs.collect()]
    placed = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    judged = {r["doc_id"]: r for r in judge_quality(placed, labels).collect()}
    assert len(judged) == len(rows)

    hosts, paths = defaultdict(list), defaultdict(list)
    for i, _, host, path in rows:
        hosts[host].append(judged[i]["evidence"])
        paths[host, path].append(judged[i]["evidence"])
    everything = [r["evidence"] for r in judged.values()]
    overall = sum(everything) / len(everything)
    host_worth = worth_slowly([(len(h), sum(h), len(everything), sum(everything)) for h in hosts.values()])
    path_worth = worth_slowly([(len(p), sum(p), len(hosts[h]), sum(hosts[h])) for (h, _), p in paths.items()])
    for i, _, host, path in rows:
        own = judged[i]["evidence"]
        host_rate = (sum(hosts[host]) - own + overall * host_worth) / (len(hosts[host]) - 1 + host_worth)
        path_rate = (sum(paths[host, path]) - own + host_rate * path_worth) / (len(paths[host, path]) - 1 + path_worth)
        assert judged[i]["host_rate"] == pytest.approx(host_rate, rel=1e-6)
        assert judged[i]["path_rate"] == pytest.approx(path_rate, rel=1e-6)
        sure = min(max(own, 1e-9), 1 - 1e-9)
        odds = log(sure / (1 - sure)) + log(path_rate / (1 - path_rate)) - log(overall / (1 - overall))
        assert judged[i]["acceptable"] == pytest.approx(1 / (1 + exp(-odds)), rel=1e-6)
        if len(hosts[host]) == 1:
            assert judged[i]["path_rate"] == pytest.approx(overall)  # nothing else is known of the site


def test_odd_documents(spark, made_up, odd_docs, odd_rows, no_docs):
    docs, labels, truth = made_up
    both = docs.withColumn("doc_id", docs.doc_id + 1000)
    everything = odd_docs.unionByName(both, allowMissingColumns=True)
    rows = judge_quality(everything, labels.withColumn("doc_id", labels.doc_id + 1000)).collect()
    assert len(rows) == len(odd_rows) + 600 and all(r["keep"] is not None for r in rows)

    unlabelled = keep_acceptable(odd_docs, labels.limit(0))
    assert unlabelled.columns == odd_docs.columns and unlabelled.count() == len(odd_rows)
    assert judge_quality(no_docs, labels).count() == 0
