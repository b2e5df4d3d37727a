"""Removal of repeated passages against a search of all substrings."""

import random
from collections import Counter

from crashcast.llm import repeats
from crashcast.llm.repeats import PART, remove_repeats


def kept_by_search(texts, length):
    """What is left of each text when all strings of the length are looked up among all others."""
    datas = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in datas for i in range(len(d) - length + 1))
    kept = []
    for d in datas:
        gone = set()
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        kept.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return kept


def test_repeats_equal_search_of_all_substrings(spark):
    chosen = random.Random(5)
    letters = lambda n: "".join(chosen.choice("abcdé ") for _ in range(n))
    passages = [letters(n) for n in (40, 64, 65, 80, 150, 400)]
    texts = [None, "", letters(63), "ab" * 200, "z" * 300, letters(500)]
    for _ in range(60):
        texts.append("".join(letters(chosen.randrange(60)) + chosen.choice(passages)[chosen.randrange(8):]
                             for _ in range(chosen.randrange(1, 6))))
    texts += texts[10:13]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r["doc_id"]: r for r in remove_repeats(docs, length=64).collect()}
    assert [bytes(rows[i]["kept"]) for i in range(len(texts))] == kept_by_search(texts, 64)
    for row in rows.values():
        gone = sum(s["end"] - s["start"] for s in row["removed"])
        assert row["n_bytes"] == gone + len(row["kept"])
        assert all(a["end"] < b["start"] for a, b in zip(row["removed"], row["removed"][1:]))


def test_long_texts_are_compared_as_a_whole(spark):
    chosen = random.Random(8)
    letters = lambda n: "".join(chosen.choices("abcdefgh ", k=n))
    passage = letters(300)
    # The passage also lies across the place where a long text's first part ends.
    texts = [letters(2 * PART + 5_000), letters(PART - 150) + passage + letters(PART), "see " + passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(docs, length=64).collect()}
    assert [len(rows[i]) for i in range(3)] == [len(k) for k in kept_by_search(texts, 64)]
    assert [rows[i] for i in range(3)] == kept_by_search(texts, 64)


def test_odd_documents(odd_docs, odd_rows, no_docs):
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    left = {r["doc_id"]: (r["n_bytes"], len(r["kept"])) for r in rows if r["doc_id"]}
    assert left[1][1] == left[2][1] == 0 and left[6] == (100_000, 0) and left[4] == (0, 0) and left[5][0] == left[5][1]
    assert remove_repeats(no_docs).count() == 0


def python_steps_of_a_task(df):
    """The most Python steps that one task of a plan runs side by side: those with no shuffle between them."""
    most, above = 0, []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        name = line.lstrip(" :+-*()0123456789")
        depth = len(line) - len(line.lstrip(" :+-"))
        while above and above[-1][0] >= depth:
            above.pop()
        steps = 0 if "Exchange" in name.split(" ")[0] else (above[-1][1] if above else 0) + name.startswith("MapInArrow")
        above.append((depth, steps))
        most = max(most, steps)
    return most


def test_no_task_runs_two_python_workers(spark, odd_docs, monkeypatch):
    tables, save = [], repeats.saved
    monkeypatch.setattr(repeats, "saved", lambda df, purpose: tables.append(df) or save(df, purpose))
    tables.append(remove_repeats(odd_docs))
    assert [python_steps_of_a_task(df) for df in tables] == [1, 0, 1, 0, 1, 0, 1]
