"""Edit fingerprints: equal for equal texts, close for few edits, far for others."""

import random

from pyspark.sql import functions as F

from crashcast.llm.edit_fingerprint import BAND, SAMPLES, edit_fingerprint, edit_fingerprints, near_duplicate_groups


def share(a, b):
    return sum(a[i:i + 2] == b[i:i + 2] for i in range(0, len(a), 2)) * 2 / len(a)


def edited(text, edits, chosen):
    for _ in range(edits):
        at = chosen.randrange(len(text))
        text = text[:at] + chosen.choice(["", "q", "xy"]) + text[at + chosen.randrange(2):]
    return text


def test_likeness_falls_with_edits(odd_rows):
    chosen = random.Random(1)
    text = odd_rows[0][1]
    means = []
    for edits in (0, 2, 40):
        prints = edit_fingerprints([text] + [edited(text, edits, chosen) for _ in range(30)])
        means.append(sum(share(prints[0], p) for p in prints[1:]) / 30)
    assert means[0] == 1 and means[0] > means[1] > 0.8 > means[2]
    assert share(*edit_fingerprints([text, odd_rows[5][1]])) < 0.3
    # A text's fingerprint does not depend on the texts beside it.
    assert edit_fingerprints([text]) == edit_fingerprints(["", "a" * 9, text, text])[2:3]


def test_groups_join_edited_copies(spark, odd_docs, odd_rows, no_docs):
    chosen = random.Random(4)
    texts = []
    for group in range(12):
        base = " ".join(str(chosen.random()) for _ in range(150))
        texts += [(group, edited(base, 1, chosen)) for _ in range(40 if group == 0 else 3)]
    prints = spark.createDataFrame(texts, "truth int, text string").select("truth", edit_fingerprint(F.col("text")).alias("fingerprint"))
    joined = prints.join(near_duplicate_groups(prints), "fingerprint").select("truth", "group").collect()
    groups = {}
    for r in joined:
        groups.setdefault(r["group"], set()).add(r["truth"])
    assert len(joined) == len(texts) and all(len(t) == 1 for t in groups.values()) and len(groups) <= 14

    odd = odd_docs.select("doc_id", edit_fingerprint(F.col("text")).alias("fingerprint"))
    assert odd.join(near_duplicate_groups(odd), "fingerprint").count() == len(odd_rows)
    assert near_duplicate_groups(no_docs.select("fingerprint")).count() == 0


def test_groups_equal_a_comparison_of_all_pairs(spark):
    chosen = random.Random(7)
    fresh = lambda n: [chosen.randrange(256) for _ in range(n)]
    prints = []
    for _ in range(60):  # chains: each is like the one before it, but not like the one before that
        one = fresh(SAMPLES)
        for _ in range(6):
            prints.append(bytes(one))
            for at in chosen.sample(range(SAMPLES), 22):
                one[at] = chosen.randrange(256)
    shared = fresh(BAND)  # one large band of unlike texts, some of them in pairs
    for _ in range(350):
        one = shared + fresh(SAMPLES - BAND)
        prints += [bytes(one), bytes(one[:-20] + fresh(20))]

    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    bands = {}
    for i, p in enumerate(prints):
        for k in range(SAMPLES // BAND):
            bands.setdefault((k, p[k * BAND:(k + 1) * BAND]), []).append(i)
    for members in bands.values():
        for i in members:
            for j in members:
                if i < j and top(i) != top(j) and sum(map(int.__eq__, prints[i], prints[j])) >= 0.8 * SAMPLES:
                    root[top(i)] = top(j)
    wanted = {}
    for i, p in enumerate(prints):
        wanted.setdefault(top(i), set()).add(p.hex())

    found = {}
    for r in near_duplicate_groups(spark.createDataFrame([(p.hex(),) for p in prints], "fingerprint string")).collect():
        found.setdefault(r["group"], set()).add(r["fingerprint"])
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))
