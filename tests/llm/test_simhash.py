"""SimHash groups against pairwise comparison of all fingerprints."""

import random

import xxhash

from crashcast.llm import simhash

BIT = 1 << 63


def plain_simhash(text):
    words = [w for w in "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(prints):
    """Smallest member of each chain of close fingerprints, by comparing all pairs."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and ((a ^ b) & (2 * BIT - 1)).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


def test_fingerprint_follows_its_definition():
    texts = [None, "", "One", "One TWO", "a b c d", "É A B c\td\ne f", "tie a b", "w " * 500]
    assert [simhash.simhash(t) % (2 * BIT) for t in texts] == [plain_simhash(t) for t in texts]


def test_links_reach_exactly_what_close_pairs_reach(spark):
    chosen = random.Random(3)
    centres = [chosen.getrandbits(64) - BIT for _ in range(60)]
    # One dense cloud, so that both ways of searching are used, and chains around other points.
    prints = set(centres)
    for _ in range(400):
        prints.add(_flip(centres[0], chosen.sample(range(64), chosen.randrange(1, 5))))
    for centre in centres[1:]:
        for _ in range(3):
            centre = _flip(centre, chosen.sample(range(64), chosen.randrange(1, 4)))
            prints.add(centre)
    table = spark.createDataFrame([(p,) for p in sorted(prints)], "fingerprint long")
    found = dict(map(tuple, simhash.components(simhash.close_pairs(table)).collect()))
    assert {p: found.get(p, p) for p in prints} == groups_by_pairs(prints)


def _flip(value, bits):
    for bit in bits:
        value ^= 1 << bit if bit < 63 else -BIT
    return value


def test_odd_documents(spark, odd_docs, odd_rows, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["component_id"] == by_id[2]["component_id"] == 1
    # Null, empty and blank texts are one group, also where the id is null.
    assert {r["component_id"] for r in rows if r["fingerprint"] == 0} == {3}

    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect() if r["doc_id"]) == [
        (False, 1), (False, 3), (False, 5), (False, 6), (False, 8)]
    assert {r["fingerprint"] for r in kept.collect()} == {"own fingerprint"}
    assert simhash.near_duplicate_groups(no_docs).count() == simhash.keep_one_of_each(no_docs).count() == 0
