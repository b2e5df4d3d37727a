"""Shards: even shares, little movement, gapless slots."""

from collections import Counter, defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from crashcast.llm.shards import assign_shards, number_slots, topology


def test_growth_moves_rows_only_into_the_new_shard(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    placed = assign_shards(assign_shards(rows, topology(24)), topology(25, planned=24), column="grown").collect()
    assert all(r["grown"] in (r["shard"], 24) for r in placed)
    for column, shards in (("shard", 24), ("grown", 25)):
        counts = Counter(r[column] for r in placed)
        assert set(counts) == set(range(shards)) and max(counts.values()) < 1.3 * 20_000 / shards


def test_a_weight_change_stays_within_its_part_of_the_tree(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = topology(12, region_racks=2, rack_shards=3)
    after = [replace(s, weight=2.0) if s.number == 0 else s for s in before]
    placed = assign_shards(assign_shards(rows, before), after, column="heavier").collect()
    moved = [(r["shard"], r["heavier"]) for r in placed if r["shard"] != r["heavier"]]
    # All moves lead into the heavier shard's rack or region; no row leaves them for elsewhere.
    assert moved and all(new < 6 for _, new in moved)
    share = sum(r["heavier"] == 0 for r in placed) / 20_000
    assert abs(share - 2 / 13) < 0.02


def test_slots_are_gapless_and_odd_rows_stay(spark, odd_docs, odd_rows, no_docs):
    sized = odd_docs.select("doc_id", "text").withColumn("size", F.length("text"))
    rows = number_slots(assign_shards(sized, topology(3)), "shard", ["doc_id", "size"], rows_per_block=2).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(odd_rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert number_slots(assign_shards(no_docs, topology(3)), "shard", ["doc_id"]).count() == 0
