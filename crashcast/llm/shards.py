"""Assign rows to shards by a tree of weighted hash draws.

A row descends from the root through regions and racks to a shard.  On each
level every child draws an exponential waiting time from the row's key and its
own name, divided by its weight, and the shortest wins.  Draws of children whose
weight stays the same do not change, so rows only move into subtrees that gain
weight and out of those that lose it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashcast.llm.common import let


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands and its share of the rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def topology(shards: int, region_racks: int = 3, rack_shards: int = 4, planned: int | None = None) -> list[Shard]:
    """Shards 0 to ``shards - 1`` in full racks and regions.

    Shards from ``planned`` on are later additions.  Each opens a region of its
    own, so it takes rows only into itself; inside an existing rack it would
    also move rows between its neighbours.
    """
    planned = shards if planned is None else planned
    return [Shard(n, f"region-{n // (region_racks * rack_shards)}", f"rack-{n // rack_shards}") if n < planned
            else Shard(n, f"added-{n}", f"added-{n}") for n in range(shards)]


def _draw(key: Column, names: dict[str, float]) -> Column:
    """Name of the child with the shortest weighted waiting time; equal times go to the first name."""
    times = []
    for name, weight in sorted(names.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
        times.append(F.struct((-F.log(uniform) / weight).alias("time"), F.lit(name).alias("name")))
    return F.array_min(F.array(*times))["name"]


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """Shard number for a key.  A null key is a key like any other."""
    def weights(level: str, within: dict[str, str]) -> dict[str, float]:
        found: dict[str, float] = {}
        for shard in shards:
            if shard.weight > 0 and all(getattr(shard, k) == v for k, v in within.items()):
                name = str(getattr(shard, level))
                found[name] = found.get(name, 0.0) + shard.weight
        return found

    def choose(names: dict[str, float], then) -> Column:
        if len(names) == 1:
            return then(next(iter(names)))
        return let(_draw(key, names), lambda won: F.coalesce(*(F.when(won == F.lit(n), then(n)) for n in names)))

    def region(name: str) -> Column:
        return choose(weights("rack", {"region": name}), lambda rack: in_rack(name, rack))

    def in_rack(region_name: str, rack: str) -> Column:
        return choose(weights("number", {"region": region_name, "rack": rack}), lambda n: F.lit(int(n)))

    return choose(weights("region", {}), region)


def number_slots(rows: DataFrame, shard: str, order: list[str], rows_per_block: int = 200_000) -> DataFrame:
    """Add ``slot``, numbering each shard's rows from 0 without gaps.

    A shard's rows are dealt by hash into blocks that are numbered side by side;
    running totals over the block counts then give each block its first slot.
    So no task has to sort a whole shard.
    """
    blocks = max(1, -(-rows.count() // rows_per_block))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(shard, "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(F.col(shard).alias("_shard"), F.col("_block").alias("_of"),
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(*order))
    return (dealt.withColumn("_place", place)
            .join(firsts, (F.col(shard) == F.col("_shard")) & (F.col("_block") == F.col("_of")))
            .withColumn("slot", F.col("_first") + F.col("_place") - 1)
            .drop("_block", "_place", "_shard", "_of", "_first"))


def assign_shards(docs: DataFrame, shards: list[Shard], key: str = "doc_id", column: str = "shard") -> DataFrame:
    """Add each row's shard number.  Only the key and the tree decide, so repeated keys stay together."""
    return docs.withColumn(column, shard_of(F.col(f"`{key}`"), shards))
