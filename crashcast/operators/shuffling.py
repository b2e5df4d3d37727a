"""Shuffling the values of each feature among all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_GROUP = 100_000
COPIES_AT_ONCE = 50_000


def with_shuffled_values(rows: DataFrame, keys: Sequence[str], values: str, width: int, seed: int = 42,
                         rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """Add ``shuffled``: an array like ``values`` whose every element comes from another random row.

    Rows are dealt at random into groups that fit into one task and put into random
    order there; element ``k`` is taken from the row ``k + 1`` places further on,
    around the end.  So each value is kept as often as it was.  Order and groups
    depend only on the seed and the rows' content, not on partitions: equal rows are
    counted first and told apart by number.
    """
    copies = rows.groupBy(*keys, values).agg(F.count(F.lit(1)).alias("_copies"))
    groups = max(1, -(-rows.count() // rows_per_group))
    # In two steps, so that no array holds all copies of a very common row.
    parts = copies.withColumn("_first", F.explode(F.sequence(F.lit(1).cast("long"), "_copies", F.lit(COPIES_AT_ONCE).cast("long"))))
    last = F.least("_copies", F.col("_first") + COPIES_AT_ONCE - 1)
    single = parts.withColumn("_copy", F.explode(F.sequence("_first", last)))
    place = F.xxhash64(F.lit(seed), *keys, values, "_copy")
    dealt = single.withColumns({"_place": place, "_group": F.pmod(F.xxhash64(F.lit(seed + 1), "_place"), F.lit(groups))})
    order = Window.partitionBy("_group").orderBy("_place", *keys, "_copy")
    numbered = dealt.withColumns({"_row": F.row_number().over(order), "_rows": F.count(F.lit(1)).over(Window.partitionBy("_group"))})
    # The first rows of a group appear again behind its last one.
    turns = F.floor((F.col("_rows") + width - F.col("_row")) / F.col("_rows"))
    around = numbered.withColumn("_at", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), turns), lambda t: F.col("_row") + t * F.col("_rows"))))
    ahead = Window.partitionBy("_group").orderBy("_at")
    shuffled = F.array(*[F.lead(F.get(values, F.lit(k)), k + 1).over(ahead) for k in range(width)])
    return around.withColumn("shuffled", shuffled).where("_at <= _rows").select(*keys, values, "shuffled")
