"""Running totals over sorted groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashcast.session import work_dir


def with_running_totals(df: DataFrame, group: str, order: str, values: Sequence[str]) -> DataFrame:
    """Add ``<value>_upto`` for each value: its sum over the group's rows up to this row in ``order``.

    ``(group, order)`` must be unique and free of nulls.  Rows are dealt to tasks by ranges of
    ``(group, order)``.  Each range's totals are added up per group (one row per range), so no
    group has to fit into one task.  The ranges are checkpointed, because a second sampling
    could draw other borders.
    """
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(group, "_range").agg(*[F.sum(v).alias(v) for v in values])
               .select(group, "_range", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}_before") for v in values]))
    inside = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(offsets, [group, "_range"])
    return joined.select(*df.columns, *[(F.sum(v).over(inside) + F.col(f"_{v}_before")).alias(f"{v}_upto") for v in values])
