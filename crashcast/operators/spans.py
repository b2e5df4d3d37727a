"""Joining time spans that overlap or touch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The aggregate that joins a column of overlapping spans, by column.
Totals = dict[str, Callable[[str], Column]]


def _joined(spans: DataFrame, keys: Sequence[str], chunk: Sequence[Column], start: str, end: str,
            totals: Totals) -> DataFrame:
    """Join the overlapping spans of each key within each chunk."""
    cut = spans.withColumns({f"_chunk{i}": c for i, c in enumerate(chunk)})
    within = [*keys, *[f"_chunk{i}" for i in range(len(chunk))]]
    order = Window.partitionBy(*within).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col(start) <= reached, 0).otherwise(1)
    numbered = cut.withColumn("_fresh", fresh).withColumn(
        "_run", F.sum("_fresh").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(*within, "_run")
            .agg(F.min(start).alias(start), F.max(end).alias(end), *[total(name).alias(name) for name, total in totals.items()])
            .select(*keys, start, end, *totals))


def join_overlapping(spans: DataFrame, keys: Sequence[str], start: str, end: str, totals: Totals) -> DataFrame:
    """One row per unbroken run of spans of a key: its first start, last end and ``totals``.

    ``totals`` names aggregates that may be taken in steps (sums of counts, maxima).
    Equal spans are put together first and each day is joined on its own, so a key
    with very many spans brings only a few to the last step.
    """
    alike = spans.groupBy(*keys, start, end).agg(*[total(name).alias(name) for name, total in totals.items()])
    daily = _joined(alike, keys, [F.to_date(start)], start, end, totals)
    return _joined(daily, keys, [], start, end, totals)
