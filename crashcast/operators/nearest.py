"""Filling missing readings from the nearest observation in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _present(reading: str) -> Column:
    return F.when(~F.isnan(reading), F.col(reading))


def nearest_readings(df: DataFrame, key: str, station: str, observed: str, readings: Sequence[str], within: int) -> DataFrame:
    """``(station, observed, near)``: per station and moment, the nearest stored value of each reading.

    Values at most ``within`` seconds away count; ties go to the earlier moment, then
    to the smallest ``key``.  ``near`` is a struct of the readings, null where none is near.

    Observations of one moment are merged first.  Time is then cut into stretches of
    ``within`` seconds that are searched on their own, each with copies of its two
    neighbours, so a busy station is spread over many small groups.
    """
    micros = F.unix_micros(observed)
    moments = (df.where(F.col(station).isNotNull() & F.col(observed).isNotNull())
               .groupBy(station, observed).agg(*(
                   F.min(F.when(_present(r).isNotNull(), F.struct(key, F.col(r).alias("value")))).alias(r) for r in readings))
               .select(station, observed, micros.alias("at"), *(F.col(f"{r}.value").alias(r) for r in readings)))
    span = within * 1_000_000
    own = F.floor(F.col("at") / span)
    copies = moments.withColumn("own", own).withColumn("stretch", F.explode(F.array(own - 1, own, own + 1)))
    stretch, so_far = Window.partitionBy(station, "stretch"), (Window.unboundedPreceding, Window.currentRow)
    before, after = (stretch.orderBy(order).rowsBetween(*so_far) for order in (F.asc("at"), F.desc("at")))
    sides = {}
    for r in readings:
        value = F.when(F.col(r).isNotNull(), F.struct("at", F.col(r).alias("value")))
        sides |= {f"{r}_before": F.last(value, ignorenulls=True).over(before),
                  f"{r}_after": F.last(value, ignorenulls=True).over(after)}

    def near(r: str) -> Column:
        def candidate(side: str) -> Column:
            gap = F.abs(F.col(f"{r}_{side}.at") - F.col("at"))
            return F.when(gap <= span, F.struct(gap.alias("gap"), F.col(f"{r}_{side}.at").alias("at"), F.col(f"{r}_{side}.value").alias("value")))
        return F.least(candidate("before"), candidate("after"))["value"].alias(r)

    return (copies.withColumns(sides).where("stretch = own")
            .select(station, observed, F.struct(*(near(r) for r in readings)).alias("near")))


def fill_from_nearest(df: DataFrame, key: str, station: str, observed: str, readings: Sequence[str], within: int = 3600) -> DataFrame:
    """Rows that lack a reading, with what :func:`nearest_readings` finds for it; NaN counts as missing.

    Returns ``key``, the readings and ``complete``.  Present readings stay as they are.
    """
    near = nearest_readings(df, key, station, observed, readings, within)
    lacking = df.where(F.greatest(*(_present(r).isNull() for r in readings)))
    filled = lacking.join(near, [station, observed], "left").select(
        key, *(F.coalesce(_present(r), F.col(f"near.{r}")).alias(r) for r in readings))
    return filled.withColumn("complete", F.least(*(F.col(r).isNotNull() for r in readings)))
