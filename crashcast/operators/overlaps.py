"""How many time spans are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def daily_peaks(spans: DataFrame, group: str) -> DataFrame:
    """Per group and UTC day with an open span: how many were open, and when most were.

    ``spans`` holds ``group``, ``start`` and ``end`` in whole epoch seconds; a span is
    open from its start until just before its end, which must be later.  Returns
    ``(group, day, spans, peak, peak_second)`` with the earliest second of the peak.

    Openings and closings are first counted per second, which bounds a group's day
    by its 86,400 seconds.  Days are swept on their own; only one row a day takes
    part in the sum that carries open spans over midnight.
    """
    opens = F.struct(F.col("start").alias("second"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closes = F.struct(F.col("end").alias("second"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    changes = (spans.select(group, F.inline(F.array(opens, closes)))
               .groupBy(group, "second").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
               .withColumn("day", F.floor(F.col("second") / DAY)))
    net = F.col("opened") - F.col("closed")
    midnight = F.col("day") * DAY
    within = Window.partitionBy(group, "day").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (changes.withColumn("open", F.sum(net).over(within)).groupBy(group, "day")
            .agg(F.sum("opened").alias("opened"), F.sum(net).alias("net"), F.min("second").alias("first"),
                 F.sum(F.when(F.col("second") == midnight, F.col("closed")).otherwise(0)).alias("closed_at_midnight"),
                 F.max(F.struct("open", (-F.col("second")).alias("earliest"))).alias("busiest")))
    # Without a change at midnight, what was carried over is open from then on.
    quiet_start = F.when(F.col("first") > midnight, F.struct(F.lit(0).cast("long").alias("open"), (-midnight).alias("earliest")))
    by_day = Window.partitionBy(group).orderBy("day")
    carried = F.coalesce(F.sum("net").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.withColumns({"busiest": F.greatest("busiest", quiet_start), "carried": carried,
                             "next_day": F.lead("day").over(by_day)})
    left = F.col("carried") + F.col("net")
    own = F.struct("day", (F.col("carried") - F.col("closed_at_midnight") + F.col("opened")).alias("spans"),
                   (F.col("carried") + F.col("busiest.open")).alias("peak"), (-F.col("busiest.earliest")).alias("peak_second"))
    # Days on which nothing opens or closes, while something stays open.
    between = F.when((left > 0) & (F.col("next_day") > F.col("day") + 1), F.sequence(F.col("day") + 1, F.col("next_day") - 1))
    quiet = F.transform(F.coalesce(between, F.array().cast("array<bigint>")),
                        lambda d: F.struct(d.alias("day"), left.alias("spans"), left.alias("peak"), (d * DAY).alias("peak_second")))
    return days.select(group, F.inline(F.concat(F.array(own), quiet))).where("spans > 0")
