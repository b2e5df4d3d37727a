"""How far the values of one table have moved away from those of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.operators.running import with_running_totals
from crashcast.session import work_dir


def _values(df: DataFrame, numbers: dict[str, Column], categories: dict[str, Column], side: str) -> DataFrame:
    """``(feature, number, category, old, new)``: one row per record and feature; NaN counts as null."""
    def number(c: Column) -> Column:
        c = c.cast("double")
        return F.when(~F.isnan(c), c)

    rows = [F.struct(F.lit(name).alias("feature"), number(c).alias("number"), F.lit(None).cast("string").alias("category"))
            for name, c in numbers.items()]
    rows += [F.struct(F.lit(name).alias("feature"), F.lit(None).cast("double").alias("number"), c.cast("string").alias("category"))
             for name, c in categories.items()]
    return df.select(F.inline(F.array(*rows)), *[F.lit(int(side == s)).alias(s) for s in ("old", "new")])


def feature_drift(old: DataFrame, new: DataFrame, numbers: dict[str, Column],
                  categories: dict[str, Column]) -> DataFrame:
    """Compare each feature of two tables: ``(feature, old_missing, new_missing, drift, unseen_share)``.

    ``drift`` is the largest distance between the two running shares of a number
    (the Kolmogorov-Smirnov distance), or half the summed difference in the shares
    of a category's values (the total variation distance).  ``unseen_share`` is the
    share of new category values that the old table never holds.  Both refer to
    present values and are null where a table has none.

    Both tables are reduced to counts per distinct value first, in one pass each.
    """
    work_dir(old.sparkSession)
    counts = (_values(old, numbers, categories, "old").unionByName(_values(new, numbers, categories, "new"))
              .groupBy("feature", "number", "category").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
              .checkpoint())
    present = F.col("number").isNotNull() | F.col("category").isNotNull()
    totals = F.broadcast(counts.groupBy("feature").agg(
        *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"{s}_present") for s in ("old", "new")],
        *[F.sum(s).alias(f"{s}_rows") for s in ("old", "new")]))  # one row per feature

    def apart(old_count: str, new_count: str) -> Column:
        return F.abs(F.try_divide(old_count, "old_present") - F.try_divide(new_count, "new_present"))

    number_counts = counts.where("number IS NOT NULL").select("feature", "number", "old", "new")
    number_drift = (with_running_totals(number_counts, "feature", "number", ["old", "new"])
                    .join(totals, "feature").groupBy("feature")
                    .agg(F.max(apart("old_upto", "new_upto")).alias("drift"), F.lit(None).cast("double").alias("unseen_share")))
    unseen = F.coalesce(F.sum(F.when(F.col("old") == 0, F.col("new"))), F.lit(0))
    category_drift = (counts.where("category IS NOT NULL").join(totals, "feature").groupBy("feature")
                      .agg((F.sum(apart("old", "new")) / 2).alias("drift"),
                           F.when(F.max("old_present") > 0, F.try_divide(unseen, F.max("new_present"))).alias("unseen_share")))
    names = old.sparkSession.createDataFrame([(name,) for name in [*numbers, *categories]], "feature string")
    missing = [(1 - F.try_divide(f"{s}_present", f"{s}_rows")).alias(f"{s}_missing") for s in ("old", "new")]
    return (names.join(totals, "feature", "left").join(number_drift.unionByName(category_drift), "feature", "left")
            .select("feature", *missing, "drift", "unseen_share"))
