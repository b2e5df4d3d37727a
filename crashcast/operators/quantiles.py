"""Quantiles of a numeric column and trimming at them.

``exact_quantile`` returns the discrete quantile - the smallest value ``d``
with at least ``p * n`` rows at or below it - without holding every distinct
value in one task: an approximate sketch (mergeable, map-side) brackets the
answer within a narrow rank band, and only the values inside that band are
counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _small(relative_error: float) -> float:
    # Below this many rows the sketch's rank error (relative_error * n) is
    # under four ranks, where Spark's sketch can miss its target by one rank.
    return 4.0 / relative_error


def approx_quantile(df: DataFrame, col: str, p: float = 0.99, relative_error: float = 1e-4,
                    out: str = "quantile") -> DataFrame:
    """One row ``(p, rows, <out>)``: a value of ``col`` within ``relative_error * n`` ranks
    of the ``p`` quantile; empty when there are no rows.

    One pass with a mergeable sketch.  It gets a quarter of the allowed error, because
    Spark's sketch can miss its own bound by one rank.
    """
    accuracy = max(1, int(math.ceil(4.0 / relative_error)))
    data = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    row = data.agg(F.count(F.lit(1)).alias("rows"),
                   F.percentile_approx("v", p, accuracy).alias(out)).collect()[0]
    spark = df.sparkSession
    schema = f"p double, rows bigint, {out} double"
    if row["rows"] == 0:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame([(float(p), row["rows"], float(row[out]))], schema)


# Largest number of rows the final running count may gather in one task.
BAND_ROW_LIMIT = 1_000_000
# Sketch points used to narrow a band that is still too large: 0, 0.001, ..., 1.
_GRID = [i / 1000 for i in range(1001)]


def exact_quantile(df: DataFrame, col: str, p: float = 0.99, band_error: float = 1e-4,
                   out: str = "quantile") -> DataFrame:
    """One row ``(p, rows, <out>)`` with the exact discrete ``p`` quantile of ``col``.

    Pass 1 counts the rows and sketches two quantiles ``3 * band_error`` on
    either side of ``p``; their rank guarantee puts the answer between them
    (for inputs too small for that guarantee the band is the whole range).
    While the band may hold more than ``BAND_ROW_LIMIT`` rows, a narrowing pass
    counts the rows below it and sketches the band itself on a fine grid,
    shrinking it around the target rank (by about 400x per pass).  The last
    pass counts the rows below the band in one number and the values inside it
    one by one; a running sum over the band finds the answer.  Only fitted
    scalars reach the driver.  Rows where ``col`` is NULL are ignored; with no
    rows the result is empty.
    """
    spark = df.sparkSession
    data = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    accuracy = max(1, int(math.ceil(1.0 / band_error)))
    lo_p = max(0.0, p - 3 * band_error)
    hi_p = min(1.0, p + 3 * band_error)
    stats = data.agg(F.count(F.lit(1)).alias("rows"),
                     F.min("v").alias("v_min"), F.max("v").alias("v_max"),
                     F.percentile_approx("v", F.array(F.lit(lo_p), F.lit(hi_p)), accuracy)
                     .alias("b")).collect()[0]
    rows = stats["rows"]
    if rows == 0:
        return spark.createDataFrame([], f"p double, rows bigint, {out} double")
    k = math.ceil(p * rows)
    if rows < _small(band_error):
        lo, hi = stats["v_min"], stats["v_max"]
    else:
        lo, hi = stats["b"]
    band_rows = min(rows, math.ceil(8 * band_error * rows))
    while band_rows > BAND_ROW_LIMIT:
        lo, hi, narrowed = _narrow(data, lo, hi, k, band_error)
        if narrowed >= band_rows:  # no progress: take the band as it is
            break
        band_rows = narrowed
    banded = (data.filter(F.col("v") <= F.lit(hi))
              .groupBy(F.when(F.col("v") >= F.lit(lo), F.col("v")).alias("band_value"))
              .agg(F.count(F.lit(1)).alias("n")))
    # The NULL group counts every row below the band and sorts first, so the
    # running sum at a band value is the number of rows at or below it.  The
    # window gathers the band's distinct values in one task: at most
    # BAND_ROW_LIMIT of them, since the band holds at most that many rows.
    running = Window.orderBy(F.col("band_value").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = banded.withColumn("at_most", F.sum("n").over(running))
    return (ranked.filter(F.col("band_value").isNotNull() & (F.col("at_most") >= F.lit(k)))
            .agg(F.min("band_value").alias(out))
            .select(F.lit(float(p)).alias("p"), F.lit(rows).cast("long").alias("rows"), out))


def _narrow(data: DataFrame, lo: float, hi: float, k: int,
            band_error: float) -> tuple[float, float, int]:
    """One pass: shrink the band [lo, hi] holding the rank-``k`` value.

    Counts the rows below the band and in it, and sketches the band's values
    at every grid point; the new band runs between the grid points that
    bracket the target's position inside the band, widened by three times the
    sketch error (which exceeds four ranks here, since the band is large).
    """
    accuracy = max(1, int(math.ceil(1.0 / band_error)))
    inside = (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))
    st = data.filter(F.col("v") <= F.lit(hi)).agg(
        F.count(F.when(F.col("v") < F.lit(lo), 1)).alias("below"),
        F.count(F.when(inside, 1)).alias("m"),
        F.percentile_approx(F.when(inside, F.col("v")), F.array(*[F.lit(g) for g in _GRID]),
                            accuracy).alias("grid")).collect()[0]
    below, m, grid = st["below"], st["m"], st["grid"]
    t = (k - below) / m
    err = max(band_error, 4.0 / m)  # cover the sketch's possible one-rank miss
    lo_t, hi_t = max(0.0, t - 3 * err), min(1.0, t + 3 * err)
    j_lo = max(i for i, g in enumerate(_GRID) if g <= lo_t)
    j_hi = min(i for i, g in enumerate(_GRID) if g >= hi_t)
    new_rows = math.ceil(((_GRID[j_hi] - _GRID[j_lo]) + 2 * err) * m) + 1
    return grid[j_lo], grid[j_hi], min(m, new_rows)


def quantile_value(q: DataFrame, col: str = "quantile") -> float | None:
    """The single value of a quantile table (None when it is empty)."""
    rows = q.select(col).collect()
    if rows and rows[0][0] is None:
        raise ArithmeticError("the quantile lies outside the band that was searched for it")
    return rows[0][0] if rows else None


def trim_at(df: DataFrame, col: str, cut: float | None) -> DataFrame:
    """Keep rows whose ``col`` is at most ``cut``; with no cut (no rows to learn
    from) the result is empty."""
    if cut is None:
        return df.filter(F.lit(False))
    return df.filter(F.col(col) <= F.lit(cut))


def trim_upper_quantile(df: DataFrame, col: str, p: float = 0.99, relative_error: float = 1e-4,
                        exact: bool = True) -> DataFrame:
    """Remove rows above the ``p`` quantile of ``col`` (exact, or approximate within
    ``relative_error``)."""
    q = (exact_quantile(df, col, p, out="quantile") if exact
         else approx_quantile(df, col, p, relative_error, out="quantile"))
    return trim_at(df, col, quantile_value(q))
