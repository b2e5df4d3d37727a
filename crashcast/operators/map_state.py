"""Map state and event log built from decoded prediction messages.

Messages are ordered by ``(emitted_at, msg_partition, msg_offset)`` - emission
time first, then the topic position - so a message that arrives late with an
older emission time never replaces newer state.  Every operator here is a
keyed aggregate with partial (map-side) aggregation, so it works the same in
batch and, with the same expressions, as a streaming aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.functions import codes, numbers

EVENT_LOG_SIZE = 50


def order_key() -> Column:
    """Lexicographic order of messages: emission time, then partition, then offset."""
    return F.struct(F.col("emitted_at"), F.col("msg_partition"), F.col("msg_offset"))


def duration_display(name: Column, estimated: Column) -> Column:
    """The duration name, or the estimated duration when the name is missing or empty."""
    return F.coalesce(F.nullif(name, F.lit("")), estimated)


def with_display_fields(messages: DataFrame) -> DataFrame:
    """Add rounded severity, its name and colour, whether it is known, and marker size."""
    rounded = codes.round_severity(F.col("severity"))
    return (messages.withColumn("severity_rounded", rounded)
            .withColumns({
                "severity_name": codes.severity_name(F.col("severity_rounded")),
                "color": codes.severity_color(F.col("severity_rounded")),
                "known": codes.is_known_severity(F.col("severity_rounded")),
                "marker_size": codes.marker_size(F.col("duration_name")),
                "duration_display": duration_display(F.col("duration_name"),
                                                     F.col("estimated_duration")),
            }))


def state_aggregates(extra: dict[str, Column] | None = None) -> list[Column]:
    """Aggregates of the per-location state; usable in batch and streaming plans."""
    key = order_key()
    known_key = F.when(F.col("known"), key)
    known = F.max_by(F.struct("severity_rounded", "severity_name", "color", "duration_display",
                              "city", "street", "weather"), known_key)
    aggs = [
        F.max_by(F.col("marker_size"), key).alias("marker_size"),
        known.alias("known_state"),
        F.max("emitted_at").alias("last_emitted_at"),
    ]
    for name, col in (extra or {}).items():
        aggs.append(col.alias(name))
    return aggs


def state_columns(keys: list[str], fields: list[str]) -> list[Column]:
    """Flatten the aggregate into output columns; grey with NULLs when no message was known."""
    cols: list[Column] = [F.col(k) for k in keys] + [F.col("marker_size")]
    for f in fields:
        if f == "color":
            cols.append(F.coalesce(F.col("known_state.color"), F.lit(codes.UNKNOWN_COLOR)).alias("color"))
        else:
            cols.append(F.col(f"known_state.{f}").alias(f))
    return cols


LOCATION_FIELDS = ["severity_rounded", "severity_name", "color", "duration_display", "city",
                   "street", "weather"]


def latest_by_location(messages: DataFrame) -> DataFrame:
    """One row per exact (lat, lng): marker size from the last message there,
    severity and details from the last message of known severity."""
    state = (with_display_fields(messages).groupBy("lat", "lng").agg(*state_aggregates()))
    return state.select(*state_columns(["lat", "lng"], LOCATION_FIELDS), "last_emitted_at")


def location_cells(messages: DataFrame, scale: int = 1) -> DataFrame:
    """Map state keyed by grid cells (coordinates rounded half-up), with a message count.

    The number of cells is bounded by the grid, not by the data.
    """
    cells = with_display_fields(messages).withColumns({
        "cell_lat": numbers.snap_to_grid(F.col("lat"), scale),
        "cell_lng": numbers.snap_to_grid(F.col("lng"), scale),
    })
    state = cells.groupBy("cell_lat", "cell_lng").agg(
        *state_aggregates({"messages": F.count(F.lit(1))}))
    return state.select(
        *state_columns(["cell_lat", "cell_lng"],
                       ["severity_rounded", "severity_name", "color", "duration_display"]),
        "messages")


def describe(messages: DataFrame) -> DataFrame:
    """Add the plain-text ``summary`` log line and ``detail`` popup text.

    Expects display fields (see :func:`with_display_fields`).  Coordinates have
    exactly four decimals, rounded on the double's exact binary value; the
    temperature is printed in its shortest form; a NULL field prints as empty text.
    """
    def txt(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    summary = F.concat(
        F.lit("New accident: Severity "), txt(F.col("severity_rounded")),
        F.lit(" ("), txt(F.col("severity_name")), F.lit(") - Duration: "),
        txt(F.col("duration_display")),
        F.lit(" - Location: ["), txt(numbers.fixed_decimals(F.col("lat"), 4)), F.lit(", "),
        txt(numbers.fixed_decimals(F.col("lng"), 4)), F.lit("] - Weather: "),
        txt(F.col("weather")))
    detail = F.concat(
        F.lit("Location: "), txt(F.col("city")), F.lit(", "), txt(F.col("street")),
        F.lit(" | Weather: "), txt(F.col("weather")),
        F.lit(" | Temperature: "), txt(numbers.number_text(F.col("temperature"))),
        F.lit("°F | Time: "), txt(F.col("time")))
    return messages.withColumns({"summary": summary, "detail": detail})


def newest_first() -> list[Column]:
    return [F.col("emitted_at").desc(), F.col("msg_partition").desc(), F.col("msg_offset").desc()]


def recent_events(events: DataFrame, n: int = EVENT_LOG_SIZE) -> DataFrame:
    """The ``n`` newest events, newest first, with ``position`` 1..n.

    A top-k: each task keeps its newest ``n`` and one task merges them, so the
    cost does not grow with the number of messages.  Columns computed after
    this step (such as the event text) are computed for ``n`` rows only.
    """
    from pyspark.sql import Window

    top = events.orderBy(*newest_first()).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))
