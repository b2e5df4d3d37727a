"""Closing gaps in the accident history, so that training can use more of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast.operators.nearest import fill_from_nearest
from crashcast.sources.tables import read_table

READINGS = ["temperature_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_speed_mph"]


def fill_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents that lack a weather reading, filled from their station's nearest one within an hour."""
    history = read_table(spark, data_dir, "accident_history")
    accidents = history.select("id", "airport_code", "weather_timestamp", *READINGS).dropDuplicates(["id"])
    return fill_from_nearest(accidents, "id", "airport_code", "weather_timestamp", READINGS)


_FOUND_SQL = ", ".join(
    f"arg_min(o.{r}, (abs(o.t - a.t), o.t, o.id)) FILTER (WHERE o.{r} IS NOT NULL) AS near_{r}" for r in READINGS)
_FILLED_SQL = ", ".join(f"coalesce(a.{r}, near_{r}) AS {r}" for r in READINGS)
FILL_MISSING_WEATHER_SQL = f"""WITH accidents AS (
  SELECT DISTINCT ON (id) id, airport_code, epoch_us(weather_timestamp) AS t,
         {', '.join(f'CASE WHEN NOT isnan({r}) THEN {r} END AS {r}' for r in READINGS)}
  FROM accident_history
),
lacking AS (SELECT * FROM accidents WHERE {' OR '.join(f'{r} IS NULL' for r in READINGS)}),
found AS (
  SELECT a.id, {_FOUND_SQL}
  FROM lacking AS a JOIN accidents AS o ON o.airport_code = a.airport_code AND abs(o.t - a.t) <= 3600000000
  GROUP BY a.id
),
filled AS (SELECT a.id, {_FILLED_SQL} FROM lacking AS a LEFT JOIN found ON found.id = a.id)
SELECT *, {' AND '.join(f'{r} IS NOT NULL' for r in READINGS)} AS complete FROM filled"""
