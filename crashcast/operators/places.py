"""Finding the city whose bounding box holds a point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grid cells are whole degrees; anything outside the globe falls into its border cells.
LAT_CELLS = (-90, 89)
LNG_CELLS = (-180, 179)


def _cell(degrees: Column, cells: tuple[int, int]) -> Column:
    low, high = cells
    return F.floor(F.least(F.greatest(degrees, F.lit(float(low))), F.lit(float(high)))).cast("int")


def boxes_by_cell(cities: DataFrame) -> DataFrame:
    """``(cell_lat, cell_lng, boxes)``: the bounding boxes that touch each grid cell.

    A box covers at most the globe's cells, and a cell holds each city once.  Boxes
    with a NaN bound or with their ends swapped hold no point and are left out.
    """
    bounds = ["lat_min", "lat_max", "lng_min", "lng_max"]
    sound = (F.col("lat_min") <= F.col("lat_max")) & (F.col("lng_min") <= F.col("lng_max"))
    for b in bounds:
        sound = sound & ~F.isnan(b)
    box = F.struct(((F.col("lat_max") - F.col("lat_min")) * (F.col("lng_max") - F.col("lng_min"))).alias("size"),
                   "city", "state", *bounds)
    rows = F.sequence(_cell(F.col("lat_min"), LAT_CELLS), _cell(F.col("lat_max"), LAT_CELLS))
    columns = F.sequence(_cell(F.col("lng_min"), LNG_CELLS), _cell(F.col("lng_max"), LNG_CELLS))
    return (cities.where(sound).select(box.alias("box"), F.explode(rows).alias("cell_lat"), columns.alias("columns"))
            .select("box", "cell_lat", F.explode("columns").alias("cell_lng"))
            .groupBy("cell_lat", "cell_lng").agg(F.collect_list("box").alias("boxes")))


def with_located_city(df: DataFrame, cities: DataFrame, lat: str = "start_lat", lng: str = "start_lng") -> DataFrame:
    """Add ``located_city`` and ``located_state``: the smallest bounding box that holds the point.

    Bounds belong to the box; equal sizes go to the smaller city name.  A point looks
    only at the boxes of its own grid cell, in one left join that keeps every row once.
    """
    x, y = F.col(lat), F.col(lng)
    cells = boxes_by_cell(cities).toDF("_cell_lat", "_cell_lng", "_boxes")
    here = (_cell(x, LAT_CELLS) == F.col("_cell_lat")) & (_cell(y, LNG_CELLS) == F.col("_cell_lng"))
    holding = F.filter("_boxes", lambda b: x.between(b["lat_min"], b["lat_max"]) & y.between(b["lng_min"], b["lng_max"]))
    best = F.when(~F.isnan(x) & ~F.isnan(y), F.array_min(holding))
    return (df.join(cells, here, "left").withColumn("_best", best)
            .withColumns({"located_city": F.col("_best.city"), "located_state": F.col("_best.state")})
            .drop("_cell_lat", "_cell_lng", "_boxes", "_best"))
