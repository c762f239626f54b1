"""Geofences of any shape: which named polygons a position lies in, edges and corners included.

The polygons are laid on a grid. In cells that lie wholly inside a polygon every position counts
without a test; only in cells that an edge touches are the edges compared with the position. Edges are
straight in the latitude-longitude plane.
"""

from __future__ import annotations

from math import floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightfold.functions.times import epoch_to_timestamp, hour_start

#: Degrees that a grid cell spans.
CELL = 0.5
_CELLS_DDL = "region string, _row long, _column long, edges array<struct<y1: double, x1: double, y2: double, x2: double>>"


def _edges(corners: list[tuple[float, float]]) -> list[tuple[float, float, float, float]]:
    return [(float(y1), float(x1), float(y2), float(x2)) for (y1, x1), (y2, x2) in zip(corners, [*corners[1:], corners[0]])]


def _side(edge, y, x):
    """0 on the edge's line, else positive on one side and negative on the other. Takes numbers and columns."""
    y1, x1, y2, x2 = edge
    return (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)


def _touches(edge, south: float, west: float, size: float) -> bool:
    """Whether an edge may touch a cell; never false if it does."""
    y1, x1, y2, x2 = edge
    if max(y1, y2) < south or min(y1, y2) > south + size or max(x1, x2) < west or min(x1, x2) > west + size:
        return False
    sides = [_side(edge, y, x) for y in (south, south + size) for x in (west, west + size)]
    return min(sides) <= 0 <= max(sides)


def _inside(edges, y: float, x: float) -> bool:
    return sum((y1 > y) != (y2 > y) and (_side((y1, x1, y2, x2), y, x) > 0) == (y2 > y1) for y1, x1, y2, x2 in edges) % 2 == 1


def region_cells(spark: SparkSession, regions: dict[str, list[tuple[float, float]]], size: float = CELL) -> DataFrame:
    """(region, _row, _column, edges): the cells of each region; ``edges`` is null where all of the cell lies inside."""
    rows = []
    for region, corners in regions.items():
        edges = _edges(corners)
        for row in range(floor(min(y for y, _ in corners) / size), floor(max(y for y, _ in corners) / size) + 1):
            for column in range(floor(min(x for _, x in corners) / size), floor(max(x for _, x in corners) / size) + 1):
                south, west = row * size, column * size
                if any(_touches(edge, south, west, size) for edge in edges):
                    rows.append((region, row, column, edges))
                elif _inside(edges, south + size / 2, west + size / 2):
                    rows.append((region, row, column, None))
    return spark.createDataFrame(rows, _CELLS_DDL)


def _contains(edges: str, y: Column, x: Column) -> Column:
    def side(e):
        return _side((e["y1"], e["x1"], e["y2"], e["x2"]), y, x)

    on_edge = F.exists(edges, lambda e: (side(e) == 0) & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
                       & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])))
    crossed = F.filter(edges, lambda e: ((e["y1"] > y) != (e["y2"] > y)) & ((side(e) > 0) == (e["y2"] > e["y1"])))
    return on_edge | (F.size(crossed) % 2 == 1)


def in_regions(reports: DataFrame, regions: dict[str, list[tuple[float, float]]], lat: str = "latitude", lon: str = "longitude", size: float = CELL) -> DataFrame:
    """Each report once for every region that it is in, with ``region``. Reports without a position are in none."""
    y, x = F.col(lat).cast("double"), F.col(lon).cast("double")
    placed = reports.where(y.isNotNull() & x.isNotNull() & ~F.isnan(y) & ~F.isnan(x)) \
        .withColumns({"_row": F.floor(y / size), "_column": F.floor(x / size)})
    found = placed.join(region_cells(reports.sparkSession, regions, size), ["_row", "_column"])
    return found.where(F.col("edges").isNull() | _contains("edges", y, x)).drop("_row", "_column", "edges")


def region_traffic(reports: DataFrame, regions: dict[str, list[tuple[float, float]]]) -> DataFrame:
    """(region, hour, n_reports, n_aircraft) from parsed reports with a time."""
    timed = reports.select("icao24", "latitude", "longitude", hour_start(epoch_to_timestamp("timestamp")).alias("hour")).where("hour is not null")
    return in_regions(timed, regions).groupBy("region", "hour").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_distinct("icao24").alias("n_aircraft"))
