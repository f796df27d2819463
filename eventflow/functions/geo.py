"""Bounding boxes and a regular grid of cells over longitude and latitude."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """A longitude/latitude rectangle; both ends of each range are inside."""

    west: float
    east: float
    south: float
    north: float


# The city box of the taxi data: lon [-74.05, -73.70], lat [40.50, 40.90].
CITY_BOX = Box(west=-74.05, east=-73.70, south=40.50, north=40.90)


@dataclass(frozen=True)
class Grid:
    """Square cells of ``size`` degrees counted from the north-west corner.

    ``columns`` cells span a row, so a cell id is
    ``floor((lon - west) / size) + columns * floor((north - lat) / size)``.
    """

    west: float
    north: float
    size: float
    columns: int


# The grid of the popular-places job: 0.0025-degree cells, 140 per row.
CITY_GRID = Grid(west=-74.05, north=40.90, size=0.0025, columns=140)


def in_box(lon: Column, lat: Column, box: Box = CITY_BOX) -> Column:
    """True when the point lies in the box; null coordinates are outside."""
    inside = lon.between(box.west, box.east) & lat.between(box.south, box.north)
    return F.coalesce(inside, F.lit(False))


def grid_cell(lon: Column, lat: Column, grid: Grid = CITY_GRID) -> Column:
    """Cell id of a point, computed in double precision."""
    x = F.floor((lon.cast("double") - F.lit(grid.west)) / F.lit(grid.size))
    y = F.floor((F.lit(grid.north) - lat.cast("double")) / F.lit(grid.size))
    return (x + F.lit(grid.columns) * y).cast("bigint")


def cell_center_lon(cell: Column, grid: Grid = CITY_GRID) -> Column:
    """Longitude of a cell's centre."""
    col_idx = F.pmod(cell, F.lit(grid.columns))
    return F.lit(grid.west) + (col_idx.cast("double") + F.lit(0.5)) * F.lit(grid.size)


def cell_center_lat(cell: Column, grid: Grid = CITY_GRID) -> Column:
    """Latitude of a cell's centre."""
    row_idx = F.floor(cell / F.lit(grid.columns))
    return F.lit(grid.north) - (row_idx.cast("double") + F.lit(0.5)) * F.lit(grid.size)
