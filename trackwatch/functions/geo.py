"""Column expressions for coordinates, distances and angles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    try_divide,
)

from trackwatch.settings import BoundingBox

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
WORLD = BoundingBox(-180.0, -90.0, 180.0, 90.0)

Point = tuple[Column, Column]


def in_box(box: BoundingBox) -> Column:
    """Check whether ``longitude`` and ``latitude`` are within the bounding box. NaN counts as outside."""
    return col("longitude").between(box.west, box.east) & col("latitude").between(
        box.south, box.north
    )


def has_valid_coordinates() -> Column:
    """Check whether ``longitude`` and ``latitude`` are within their valid ranges."""
    return in_box(WORLD)


def great_circle_metres_from(prefix: str) -> Column:
    """Return the haversine distance in metres from ``<prefix>longitude``/``<prefix>latitude`` to the row's position."""
    return expr(f"""
        {2 * EARTH_RADIUS_M}d * nanvl(asin(sqrt(
            pow(sin(radians(latitude - {prefix}latitude) / 2), 2)
            + cos(radians({prefix}latitude)) * cos(radians(latitude))
              * pow(sin(radians(longitude - {prefix}longitude) / 2), 2))), pi() / 2)""")


def segment_distance(point: Point, start: Point, end: Point) -> Column:
    """Return the planar distance from ``point`` to the line segment between ``start`` and ``end``."""
    x = point[0] - start[0]
    y = point[1] - start[1]
    dx = end[0] - start[0]
    dy = end[1] - start[1]
    fraction = least(
        greatest(try_divide(x * dx + y * dy, dx * dx + dy * dy), lit(0.0)), lit(1.0)
    )
    return hypot(x - fraction * dx, y - fraction * dy)


def heading_difference(first: Column, second: Column) -> Column:
    """Return the smaller angle (0 to 180 degrees) between two headings in the range 0 to 360."""
    difference = F.abs(second - first)
    return least(difference, 360 - difference)


def signed_angle(degrees: Column) -> Column:
    """Normalise an angle to the range -180 to 180."""
    return pmod(degrees + 180, lit(360.0)) - 180


def grid_cell(degrees: Column | str, cell_size: Column | float) -> Column:
    """Return the grid cell index of a valid coordinate, for cells of ``cell_size`` degrees."""
    coordinate = col(degrees) if isinstance(degrees, str) else degrees
    return floor(coordinate / cell_size).cast("int")
