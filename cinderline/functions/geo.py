"""Coordinates, map grids and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
CELL_COLUMNS = ("cell_y", "cell_x")
SITE_COLUMNS = ("latitude", "longitude")


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are non-null and in range."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def latitude_band(latitude: str = "latitude") -> Column:
    """Round the latitude to the nearest degree, with ties away from zero."""
    return F.round(latitude).try_cast("int")


def grid_cell(
    cells_per_degree: int | Column,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> list[Column]:
    """Return the `cell_y` and `cell_x` columns of the grid cell containing a point."""
    return [
        F.floor(F.col(coordinate) * cells_per_degree).try_cast("int").alias(name)
        for name, coordinate in zip(CELL_COLUMNS, (latitude, longitude))
    ]


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> list[Column]:
    """Convert a point to Earth-centred x, y, z in metres, avoiding special cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_M
    return [
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        F.sin(lat_rad) * EARTH_RADIUS_M,
    ]


def great_circle_metres(chord_m: Column) -> Column:
    """Convert a chord length in metres to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return F.floor(F.asin(F.least(chord_m / diameter, F.lit(1.0))) * diameter + 0.5)


def is_within_radius(chord_m: Column, radius_m: int) -> Column:
    """Check that `great_circle_metres(chord_m) <= radius_m`, converting the radius once to avoid a per-row arcsine."""
    diameter = 2 * EARTH_RADIUS_M
    half_angle = (radius_m + 0.5) / diameter
    return chord_m < (
        diameter * math.sin(half_angle) if half_angle < math.pi / 2 else math.inf
    )
