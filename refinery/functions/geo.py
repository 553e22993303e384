"""Columns over positions on the globe, given as latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
# No two places are farther apart.
FARTHEST_M = 20_015_087


def is_position(lat: Column, long: Column) -> Column:
    """Whether both coordinates are finite numbers."""
    return F.coalesce((F.abs(lat) < float("inf")) & (F.abs(long) < float("inf")), F.lit(False))


def distance_m(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Great-circle distance in whole metres on a sphere of the earth's mean radius."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))

    h = half_sine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_sine(long, other_long)
    return F.round(F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)).cast("long")


def sphere_point(lat: Column, long: Column) -> list[Column]:
    """The position in space, in metres from the earth's centre.

    The straight line between two points is never longer than their
    great-circle distance, so places within a distance of each other differ
    by no more than that along any axis, also at the poles and at the date line.
    """
    flat = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    return [flat * F.cos(F.radians(long)), flat * F.sin(F.radians(long)), F.sin(F.radians(lat)) * EARTH_RADIUS_M]


def span_m(point: list[Column], other: list[Column]) -> Column:
    """Great-circle distance in whole metres between points in space, for comparing many: it needs no sine or cosine."""
    squares = [(a - b) * (a - b) for a, b in zip(point, other)]
    line = F.sqrt(squares[0] + squares[1] + squares[2]) / (2 * EARTH_RADIUS_M)
    return F.round(F.asin(F.least(line, F.lit(1.0))) * (2 * EARTH_RADIUS_M)).cast("long")


def cell_of(point: list[Column], size: float) -> list[Column]:
    """The cube of a grid of ``size`` metres that holds a point."""
    return [F.floor(axis / size) for axis in point]


def cells_within(point: list[Column], size: float, reach: float) -> Column:
    """All cubes of the grid that hold points up to ``reach`` metres away along each axis, as an array of x, y and z."""
    # A little more, so that rounding loses none.
    x, y, z = (F.sequence(F.floor((axis - reach * 1.001 - 1) / size), F.floor((axis + reach * 1.001 + 1) / size)) for axis in point)
    return F.flatten(F.transform(x, lambda a: F.flatten(F.transform(y, lambda b: F.transform(
        z, lambda c: F.struct(a.alias("x"), b.alias("y"), c.alias("z")))))))
