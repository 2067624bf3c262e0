"""Geospatial distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.config import PLACEHOLDER_NAME

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_location() -> Column:
    """Return whether a station has valid coordinates. Placeholders are excluded because theirs are dummy values."""
    is_in_range = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return is_in_range & ~F.col("name").eqNullSafe(PLACEHOLDER_NAME)


def point(lat: Column, lon: Column) -> Column:
    """Convert degrees to Earth-centred ``(x, y, z)`` metres, avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(lat.cast("double"))
    lon_rad = F.radians(lon.cast("double"))
    return F.struct(
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat_rad)).alias("z"),
    )


def length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(x * x + y * y + z * z)


def great_circle_distance(a: Column, b: Column) -> Column:
    """Return the unrounded great-circle distance between two points, in metres."""
    half_chord = length(*[a[axis] - b[axis] for axis in AXES]) / (2 * EARTH_RADIUS_M)
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(half_chord), F.pi() / 2)


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance rounded to the nearest metre, or null if either point is null."""
    return F.floor(great_circle_distance(a, b) + 0.5)
