"""Positions and distances on a spherical Earth. A position is a struct of ``lat`` and ``lon``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from apron.functions.columns import ColumnOrName, to_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that both coordinates are in range, which also catches most swapped pairs."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def great_circle_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance between two positions; null if either is missing."""
    start, end = to_column(start), to_column(end)
    hav_lat = F.sin(F.radians(end["lat"] - start["lat"]) / 2) ** 2
    hav_lon = F.sin(F.radians(end["lon"] - start["lon"]) / 2) ** 2
    hav_angle = (
        hav_lat
        + F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"])) * hav_lon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def to_cartesian_km(position: ColumnOrName) -> list[Column]:
    """Convert to Earth-centred x, y and z, which are continuous at the poles and antimeridian."""
    position = to_column(position)
    lat = F.radians(position["lat"])
    lon = F.radians(position["lon"])
    unit_vector = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [component * EARTH_RADIUS_KM for component in unit_vector]
