"""Places on the map and wall-clock seconds, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the sphere on which distances are measured.
EARTH_METRES = 6_371_000.0


def usable_place(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Whether both degrees are given, within their range and not 0, which stands for an unknown place."""

    def given(name: str, limit: int) -> Column:
        return F.col(name).between(-limit, limit) & (F.col(name) != 0)

    return F.coalesce(given(longitude, 180) & given(latitude, 90), F.lit(False))


def great_circle_metres(longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column) -> Column:
    """Distance along the sphere by the haversine formula, which is exact for near places too."""
    across = F.sin(F.radians(latitude_b - latitude_a) / 2)
    along = F.sin(F.radians(longitude_b - longitude_a) / 2)
    half = across * across + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * along * along
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def space_metres(longitude: Column, latitude: Column) -> list[Column]:
    """The place as x, y and z in metres from the sphere's centre; none of them differs by more than the distance of two places."""
    level = F.cos(F.radians(latitude)) * EARTH_METRES
    return [level * F.cos(F.radians(longitude)), level * F.sin(F.radians(longitude)), F.sin(F.radians(latitude)) * EARTH_METRES]


def wall_seconds(ts: Column) -> Column:
    """Seconds from 1970 to a wall-clock timestamp, every day having 86,400."""
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts)
