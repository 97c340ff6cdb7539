"""Bounding boxes and great-circle distances for coordinates in degrees."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


@dataclass(frozen=True)
class BoundingBox:
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def contains(
        self, longitude: ColumnOrName = "longitude", latitude: ColumnOrName = "latitude"
    ) -> Column:
        """Check whether a point is in the box. Returns false if either coordinate is null."""
        in_lon_range = column(longitude).between(self.west, self.east)
        in_lat_range = column(latitude).between(self.south, self.north)
        return F.coalesce(in_lon_range & in_lat_range, F.lit(False))

    @property
    def centre(self) -> tuple[float, float]:
        """Longitude and latitude of the centre of the box."""
        return (self.west + self.east) / 2, (self.south + self.north) / 2

    @property
    def longitude_km(self) -> tuple[float, float]:
        """Minimum and maximum length in km of one degree of longitude within the box."""
        max_abs_lat = max(abs(self.south), abs(self.north))
        min_abs_lat = (
            0.0
            if self.south <= 0 <= self.north
            else min(abs(self.south), abs(self.north))
        )
        return (
            KM_PER_DEGREE * math.cos(math.radians(max_abs_lat)),
            KM_PER_DEGREE * math.cos(math.radians(min_abs_lat)),
        )


# The cab service area. Geocodes outside these bounds are treated as invalid.
CITY_BOUNDS = BoundingBox(west=-31.75, east=-31.05, south=44.35, north=44.85)


def great_circle_km(
    longitude_a: ColumnOrName,
    latitude_a: ColumnOrName,
    longitude_b: ColumnOrName,
    latitude_b: ColumnOrName,
) -> Column:
    """Compute the haversine distance: exactly 0 for equal points, null if either is missing."""
    delta_lon = column(longitude_b) - column(longitude_a)
    delta_lat = column(latitude_b) - column(latitude_a)
    return haversine_km(delta_lon, delta_lat, column(latitude_a), column(latitude_b))


def haversine_km(
    delta_lon: Column, delta_lat: Column, latitude_a: Column, latitude_b: Column
) -> Column:
    """Compute the haversine distance from coordinate deltas and the two endpoint latitudes."""
    sin_half_dlon = F.sin(F.radians(delta_lon) / 2)
    sin_half_dlat = F.sin(F.radians(delta_lat) / 2)
    cos_lat_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.lit(math.pi / 2))
