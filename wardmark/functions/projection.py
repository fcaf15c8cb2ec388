"""Conversion of polygon rings to NAD83 longitude and latitude, in built-in expressions.

The inverse Lambert conformal conic follows Snyder, *Map Projections: A Working Manual* (1987),
chapter 15. Latitude comes from the conformal latitude by a series in the third flattening (Karney,
"On auxiliary latitudes", 2023), which reaches double precision without iterating.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    atan2,
    degrees,
    format_string,
    raise_error,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

NAD83 = "EPSG:4269"
WGS84 = "EPSG:4326"
STATE_PLANE = "EPSG:2263"

# Row k holds the factors of n, n^2, ... n^5 in the coefficient of sin(2k * conformal latitude).
_LATITUDE_SERIES = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)


@dataclass(frozen=True)
class LambertConic:
    """A northern two-parallel Lambert conformal conic. Angles are degrees, offsets are map units."""

    semi_major_m: float
    inverse_flattening: float
    parallels: tuple[float, float]
    origin_lat: float
    origin_lon: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    unit_m: float = 1.0

    def ring_to_degrees(self, ring: Column) -> Column:
        """Convert an array of projected vertices to longitude and latitude."""
        south, north = self.parallels
        cone = math.log(self._m(south) / self._m(north)) / math.log(
            self._t(south) / self._t(north)
        )
        scale = (
            self.semi_major_m
            / self.unit_m
            * self._m(south)
            / (cone * self._t(south) ** cone)
        )
        apex_northing = self.false_northing + scale * self._t(self.origin_lat) ** cone

        def to_conformal(vertex: Column) -> Column:
            east = vertex["x"] - self.false_easting
            down = apex_northing - vertex["y"]
            t = F.pow(sqrt(east * east + down * down) / scale, 1 / cone)
            lon = degrees(atan2(east, down) / cone) + self.origin_lon
            return struct(lon.alias("x"), (math.pi / 2 - 2 * atan(t)).alias("y"))

        # Two passes, because a lambda would recompute the conformal latitude for each series term.
        return transform(transform(ring, to_conformal), self._to_geodetic)

    def _to_geodetic(self, vertex: Column) -> Column:
        n = 1 / (2 * self.inverse_flattening - 1)
        lat = conformal = vertex["y"]
        for k, factors in enumerate(_LATITUDE_SERIES, start=1):
            coefficient = sum(
                factor * n**power for power, factor in enumerate(factors, start=1)
            )
            lat = lat + coefficient * sin(2.0 * k * conformal)
        return struct(vertex["x"].alias("x"), degrees(lat).alias("y"))

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _m(self, lat_degrees: float) -> float:
        """Snyder's equation 14-15."""
        lat = math.radians(lat_degrees)
        return math.cos(lat) / math.sqrt(1 - (self._eccentricity * math.sin(lat)) ** 2)

    def _t(self, lat_degrees: float) -> float:
        """Snyder's equation 15-9."""
        lat = math.radians(lat_degrees)
        e = self._eccentricity
        return math.tan(math.pi / 4 - lat / 2) * math.exp(
            e * math.atanh(e * math.sin(lat))
        )


# The two datums differ by a metre or two and are taken as identical.
DEGREE_SYSTEMS = (NAD83, WGS84)

# Supported projected systems: the Long Island state plane, on GRS80 and in US feet.
PROJECTED_SYSTEMS = {
    STATE_PLANE: LambertConic(
        semi_major_m=6_378_137.0,
        inverse_flattening=298.257222101,
        parallels=(40 + 40 / 60, 41 + 2 / 60),
        origin_lat=40 + 10 / 60,
        origin_lon=-74.0,
        false_easting=984_250.0,
        unit_m=1200 / 3937,
    ),
}


def rings_to_degrees(rings: Column, crs: Column) -> Column:
    """Convert rings from the system named by ``crs`` to NAD83 degrees. An unknown one fails the job."""
    converted = when(crs.isin(*DEGREE_SYSTEMS), rings)
    for name, projection in PROJECTED_SYSTEMS.items():
        converted = converted.when(
            crs == name, transform(rings, projection.ring_to_degrees)
        )
    return converted.otherwise(
        raise_error(format_string("Unknown coordinate system: %s", crs))
    )
