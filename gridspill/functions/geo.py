"""Geospatial distance functions.

Locations are compared as points on the unit sphere. Chord length increases monotonically with great-circle distance,
and the poles and the antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    named_struct,
    radians,
    sin,
    sqrt,
)

from gridspill.functions.measures import nan_to_null

EARTH_RADIUS_KM = 6371.0

AXES = ("x", "y", "z")


def has_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both non-null and not NaN."""
    return nan_to_null("latitude").isNotNull() & nan_to_null("longitude").isNotNull()


def position_struct(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Build a struct of ``latitude`` and ``longitude`` in degrees and unit-sphere ``x``, ``y`` and ``z``."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return named_struct(
        *(lit("latitude"), latitude, lit("longitude"), longitude),
        *(
            lit("x"),
            cos(lat_rad) * cos(lon_rad),
            lit("y"),
            cos(lat_rad) * sin(lon_rad),
            lit("z"),
            sin(lat_rad),
        ),
    )


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""

    def haversine(coordinate: str) -> Column:
        return F.pow(sin(radians(b[coordinate] - a[coordinate]) / 2), 2)

    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def km_to_chord_length(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def min_box_distance(
    min_a: Column, max_a: Column, min_b: Column, max_b: Column
) -> Column:
    """Return the minimum chord distance between two bounding boxes. For a point, pass it as both corners."""
    gaps = [
        greatest(min_a[axis] - max_b[axis], min_b[axis] - max_a[axis], lit(0.0))
        for axis in AXES
    ]
    return sqrt(sum(gap * gap for gap in gaps))
