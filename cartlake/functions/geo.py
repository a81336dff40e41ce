"""Geospatial distance expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km from coordinates in degrees, or null if any is null."""
    has_coordinates = (col(lat_a) + col(lng_a) + col(lat_b) + col(lng_b)).isNotNull()
    delta_lat = col(lat_b) - col(lat_a)
    delta_lng = col(lng_b) - col(lng_a)
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = _haversine(delta_lat) + cos_lat_product * _haversine(delta_lng)
    # Floating-point error can push the haversine just outside [0, 1]. least() and greatest() skip
    # nulls, so null coordinates are checked separately.
    clamped = least(greatest(haversine, lit(0)), lit(1))
    return when(has_coordinates, 2 * asin(sqrt(clamped)) * EARTH_RADIUS_KM)


def _haversine(degrees: Column) -> Column:
    return sin(radians(degrees) / 2) ** 2


def shipping_distance_km() -> Column:
    """Return the seller-to-customer distance in km. Requires coordinate columns for both."""
    return great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def is_finite_point(lat: str, lng: str) -> Column:
    """Check that neither coordinate is null, NaN or infinite."""
    return (F.abs(lat) < math.inf) & (F.abs(lng) < math.inf)
