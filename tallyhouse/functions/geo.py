"""Spherical geometry as native column expressions.

Coordinates are degrees, longitude first in points and lines. Distances are
great-circle (haversine) on a sphere; the default radius is the mean Earth radius in
metres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
EARTH_RADIUS_KM = 6371.0088

# 'POINT(lng lat)' with two decimal numbers, nothing else.
WKT_POINT = r"^POINT\(\s*(-?[0-9]+(?:\.[0-9]+)?)\s+(-?[0-9]+(?:\.[0-9]+)?)\s*\)\z"


def haversine(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Clamp rounding overshoot; unlike `least`, this keeps a NULL input NULL.
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(clamped))


def wkt_point_lng(text: Column) -> Column:
    """Longitude of a 'POINT(lng lat)' text, NULL for any other text."""
    return F.when(text.rlike(WKT_POINT), F.regexp_extract(text, WKT_POINT, 1).cast("double"))


def wkt_point_lat(text: Column) -> Column:
    """Latitude of a 'POINT(lng lat)' text, NULL for any other text."""
    return F.when(text.rlike(WKT_POINT), F.regexp_extract(text, WKT_POINT, 2).cast("double"))


def path_length(coords: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Length of a line given as array<array<double>> of [lng, lat(, more)] positions.

    Sums the arcs between consecutive positions; 0 for fewer than two positions.
    """
    n = F.size(coords)
    firsts = F.slice(coords, 1, F.greatest(n - 1, F.lit(0)))
    seconds = F.slice(coords, F.least(F.lit(2), F.greatest(n, F.lit(1))), F.greatest(n - 1, F.lit(0)))
    arcs = F.zip_with(firsts, seconds, lambda a, b: haversine(a[1], a[0], b[1], b[0], radius))
    return F.when(coords.isNull(), F.lit(None).cast("double")).otherwise(
        F.aggregate(arcs, F.lit(0.0), lambda acc, x: acc + x))


def plain_number(x: Column) -> Column:
    """Shortest decimal text that reads back to the same double, never with an exponent.

    Whole numbers keep '.0' (12.0). Values whose default text has an exponent are
    written out through an exact decimal and trimmed of trailing zeros.
    """
    text = x.cast("string")
    small = F.regexp_replace(x.cast("decimal(38,30)").cast("string"), "0+$", "")
    large = F.regexp_replace(x.cast("decimal(38,6)").cast("string"), "0+$", "")
    expanded = F.when(F.abs(x) < 1, small).otherwise(large)
    expanded = F.when(expanded.endswith("."), F.concat(expanded, F.lit("0"))).otherwise(expanded)
    return F.when(text.contains("E"), expanded).otherwise(text)


def degrees_for(metres: float, radius: float = EARTH_RADIUS_M) -> float:
    """Angle, in degrees, subtended by an arc of `metres` on the sphere."""
    return math.degrees(metres / radius)
