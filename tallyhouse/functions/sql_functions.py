"""Scalar functions for SQL users: session-scoped SQL functions and one overloaded helper.

Each SQL function body is one SQL expression, so Spark inlines it into the query plan
(no Python at run time). Spark has no overloading by signature; `distance_from_origin`
picks its form in Python by the number of arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.geo import EARTH_RADIUS_KM, haversine

# The haversine term; clamped with CASE so that a NULL input stays NULL.
_A = ("(pow(sin(radians(lat2 - lat1) / 2), 2) "
      "+ cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng1) / 2), 2))")

SQL_FUNCTIONS = {
    # A name with surrounding spaces removed and each word capitalised.
    "tidy_name": "(name STRING) RETURNS STRING RETURN initcap(trim(name))",
    # Margin of a sale price over its cost, as a fraction of the price.
    "price_margin": "(price DECIMAL(38,4), cost DECIMAL(38,4)) RETURNS DOUBLE "
                    "RETURN CAST(try_divide(price - cost, price) AS DOUBLE)",
    # Great-circle distance in kilometres between two points given as (lng, lat).
    "distance_km": "(lng1 DOUBLE, lat1 DOUBLE, lng2 DOUBLE, lat2 DOUBLE) RETURNS DOUBLE RETURN "
                   f"2 * {EARTH_RADIUS_KM} * asin(sqrt(CASE WHEN {_A} > 1.0 THEN 1.0 ELSE {_A} END))",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the session's SQL functions; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)


def distance_from_origin(*args: Column, origin_lng: float, origin_lat: float) -> Column:
    """Kilometres from a fixed origin, given either (lng, lat) columns or one point struct.

    A point struct has fields `lng` and `lat`.
    """
    if len(args) == 2:
        lng, lat = args
    elif len(args) == 1:
        lng, lat = args[0]["lng"], args[0]["lat"]
    else:
        raise TypeError("distance_from_origin takes (lng, lat) or (point)")
    return haversine(F.lit(origin_lat), F.lit(origin_lng), lat, lng, EARTH_RADIUS_KM)
