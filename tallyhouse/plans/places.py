"""Points of interest near trails and near a chosen origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.geo import EARTH_RADIUS_KM, haversine, wkt_point_lat, wkt_point_lng
from tallyhouse.operators.keys import global_rank
from tallyhouse.operators.spatial import nearest, within_distance
from tallyhouse.plans.trails import haversine_sql, trail_starts
from tallyhouse.session import read_table

COFFEE_AMENITIES = ("cafe", "fast_food", "restaurant")


def located_places(places: DataFrame) -> DataFrame:
    """Places whose coordinates are a 'POINT(lng lat)' text, with `t_lng`, `t_lat`."""
    return places.select("*", wkt_point_lng(F.col("coordinates")).alias("t_lng"),
                         wkt_point_lat(F.col("coordinates")).alias("t_lat")).where(F.col("t_lng").isNotNull())


def starts_as_centres(points: DataFrame) -> DataFrame:
    return trail_starts(points).select("trail_name", F.col("start_lng").alias("c_lng"), F.col("start_lat").alias("c_lat"))


def places_near_starts(points: DataFrame, places: DataFrame, radius_m: float) -> DataFrame:
    """(trail, place) pairs within `radius_m` of the trail's first vertex, boundary included."""
    pairs = within_distance(starts_as_centres(points), located_places(places).select("osm_id", "t_lng", "t_lat"),
                            radius_m, distance="distance_m")
    return pairs.select("trail_name", "osm_id", "distance_m")


def nearest_places_to_starts(points: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """For each trail start, the places of distance rank <= k (ties included)."""
    found = nearest(starts_as_centres(points), located_places(places).select("osm_id", "t_lng", "t_lat"), k,
                    center_key="trail_name", distance="distance_m", rank="place_rank")
    return found.select("trail_name", "osm_id", "distance_m", F.col("place_rank").cast("int"))


def coffee_competitors(places: DataFrame, origin_lng: float, origin_lat: float) -> DataFrame:
    """Coffee sellers with their distance from the origin and rank by it (ties share a rank)."""
    kept = located_places(places).where(
        F.lower(F.col("name")).contains("coffee")
        & (F.col("amenity").isin(*COFFEE_AMENITIES) | (F.col("shop") == "coffee")))
    with_d = kept.select("osm_id", "name", "amenity", "shop",
                         haversine(F.lit(origin_lat), F.lit(origin_lng), F.col("t_lat"), F.col("t_lng"),
                                   EARTH_RADIUS_KM).alias("distance_km"))
    return global_rank(with_d, "distance_km", "distance_rank")


# ---------------------------------------------------------------- queries

def places_within_radius(spark: SparkSession, tables_dir: str, radius_m: float = 2000.0) -> DataFrame:
    return places_near_starts(read_table(spark, tables_dir, "trail_points"), read_table(spark, tables_dir, "places"),
                              radius_m)


def trail_start_nearest_places(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return nearest_places_to_starts(read_table(spark, tables_dir, "trail_points"),
                                    read_table(spark, tables_dir, "places"), k)


def nearby_competitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coffee_competitors(read_table(spark, tables_dir, "places"), origin_lng=-98.0, origin_lat=39.0)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

_PLACES_CTE = r"""
pl AS (
    SELECT *, try_cast(regexp_extract(coordinates, '^POINT\(\s*(-?[0-9]+(?:\.[0-9]+)?)\s+(-?[0-9]+(?:\.[0-9]+)?)\s*\)$', 1) AS DOUBLE) AS t_lng,
              try_cast(regexp_extract(coordinates, '^POINT\(\s*(-?[0-9]+(?:\.[0-9]+)?)\s+(-?[0-9]+(?:\.[0-9]+)?)\s*\)$', 2) AS DOUBLE) AS t_lat
    FROM places
),
located AS (SELECT * FROM pl WHERE t_lng IS NOT NULL),
starts AS (
    SELECT trail_name, arg_min(longitude, (sequence_1, sequence_2)) AS c_lng,
           arg_min(latitude, (sequence_1, sequence_2)) AS c_lat
    FROM (SELECT DISTINCT * FROM trail_points) GROUP BY trail_name
),
pairs AS (
    SELECT s.trail_name, l.osm_id, """ + haversine_sql("s.c_lat", "s.c_lng", "l.t_lat", "l.t_lng") + """ AS distance_m
    FROM starts s, located l
)"""

PLACES_WITHIN_RADIUS_SQL = "WITH " + _PLACES_CTE + """
SELECT trail_name, osm_id, distance_m FROM pairs WHERE distance_m <= 2000"""

NEAREST_PLACES_SQL = "WITH " + _PLACES_CTE + """
SELECT trail_name, osm_id, distance_m, place_rank::INTEGER AS place_rank FROM (
    SELECT *, rank() OVER (PARTITION BY trail_name ORDER BY distance_m) AS place_rank FROM pairs)
WHERE place_rank <= 5"""

COFFEE_COMPETITORS_SQL = "WITH " + _PLACES_CTE + """
SELECT osm_id, name, amenity, shop, distance_km, (rank() OVER (ORDER BY distance_km))::INTEGER AS distance_rank
FROM (
    SELECT *, """ + haversine_sql("39.0", "-98.0", "t_lat", "t_lng", "6371.0088") + """ AS distance_km
    FROM located
    WHERE contains(lower(name), 'coffee') AND (amenity IN ('cafe', 'fast_food', 'restaurant') OR shop = 'coffee')
)"""
