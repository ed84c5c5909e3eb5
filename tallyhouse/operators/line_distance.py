"""Nearest other line for every line on the sphere, exactly, without pairing all lines.

1. Bound: the distance from a line's first vertex to any vertex of another line is at
   least the line-to-line distance to that line, so it bounds the answer; a nearby
   such vertex is found in one pass over a multi-resolution grid.
2. Candidates: two arcs at most U apart have midpoints at most U + h1 + h2 apart
   (h = half-length). Each arc of a line with bound U is joined, through the grid
   distance join, to the arcs of other lines whose midpoints lie within
   U + h + H, where H is the largest half-length of any arc. The true nearest line,
   and every line tied with it, is among the candidates.
3. Exact distance of every candidate pair of arcs (0 when they cross), then the
   smallest per line, ties broken by the other line's name.

The bound differs per line, so arcs are grouped into radius classes (powers of two
metres) and each class runs one grid join; the classes are unioned into one plan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import sphere as S
from tallyhouse.functions.geo import EARTH_RADIUS_M
from tallyhouse.functions.geo import haversine
from tallyhouse.operators.spatial import cell_of, cells_reached, distance_to_some_other


def arcs_of(linked: DataFrame, line: str = "line", sphere: float = EARTH_RADIUS_M) -> DataFrame:
    """Arcs between consecutive vertices: columns line, lat1, lng1, lat2, lng2, mid_lat, mid_lng, half_m.

    `linked` holds one row per vertex with `lat`, `lng` and the next vertex's
    `next_lat`, `next_lng` (NULL for the last vertex).
    """
    arcs = linked.where(F.col("next_lat").isNotNull()).select(
        F.col(line).alias("line"), F.col("lat").alias("lat1"), F.col("lng").alias("lng1"),
        F.col("next_lat").alias("lat2"), F.col("next_lng").alias("lng2"))
    a = S.unit(F.col("lat1"), F.col("lng1"))
    b = S.unit(F.col("lat2"), F.col("lng2"))
    m = (a[0] + b[0], a[1] + b[1], a[2] + b[2])
    mn = S.norm(m)
    # Antipodal ends have no midpoint; the first end then stands in, with the full length as reach.
    mid_lat = F.when(mn > 1e-12, F.degrees(F.asin(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), m[2] / mn))))) \
        .otherwise(F.col("lat1"))
    mid_lng = F.when(mn > 1e-12, F.degrees(F.atan2(m[1], m[0]))).otherwise(F.col("lng1"))
    half = F.when(mn > 1e-12, S.angle(a, b) / 2).otherwise(S.angle(a, b)) * F.lit(sphere)
    return arcs.select("*", mid_lat.alias("mid_lat"), mid_lng.alias("mid_lng"), half.alias("half_m"))


def nearest_lines(arcs: DataFrame, vertices: DataFrame, starts: DataFrame,
                  sphere: float = EARTH_RADIUS_M) -> DataFrame:
    """For every line: the nearest other line (ties: smaller name) and the distance.

    `arcs` from `arcs_of`; `vertices` (line, lat, lng) and `starts` (line, lat, lng)
    of the lines that have arcs.
    """
    bound = distance_to_some_other(starts, vertices, "line", sphere=sphere) \
        .select(F.col("line").alias("c_line"), F.col("bound").alias("bound_m"))
    largest_half = arcs.agg(F.max("half_m")).collect()[0][0] or 0.0
    reach = F.col("bound_m") + F.col("half_m") + F.lit(largest_half)
    centres = arcs.join(bound.withColumnRenamed("c_line", "line"), "line").select(
        "*", reach.alias("_reach"),
        F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(reach, F.lit(1.0))))).alias("_class"))
    centres = centres.checkpoint(eager=True)
    classes = sorted(r[0] for r in centres.select("_class").distinct().collect())  # powers of two: a few dozen
    # Each arc midpoint is placed on the grid of every radius class in use; each centre
    # arc reaches into the grid of its own class. One join covers all classes.
    heights = F.array(*[F.struct(F.lit(c).alias("cls"), F.lit(math.degrees(c / sphere)).alias("h")) for c in classes])
    targets = arcs.select(*[F.col(c).alias(f"o_{c}") for c in arcs.columns], F.explode(heights).alias("_k")) \
        .select("*", F.col("_k.cls").alias("_t_class"),
                cell_of(F.col("o_mid_lat"), F.col("o_mid_lng"), F.least(F.col("_k.h"), F.lit(180.0))).alias("_bc")) \
        .select("*", F.col("_bc.band").alias("_t_band"), F.col("_bc.cell").alias("_t_cell")).drop("_k", "_bc")
    h = F.least(F.degrees(F.col("_class") / F.lit(sphere)), F.lit(180.0))
    reaching = centres.select("*", F.explode(cells_reached(F.col("mid_lat"), F.col("mid_lng"), h)).alias("_bc")) \
        .select("*", F.col("_bc.band").alias("_band"), F.col("_bc.cell").alias("_cell")).drop("_bc")
    joined = reaching.join(targets, (F.col("_class") == F.col("_t_class")) & (F.col("_band") == F.col("_t_band"))
                           & (F.col("_cell") == F.col("_t_cell")))
    mid_d = haversine(F.col("mid_lat"), F.col("mid_lng"), F.col("o_mid_lat"), F.col("o_mid_lng"), sphere)
    pairs = joined.where((F.col("line") != F.col("o_line")) & (mid_d <= F.col("_reach")))
    angle = S.arc_arc_angle_udf(F.col("lat1"), F.col("lng1"), F.col("lat2"), F.col("lng2"),
                                F.col("o_lat1"), F.col("o_lng1"), F.col("o_lat2"), F.col("o_lng2"))
    measured = pairs.select("line", "o_line", angle.alias("_angle"))
    dist = F.col("_angle") * F.lit(sphere)
    best = measured.select("line", "o_line", dist.alias("_dist")).groupBy("line").agg(
        F.min(F.struct("_dist", "o_line")).alias("_best"))
    return best.select(F.col("line").alias("trail_name"), F.col("_best.o_line").alias("nearest_trail"),
                       F.col("_best._dist").alias("distance_m"))

