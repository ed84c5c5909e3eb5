"""Distance joins on the sphere through a latitude-band grid.

Without an equality key, "every place within r of every centre" is a nested loop.
Here the sphere is cut into latitude bands of height r (as an angle); each band is
cut into longitude cells wide enough that a point within r of a centre always lies in
a cell the centre is copied to (cells widen towards the poles, and the band ring
wraps at the date line). Targets fall in exactly one cell, centres are copied into
the few cells their radius touches, the join is an equi-join on (band, cell), and the
exact distance filter follows. No pair further apart than about three cells is ever
formed, and nothing is dropped.

`nearest` finds the k nearest targets of each centre (ties included) by running that
join with a radius that grows (doubles by default) until every centre has k targets inside it; a centre
is settled once its k-th distance lies within the searched radius, which makes the
answer exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.geo import EARTH_RADIUS_M, haversine

_HALF_CIRCUMFERENCE_FACTOR = math.pi


def _band_height_deg(radius_m: float, sphere: float) -> float:
    return min(180.0, math.degrees(radius_m / sphere))


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def _cell_width(band: Column, h: Column) -> Column:
    """Longitude width of the cells of one band, from the band's latitude furthest from the equator."""
    lo = band * h - 90
    hi = lo + h
    far = F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(90.0))
    cos_far = F.cos(F.radians(far))
    width = h / cos_far
    return F.when((cos_far <= 1e-9) | (width >= 360), F.lit(360.0)).otherwise(width)


def _cells_in_band(width: Column) -> Column:
    return F.greatest(F.ceil(F.lit(360.0) / width), F.lit(1)).cast("long")


def _last_band(h: Column) -> Column:
    return F.ceil(F.lit(180.0) / h).cast("long") - 1


def _cell_at(lng: Column, width: Column) -> Column:
    """Cell of a longitude from -180 to 180; the last cell of a band may be narrower than the others."""
    return F.least(F.floor((lng + 180) / width).cast("long"), _cells_in_band(width) - 1)


def cell_of(lat: Column, lng: Column, h) -> Column:
    """struct(band, cell) of a point on the grid whose band height is `h` degrees."""
    h = _as_col(h)
    band = F.least(F.floor((lat + 90) / h).cast("long"), _last_band(h))  # the north pole is in the last band
    width = _cell_width(band, h)
    cell = _cell_at(lng, width)
    return F.struct(band.alias("band"), cell.alias("cell"))


def cells_reached(lat: Column, lng: Column, h) -> Column:
    """array<struct(band, cell)>: every cell a disc of angular radius `h` degrees touches."""
    h = _as_col(h)
    max_band = _last_band(h)
    lo_band = F.greatest(F.floor((lat - h + 90) / h), F.lit(0)).cast("long")
    hi_band = F.least(F.floor((lat + h + 90) / h).cast("long"), max_band)
    sin_delta = F.sin(F.radians(h))

    def band_cells(b: Column) -> Column:
        width = _cell_width(b, h)
        n_cells = _cells_in_band(width)
        b_lo = b * h - 90
        near_lo = F.greatest(b_lo, lat - h)
        near_hi = F.least(b_lo + h, lat + h)
        far = F.least(F.greatest(F.abs(near_lo), F.abs(near_hi)), F.lit(90.0))
        ratio = sin_delta / F.cos(F.radians(far))
        span = F.when(ratio >= 1, F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))
        west, east = lng - span, lng + span

        def cells(start: Column, end: Column) -> Column:
            return F.sequence(_cell_at(start, width), _cell_at(end, width))

        # What reaches past the date line goes on at the other side of the band.
        none = F.array().cast("array<bigint>")
        inside = cells(F.greatest(west, F.lit(-180.0)), F.least(east, F.lit(180.0)))
        past_west = F.when(west <= -180, cells(F.greatest(west + 360, F.lit(-180.0)), F.lit(180.0))).otherwise(none)
        past_east = F.when(east >= 180, cells(F.lit(-180.0), F.least(east - 360, F.lit(180.0)))).otherwise(none)
        idx = F.when(span >= 180, F.sequence(F.lit(0).cast("long"), n_cells - 1)).otherwise(
            F.array_distinct(F.concat(inside, past_west, past_east)))
        return F.transform(idx, lambda c: F.struct(b.alias("band"), c.alias("cell")))

    return F.array_distinct(F.flatten(F.transform(F.sequence(lo_band, hi_band), band_cells)))


def point_cells(df: DataFrame, lat: str, lng: str, radius_m: float, sphere: float = EARTH_RADIUS_M) -> DataFrame:
    """The one grid cell of each point: columns `_band`, `_cell`."""
    c = cell_of(F.col(lat), F.col(lng), _band_height_deg(radius_m, sphere))
    return df.withColumn("_bc", c).select("*", F.col("_bc.band").alias("_band"), F.col("_bc.cell").alias("_cell")) \
        .drop("_bc")


def reach_cells(df: DataFrame, lat: str, lng: str, radius_m: float, sphere: float = EARTH_RADIUS_M) -> DataFrame:
    """One row per grid cell that a disc of `radius_m` around each point touches."""
    reached = cells_reached(F.col(lat), F.col(lng), _band_height_deg(radius_m, sphere))
    return df.withColumn("_bc", F.explode(reached)) \
        .select("*", F.col("_bc.band").alias("_band"), F.col("_bc.cell").alias("_cell")).drop("_bc")


def within_distance(centers: DataFrame, targets: DataFrame, radius_m: float,
                    center_lat: str = "c_lat", center_lng: str = "c_lng",
                    target_lat: str = "t_lat", target_lng: str = "t_lng",
                    distance: str = "distance", sphere: float = EARTH_RADIUS_M) -> DataFrame:
    """All (centre, target) pairs at most `radius_m` apart, with their distance.

    Column names of the two sides must not clash.
    """
    c = reach_cells(centers, center_lat, center_lng, radius_m, sphere)
    t = point_cells(targets, target_lat, target_lng, radius_m, sphere) \
        .withColumnRenamed("_band", "_t_band").withColumnRenamed("_cell", "_t_cell")
    pairs = c.join(t, (F.col("_band") == F.col("_t_band")) & (F.col("_cell") == F.col("_t_cell")))
    d = haversine(F.col(center_lat), F.col(center_lng), F.col(target_lat), F.col(target_lng), sphere)
    return pairs.withColumn(distance, d).where(F.col(distance) <= radius_m) \
        .drop("_band", "_cell", "_t_band", "_t_cell")


def nearest(centers: DataFrame, targets: DataFrame, k: int, center_key: str,
            center_lat: str = "c_lat", center_lng: str = "c_lng",
            target_lat: str = "t_lat", target_lng: str = "t_lng",
            distance: str = "distance", rank: str = "rank", keep: Column | None = None,
            start_radius_m: float = 1000.0, growth: float = 2.0, sphere: float = EARTH_RADIUS_M) -> DataFrame:
    """For each centre, the targets whose distance rank (with gaps) is at most `k`.

    `rank` counts from 1 and ties share a rank, so more than k rows may come back.
    `keep`, a condition over centre and target columns, excludes pairs (for example
    a centre's own points) before ranking.
    """
    spark = centers.sparkSession
    full = _HALF_CIRCUMFERENCE_FACTOR * sphere
    pending = centers
    radius = start_radius_m
    found: DataFrame | None = None
    while True:
        radius = min(radius, full)
        pairs = within_distance(pending, targets, radius, center_lat, center_lng, target_lat, target_lng,
                                distance, sphere)
        if keep is not None:
            pairs = pairs.where(keep)
        # Rank within each centre; a centre is settled when its k-th rank exists.
        w = Window.partitionBy(center_key).orderBy(F.col(distance))
        ranked = pairs.withColumn(rank, F.rank().over(w)).where(F.col(rank) <= k) \
            .withColumn("_count", F.count(F.lit(1)).over(Window.partitionBy(center_key)))
        ranked = ranked.checkpoint(eager=True)
        settled_keys = ranked.where(F.col("_count") >= k) if radius < full else ranked
        settled_keys = settled_keys.select(center_key).distinct()
        kept = ranked.join(settled_keys, center_key, "left_semi").drop("_count")
        found = kept if found is None else found.unionByName(kept)
        if radius >= full:
            break
        pending = pending.join(settled_keys, center_key, "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        radius *= growth
    return found if found is not None else spark.createDataFrame([], centers.schema)


def distance_to_some_other(centres: DataFrame, points: DataFrame, group: str,
                           sphere: float = EARTH_RADIUS_M, finest_m: float = 1000.0,
                           factor: float = 4.0) -> DataFrame:
    """For each centre, the distance to one nearby point of another group: an upper bound.

    `centres` and `points` both have columns `group`, `lat`, `lng`. The grid is built
    at radii finest_m, finest_m * factor, ... up to the whole sphere, all levels in one
    pass. Per level and cell, one point of each group is kept together with the
    smallest and largest group present. Each centre takes the finest level at which a
    cell it reaches holds another group, and is measured against the kept points of
    the other groups there. The result is a true point distance, so it bounds the
    distance to that group from above.
    """
    full = _HALF_CIRCUMFERENCE_FACTOR * sphere
    heights = []
    r = finest_m
    while r < full:
        heights.append(_band_height_deg(r, sphere))
        r *= factor
    heights.append(180.0)
    levels = F.posexplode(F.array(*[F.lit(h) for h in heights])).alias("_level", "_h")
    pts = points.select(F.col(group).alias("_g"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), levels)
    cells = pts.select("_g", "_lat", "_lng", "_level",
                       cell_of(F.col("_lat"), F.col("_lng"), F.col("_h")).alias("_bc")) \
        .select("_g", "_lat", "_lng", "_level", F.col("_bc.band").alias("_band"), F.col("_bc.cell").alias("_cell"))
    keys = ["_level", "_band", "_cell"]
    reps = cells.groupBy(*keys, "_g").agg(F.min(F.struct("_lat", "_lng")).alias("_p"))
    summaries = reps.groupBy(*keys).agg(F.min("_g").alias("_gmin"), F.max("_g").alias("_gmax"))
    cen = centres.select(F.col(group).alias("_c"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"), levels)
    reaches = cen.select("_c", "c_lat", "c_lng", "_level",
                         F.explode(cells_reached(F.col("c_lat"), F.col("c_lng"), F.col("_h"))).alias("_bc")) \
        .select("_c", "c_lat", "c_lng", "_level", F.col("_bc.band").alias("_band"), F.col("_bc.cell").alias("_cell"))
    other_here = (F.col("_gmin") != F.col("_c")) | (F.col("_gmax") != F.col("_c"))
    finest = reaches.join(summaries, keys).where(other_here).groupBy("_c").agg(F.min("_level").alias("_level"))
    near = reaches.join(finest, ["_c", "_level"]).join(reps, keys).where(F.col("_g") != F.col("_c"))
    d = haversine(F.col("c_lat"), F.col("c_lng"), F.col("_p._lat"), F.col("_p._lng"), sphere)
    return near.groupBy("_c").agg(F.min(d).alias("bound")).withColumnRenamed("_c", group)
