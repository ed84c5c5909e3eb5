"""Trails as lines: from ordered GPS points and from GeoJSON feature files.

Point trails are cut into buckets of at most `POINT_BUCKET` consecutive vertices
(by `sequence_2` within a segment), so building lines, lengths and WKT never needs a
whole trail in one task; only the per-bucket summaries meet per trail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import documents as J
from tallyhouse.functions.geo import haversine, path_length, plain_number
from tallyhouse.functions.shapes import shape_from_geojson, shape_from_wkt, shape_to_geojson, shape_to_wkt
from tallyhouse.operators.line_distance import arcs_of, nearest_lines
from tallyhouse.operators.ordered import with_next
from tallyhouse.session import new_work_dir, read_table
from tallyhouse.sources.external import ExternalTable
from tallyhouse.sources.tables import write_table

POINT_BUCKET = 4096
ORDER = ["sequence_1", "sequence_2"]


def point_table(spark: SparkSession, location: str) -> ExternalTable:
    """Point files under `location` as a table: ids, places to eight decimals, and both places as one text."""
    return ExternalTable(spark, location, "trail_name string, sequence_1 long, longitude double, latitude double", {
        "point_id": "sequence_1",
        "trail_name": "trail_name",
        "lng": "cast(longitude as decimal(11,8))",
        "lat": "cast(latitude as decimal(11,8))",
        "coord_pair": "concat(lng, ' ', lat)",
    })


def distinct_points(points: DataFrame) -> DataFrame:
    """Trail points with exact repeats counted once."""
    return points.distinct()


def _bucket(points: DataFrame) -> list:
    return [F.col("sequence_1"), F.floor(F.col("sequence_2") / POINT_BUCKET)]


def lines_from_points(points: DataFrame) -> DataFrame:
    """One line per trail: vertex count, haversine length, bounds and first vertex."""
    pts = distinct_points(points)
    linked = with_next(pts, group=["trail_name"], bucket=_bucket(pts), order=ORDER,
                       values=["longitude", "latitude"])
    arc = haversine(F.col("latitude"), F.col("longitude"), F.col("next_latitude"), F.col("next_longitude"))
    first = F.min(F.struct(*ORDER, "longitude", "latitude"))
    return linked.groupBy("trail_name").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum(arc), F.lit(0.0)).alias("length_m"),
        F.min("longitude").alias("min_lng"), F.max("longitude").alias("max_lng"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        first.alias("_first"),
    ).select("trail_name", "n_points", "length_m", "min_lng", "max_lng", "min_lat", "max_lat",
             F.col("_first.longitude").alias("start_lng"), F.col("_first.latitude").alias("start_lat"))


def trail_starts(points: DataFrame) -> DataFrame:
    """First vertex of every trail: trail_name, start_lng, start_lat."""
    first = distinct_points(points).groupBy("trail_name").agg(F.min(F.struct(*ORDER, "longitude", "latitude")).alias("f"))
    return first.select("trail_name", F.col("f.longitude").alias("start_lng"), F.col("f.latitude").alias("start_lat"))


def geojson_features(files: DataFrame) -> DataFrame:
    """One row per feature of each FeatureCollection document, with CRS, name, type and length."""
    docs = files.select("file_name", J.parse(F.col("doc")).alias("v"))
    flat = docs.select("file_name", J.get(F.col("v"), "$.crs.properties.name").alias("crs_name"),
                       F.posexplode(J.array_at(F.col("v"), "$.features")).alias("feature_index", "f"))
    coords = J.get(F.col("f"), "$.geometry.coordinates", "array<array<double>>")
    return flat.select(
        "file_name", F.col("feature_index").cast("int"), "crs_name",
        J.get(F.col("f"), "$.properties.Name").alias("feature_name"),
        J.get(F.col("f"), "$.geometry.type").alias("geometry_type"),
        F.size(coords).cast("bigint").alias("n_points"),
        path_length(coords).alias("length_m"),
        coords.alias("_coords"),
    )


def catalog(points: DataFrame, files: DataFrame) -> DataFrame:
    """All trail lines in one table: point trails and GeoJSON features, with length and bounds."""
    from_points = lines_from_points(points).select(
        F.lit("points").alias("source"), "trail_name", F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("feature_index"), "n_points", "length_m",
        "min_lng", "max_lng", "min_lat", "max_lat")
    feats = geojson_features(files)
    lngs = F.transform(F.col("_coords"), lambda p: p[0])
    lats = F.transform(F.col("_coords"), lambda p: p[1])
    from_files = feats.select(
        F.lit("geojson").alias("source"), F.col("feature_name").alias("trail_name"), "file_name", "feature_index",
        "n_points", "length_m",
        F.array_min(lngs).alias("min_lng"), F.array_max(lngs).alias("max_lng"),
        F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"))
    return from_points.unionByName(from_files)


def envelope(points: DataFrame) -> DataFrame:
    """Bounds of all trail points and the row count (repeats included)."""
    return points.agg(
        F.min("longitude").alias("min_lng"), F.max("longitude").alias("max_lng"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.count(F.lit(1)).alias("n_rows"))


def envelope_wkt(env: DataFrame) -> DataFrame:
    """The bounding box as a closed WKT polygon ring."""
    def corner(x: str, y: str):
        return F.concat_ws(" ", plain_number(F.col(x)), plain_number(F.col(y)))

    ring = F.concat_ws(",", corner("min_lng", "max_lat"), corner("max_lng", "max_lat"), corner("max_lng", "min_lat"),
                       corner("min_lng", "min_lat"), corner("min_lng", "max_lat"))
    return env.select(F.concat(F.lit("POLYGON(("), ring, F.lit("))")).alias("wkt"))


def wkt_lines(points: DataFrame) -> DataFrame:
    """Each point trail as WKT: LINESTRING of its ordered vertices, or POINT for one vertex."""
    pts = distinct_points(points).withColumn(
        "_xy", F.concat_ws(" ", plain_number(F.col("longitude")), plain_number(F.col("latitude"))))
    per_bucket = pts.groupBy("trail_name", *[b.alias(f"_b{i}") for i, b in enumerate(_bucket(pts))]).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*ORDER, "_xy"))), lambda s: s["_xy"]), ", ")
        .alias("_part"),
        F.count(F.lit(1)).alias("_n"))
    per_trail = per_bucket.groupBy("trail_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_b0", "_b1", "_part"))), lambda s: s["_part"]),
                     ", ").alias("_body"),
        F.sum("_n").alias("_n"))
    return per_trail.select("trail_name", F.when(F.col("_n") == 1, F.concat(F.lit("POINT("), "_body", F.lit(")")))
                            .otherwise(F.concat(F.lit("LINESTRING("), "_body", F.lit(")"))).alias("wkt"))


def geojson_lines(points: DataFrame) -> DataFrame:
    """Each point trail as a GeoJSON geometry; NULL if its WKT text is not a shape."""
    return wkt_lines(points).select("trail_name", shape_to_geojson(shape_from_wkt(F.col("wkt"))).alias("geometry"))


def feature_shapes(files: DataFrame) -> DataFrame:
    """Each feature's geometry as WKT text; NULL if it is no point, line or polygon."""
    flat = files.select("file_name", F.posexplode(J.array_at(J.parse(F.col("doc")), "$.features")).alias("feature_index", "f"))
    return flat.select("file_name", F.col("feature_index").cast("int"),
                       shape_to_wkt(shape_from_geojson(J.get(F.col("f"), "$.geometry", "variant"))).alias("wkt"))


def nearest_trails(points: DataFrame) -> DataFrame:
    """For each trail of two or more vertices, the other such trail nearest to it by line distance."""
    pts = distinct_points(points)
    linked = with_next(pts, group=["trail_name"], bucket=_bucket(pts), order=ORDER,
                       values=["longitude", "latitude"]).select(
        F.col("trail_name").alias("line"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
        F.col("next_latitude").alias("next_lat"), F.col("next_longitude").alias("next_lng"))
    linked = linked.checkpoint(eager=True)  # read by every search round below
    arcs = arcs_of(linked)
    lines = arcs.select("line").distinct()
    vertices = linked.join(lines, "line", "left_semi").select("line", "lat", "lng")
    starts = trail_starts(points).select(F.col("trail_name").alias("line"), F.col("start_lat").alias("lat"),
                                         F.col("start_lng").alias("lng")).join(lines, "line", "left_semi")
    return nearest_lines(arcs, vertices, starts)


# ---------------------------------------------------------------- queries

def trail_lines_from_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_from_points(read_table(spark, tables_dir, "trail_points"))


def trail_geojson_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geojson_features(read_table(spark, tables_dir, "trail_features")).drop("_coords")


def trail_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trail catalog table and read it back."""
    cat = catalog(read_table(spark, tables_dir, "trail_points"), read_table(spark, tables_dir, "trail_features"))
    path = write_table(cat, f"{new_work_dir(spark, 'trail-catalog')}/trail_catalog")
    return spark.read.parquet(path)


def nearest_trail_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_trails(read_table(spark, tables_dir, "trail_points"))


def trail_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelope(read_table(spark, tables_dir, "trail_points"))


def trail_envelope_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bounding box of all trail points as polygon text, to draw it on a map."""
    return envelope_wkt(envelope(read_table(spark, tables_dir, "trail_points")))


def trail_wkt_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wkt_lines(read_table(spark, tables_dir, "trail_points"))


def trail_geojson_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point-built trail as GeoJSON, to hand to a web map."""
    return geojson_lines(read_table(spark, tables_dir, "trail_points"))


def trail_feature_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature of the GeoJSON files as WKT, to load into a table of shapes."""
    return feature_shapes(read_table(spark, tables_dir, "trail_features"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str, radius: str = "6371008.8") -> str:
    """The haversine formula as DuckDB SQL text."""
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
         f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))")
    return f"2 * {radius} * asin(sqrt(CASE WHEN {a} > 1.0 THEN 1.0 ELSE {a} END))"


TRAIL_LINES_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM trail_points),
s AS (
    SELECT *, lag(longitude) OVER w AS plng, lag(latitude) OVER w AS plat, row_number() OVER w AS rn
    FROM p WINDOW w AS (PARTITION BY trail_name ORDER BY sequence_1, sequence_2)
)
SELECT trail_name, count(*) AS n_points,
       coalesce(sum({haversine_sql('plat', 'plng', 'latitude', 'longitude')}), 0.0) AS length_m,
       min(longitude) AS min_lng, max(longitude) AS max_lng, min(latitude) AS min_lat, max(latitude) AS max_lat,
       max(longitude) FILTER (WHERE rn = 1) AS start_lng, max(latitude) FILTER (WHERE rn = 1) AS start_lat
FROM s GROUP BY trail_name"""

_FEATURES_CTE = f"""
f AS (SELECT file_name, doc, unnest(range(0, json_array_length(doc, '$.features')::BIGINT)) AS fi FROM trail_features),
g AS (
    SELECT file_name, fi, json_extract_string(doc, '$.crs.properties.name') AS crs_name,
           json_extract(doc, '$.features[' || fi || ']') AS feat
    FROM f
),
c AS (SELECT file_name, fi, CAST(json_extract(feat, '$.geometry.coordinates') AS DOUBLE[][]) AS coords FROM g),
pts AS (SELECT file_name, fi, unnest(range(1, len(coords) + 1)) AS pi, coords FROM c),
xy AS (SELECT file_name, fi, pi, coords[pi][1] AS lng, coords[pi][2] AS lat FROM pts),
seg AS (
    SELECT file_name, fi, {haversine_sql('plat', 'plng', 'lat', 'lng')} AS d, lng, lat
    FROM (SELECT *, lag(lng) OVER w AS plng, lag(lat) OVER w AS plat
          FROM xy WINDOW w AS (PARTITION BY file_name, fi ORDER BY pi))
),
agg AS (
    SELECT file_name, fi, coalesce(sum(d), 0.0) AS length_m, min(lng) AS min_lng, max(lng) AS max_lng,
           min(lat) AS min_lat, max(lat) AS max_lat
    FROM seg GROUP BY file_name, fi
),
features AS (
    SELECT g.file_name, g.fi::INTEGER AS feature_index, g.crs_name,
           json_extract_string(g.feat, '$.properties.Name') AS feature_name,
           json_extract_string(g.feat, '$.geometry.type') AS geometry_type,
           json_array_length(g.feat, '$.geometry.coordinates')::BIGINT AS n_points,
           coalesce(a.length_m, 0.0) AS length_m, a.min_lng, a.max_lng, a.min_lat, a.max_lat
    FROM g LEFT JOIN agg a USING (file_name, fi)
)"""

GEOJSON_FEATURES_SQL = "WITH " + _FEATURES_CTE + """
SELECT file_name, feature_index, crs_name, feature_name, geometry_type, n_points, length_m FROM features"""

TRAIL_CATALOG_SQL = "WITH " + _FEATURES_CTE + f""",
lines AS ({TRAIL_LINES_SQL})
SELECT 'points' AS source, trail_name, NULL::VARCHAR AS file_name, NULL::INTEGER AS feature_index, n_points, length_m,
       min_lng, max_lng, min_lat, max_lat FROM lines
UNION ALL
SELECT 'geojson', feature_name, file_name, feature_index, n_points, length_m, min_lng, max_lng, min_lat, max_lat
FROM features"""

TRAIL_ENVELOPE_SQL = """
SELECT min(longitude) AS min_lng, max(longitude) AS max_lng, min(latitude) AS min_lat, max(latitude) AS max_lat,
       count(*) AS n_rows
FROM trail_points"""

POINT_FILES_SQL = """
SELECT sequence_1 AS point_id, trail_name, round(longitude, 8)::DECIMAL(11,8) AS lng, round(latitude, 8)::DECIMAL(11,8) AS lat,
       printf('%.8f %.8f', longitude, latitude) AS coord_pair
FROM trail_points"""

TRAIL_GEOJSON_SQL = """
SELECT trail_name, CASE WHEN count(*) = 1 THEN '{"type":"Point","coordinates":' ELSE '{"type":"LineString","coordinates":[' END
       || string_agg('[' || longitude || ',' || latitude || ']', ',' ORDER BY sequence_1, sequence_2)
       || CASE WHEN count(*) = 1 THEN '}' ELSE ']}' END AS geometry
FROM (SELECT DISTINCT * FROM trail_points) GROUP BY trail_name"""

FEATURE_WKT_SQL = "WITH " + _FEATURES_CTE + """
SELECT file_name, fi::INTEGER AS feature_index, 'LINESTRING(' || string_agg(array_to_string(coords[pi], ' '), ',' ORDER BY pi) || ')' AS wkt
FROM pts GROUP BY file_name, fi"""
