"""Shapes between WKT and GeoJSON; single addresses in stored ranges."""

import json

from pyspark.sql import functions as F

from sql_compare import assert_same_rows
from tallyhouse.functions import shapes as s
from tallyhouse.functions.documents import parse
from tallyhouse.plans import iplookup, trails

HOLED = "POLYGON((0.0 0.0,9.0 0.0,9.0 9.0,0.0 0.0),(1.0 0.5,2.0 0.5,2.0 1.0,1.0 0.5))"


def test_shapes_survive_both_formats(spark):
    texts = ["POINT(-1.5 2.0)", "LINESTRING(1.0 2.0,3.0 4.0,0.0000001 5.0)", "LINESTRING(1.0 2.0 7.5,3.0 4.0 8.0)", HOLED]
    texts.append("LINESTRING(" + ",".join(f"{n % 180}.25 {n % 90}.5" for n in range(50_000)) + ")")
    rows = spark.createDataFrame([(text,) for text in texts], "wkt string").withColumn("geojson", s.shape_to_geojson(s.shape_from_wkt(F.col("wkt"))))
    for row in rows.withColumn("again", s.shape_to_wkt(s.shape_from_geojson(parse(F.col("geojson"))))).collect():
        assert row.again == row.wkt
        shape = json.loads(row.geojson)
        assert shape["type"].upper() == row.wkt[:row.wkt.index("(")]
    assert json.loads(rows.where(F.col("wkt") == HOLED).first().geojson)["coordinates"][1] == [[1, 0.5], [2, 0.5], [2, 1], [1, 0.5]]


def test_text_that_is_no_shape_gives_null(spark):
    texts = [None, "", "POINT", "POINT()", "POINT(1)", "POINT(1 2, 3 4)", "POINT(1 x)", "POINT(NaN 1)", "LINESTRING(1 2)", "LINESTRING(1 2,3 4",
             "POLYGON((0 0,1 0,1 1,0 1))", "POLYGON((0 0,1 0,0 0))", "POLYGON(0 0,1 0,1 1,0 0)", "LINESTRING((1 2),(3 4))", "CIRCLE(1 2)"]
    rows = spark.createDataFrame([(text,) for text in texts], "wkt string")
    assert [row.wkt for row in rows.where(s.shape_from_wkt(F.col("wkt")).isNotNull()).collect()] == []
    loose = spark.createDataFrame([(" linestring ( 1  2 ,\n 3e1 -4 ) ",)], "wkt string")
    assert loose.select(s.shape_to_wkt(s.shape_from_wkt(F.col("wkt")))).first()[0] == "LINESTRING(1.0 2.0,30.0 -4.0)"
    for text in ('{"type":"Point","coordinates":["a",1]}', '{"type":"Polygon","coordinates":[]}', '{"type":"Point"}', "{}", "no"):
        assert spark.range(1).select(s.shape_from_geojson(parse(F.lit(text)))).first()[0] is None


def test_exports_equal_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert assert_same_rows(trails.trail_geojson_export(spark, folder), trails.TRAIL_GEOJSON_SQL, folder) > 0
        assert assert_same_rows(trails.trail_feature_wkt(spark, folder), trails.FEATURE_WKT_SQL, folder) > 0
        assert_same_rows(iplookup.busiest_address_location(spark, folder), iplookup.BUSIEST_ADDRESS_SQL, folder)


def test_one_address_reads_few_rows_of_stored_ranges(spark, tmp_path):
    # Made-up ranges of 16 addresses each.
    made = spark.range(300_000).select((F.col("id") * 16).alias("start_ip_int"), (F.col("id") * 16 + 15).alias("end_ip_int")).orderBy(F.rand(1))
    ranges = spark.read.parquet(iplookup.store_ranges(made, f"{tmp_path}/ranges"))
    found = iplookup.ranges_holding(ranges, "0.16.0.5")
    assert [tuple(row) for row in found.collect()] == [(1_048_576, 1_048_591)]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert "LessThanOrEqual(start_ip_int" in scan.toString() or "PushedFilters" in scan.verboseStringWithOperatorId()
    assert scan.metrics().apply("numOutputRows").value() <= 3000
