"""Sales and stock reports against SQL; the closed box of all trail points."""

import pytest
from pyspark.sql import functions as F

from sql_compare import assert_same_rows, duckdb_rows
from tallyhouse.functions.geo import haversine
from tallyhouse.operators.spatial import within_distance
from tallyhouse.plans import reference_data, sales_stock, trails

REPORTS = [
    (sales_stock.shipping_delays, sales_stock.SHIPPING_DELAYS_SQL),
    (sales_stock.stock_around_price_change, sales_stock.STOCK_AROUND_PRICE_CHANGE_SQL),
    (sales_stock.unsteady_stock, sales_stock.UNSTEADY_STOCK_SQL),
    (sales_stock.category_item_sales, sales_stock.CATEGORY_ITEM_SALES_SQL),
]


@pytest.mark.parametrize("report, sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_reports_equal_sql(spark, small_dir, odd_dir, report, sql):
    assert assert_same_rows(report(spark, small_dir), sql, small_dir) > 0
    assert_same_rows(report(spark, odd_dir), sql, odd_dir)


def test_envelope_text_names_its_corners(spark, small_dir):
    west, east, south, north = duckdb_rows(
        "SELECT min(longitude), max(longitude), min(latitude), max(latitude) FROM trail_points", small_dir)[1][0]
    corners = [(west, north), (east, north), (east, south), (west, south), (west, north)]
    expected = "POLYGON((" + ",".join(f"{x} {y}" for x, y in corners) + "))"
    assert [row.wkt for row in trails.trail_envelope_wkt(spark, small_dir).collect()] == [expected]


@pytest.mark.parametrize("radius_m", [2_000.0, 150_000.0, 3_000_000.0])
def test_grid_finds_every_pair_at_the_date_line_and_the_poles(spark, radius_m):
    # Made-up points close to the date line and to both poles.
    near = F.rand(3) * 2 * radius_m / 111_000
    points = spark.range(300).select(
        "id", F.when(F.col("id") % 3 == 0, F.greatest(-90 + near, F.lit(-90.0))).when(F.col("id") % 3 == 1, 90 - near)
        .otherwise(40 + near).alias("lat"),
        F.when(F.col("id") % 2 == 0, 180 - F.rand(4) * F.least(near, F.lit(90.0))).otherwise(-180 + F.rand(5) * F.least(near, F.lit(90.0))).alias("lng"))
    points = spark.createDataFrame([*points.where("abs(lat) <= 90").collect(), (1000, 90.0, 180.0), (1001, -90.0, -180.0)], "id long, lat double, lng double")
    a = points.toDF("a", "c_lat", "c_lng")
    b = points.toDF("b", "t_lat", "t_lng")
    every = a.crossJoin(b).where(haversine(F.col("c_lat"), F.col("c_lng"), F.col("t_lat"), F.col("t_lng")) <= radius_m)
    found = within_distance(a, b, radius_m).select("a", "b").collect()
    assert len(found) == len(set(found)) and set(found) == set(every.select("a", "b").collect())


def test_catalogue_lists_any_number_of_sizes(spark):
    # Made-up products.
    products = spark.createDataFrame([("Cap", 5.0)], "product string, price double")
    files = spark.createDataFrame([("img/cap.png",)], "relative_path string")
    sizes = spark.range(1001).select(F.col("id").alias("size_order"), F.concat(F.lit("s"), "id").alias("size"))
    upsells = spark.createDataFrame([], "product string, upsell_product_code string")
    rows = reference_data.product_catalog(products, files, sizes, upsells).collect()
    assert len(rows) == 1001 and rows[0].sizes_available.startswith("s0, s1, s2,")
