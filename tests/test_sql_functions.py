import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.sql_functions import distance_from_origin, register_sql_functions


def test_sql_functions_run_inline(spark):
    assert set(register_sql_functions(spark)) == {"tidy_name", "price_margin", "distance_km"}
    row = spark.sql("SELECT tidy_name('  ada lovelace ') AS n, "
                    "price_margin(10.0, 7.5) AS m, price_margin(0, 1) AS z, "
                    "distance_km(0.0, 0.0, 1.0, 0.0) AS d, distance_km(0.0, 0.0, NULL, 0.0) AS dn").collect()[0]
    assert row.n == "Ada Lovelace" and row.m == pytest.approx(0.25) and row.z is None
    assert row.d == pytest.approx(111.19508, abs=1e-4) and row.dn is None
    plan = spark.sql("SELECT tidy_name(name) FROM VALUES ('x') AS t(name)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_both_signatures_agree(spark):
    df = spark.createDataFrame([(-97.5, 39.2)], "lng double, lat double")
    point = F.struct(F.col("lng").alias("lng"), F.col("lat").alias("lat"))
    a, b = df.select(distance_from_origin(F.col("lng"), F.col("lat"), origin_lng=-98.0, origin_lat=39.0),
                     distance_from_origin(point, origin_lng=-98.0, origin_lat=39.0)).collect()[0]
    assert a == b and a > 0
    with pytest.raises(TypeError):
        distance_from_origin(F.col("lng"), F.col("lat"), F.col("lat"), origin_lng=0.0, origin_lat=0.0)
