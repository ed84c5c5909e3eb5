"""IP address analysis: parse logged addresses, locate them in ranges, count and search ranges."""

from __future__ import annotations

import ipaddress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.geo import EARTH_RADIUS_KM, haversine
from tallyhouse.functions.ip import ipv4_block, ipv4_is_valid, ipv4_to_long
from tallyhouse.operators.range_join import range_join
from tallyhouse.plans.gamelog import RAW_LOGS_CTE, ingest_game_logs
from tallyhouse.plans.trails import haversine_sql
from tallyhouse.session import new_work_dir, read_table


def address_profile(raw_logs: DataFrame) -> DataFrame:
    """Each distinct logged address: validity, family (4), integer value and /16 block."""
    addrs = raw_logs.where(F.col("ip_address").isNotNull()).select("ip_address").distinct()
    value = ipv4_to_long(F.col("ip_address"))
    return addrs.select(
        "ip_address",
        ipv4_is_valid(F.col("ip_address")).alias("is_valid"),
        F.when(value.isNotNull(), F.lit(4)).alias("family"),
        value.alias("ipv4_int"),
        ipv4_block(value).alias("join_key"),
    )


def address_locations(profile: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Range, place and zone of each valid address; NULLs when no range holds it."""
    ranges = ip_locations.select(
        F.col("start_ip_int").alias("_start"), F.col("end_ip_int").alias("_end"),
        "start_ip", "end_ip", "city", "region", "country", "timezone")
    valid = profile.where(F.col("is_valid")).select("ip_address", "ipv4_int")
    return range_join(valid, "ipv4_int", ranges, "_start", "_end", how="left").select(
        "ip_address", "start_ip", "end_ip", "city", "region", "country", "timezone")


def store_ranges(ip_locations: DataFrame, path: str, rows_per_page: int = 1000) -> str:
    """Store ranges in the order of their start, in small pages, so that a search for one address reads few of them."""
    (ip_locations.repartitionByRange("start_ip_int").sortWithinPartitions("start_ip_int")
     .write.option("parquet.page.row.count.limit", rows_per_page).parquet(path))
    return path


def ranges_holding(ranges: DataFrame, address: str) -> DataFrame:
    """The ranges that hold one IPv4 address. Both bounds are compared in the scan."""
    value = int(ipaddress.IPv4Address(address))
    return ranges.where((F.col("start_ip_int") <= value) & (F.col("end_ip_int") >= value))


def ranges_per_city(ip_locations: DataFrame) -> DataFrame:
    """Number of range rows per (city, region, country), largest first."""
    return ip_locations.groupBy("city", "region", "country").agg(F.count(F.lit(1)).alias("range_count")) \
        .orderBy(F.col("range_count").desc())


def nearest_ranges(ip_locations: DataFrame, lat: float, lng: float, k: int) -> DataFrame:
    """The k ranges whose located point is nearest (lat, lng); ties by start address."""
    d = haversine(F.lit(lat), F.lit(lng), F.col("lat"), F.col("lng"), EARTH_RADIUS_KM)
    return ip_locations.select(d.alias("distance_km"), "start_ip_int", "start_ip", "end_ip", "city", "region",
                               "country", "postal", "timezone") \
        .orderBy("distance_km", "start_ip_int").limit(k).drop("start_ip_int")


# ---------------------------------------------------------------- queries

def ip_address_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_profile(ingest_game_logs(read_table(spark, tables_dir, "game_log_records")))


def ip_address_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_locations(ip_address_profile(spark, tables_dir), read_table(spark, tables_dir, "ip_locations"))


def busiest_address_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of the valid address with the most log rows, smallest address first, looked up in stored ranges."""
    logs = ingest_game_logs(read_table(spark, tables_dir, "game_log_records")).where(ipv4_is_valid(F.col("ip_address")))
    address = F.col("ip_address")
    first = logs.groupBy(address).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), ipv4_to_long(address), address).first()
    ranges = spark.read.parquet(store_ranges(read_table(spark, tables_dir, "ip_locations"), f"{new_work_dir(spark, 'ip-ranges')}/ranges"))
    # Leading zeros are decimal here, but not allowed by the parser of single addresses.
    found = ranges.limit(0) if first is None else ranges_holding(ranges, ".".join(str(int(part)) for part in first.ip_address.split(".")))
    return found.select(F.lit(first and first.ip_address).cast("string").alias("ip_address"), "city", "region", "country", "lat", "lng", "postal", "timezone")


def ip_ranges_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranges_per_city(read_table(spark, tables_dir, "ip_locations"))


def nearest_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_ranges(read_table(spark, tables_dir, "ip_locations"), lat=42.556, lng=-87.8705, k=10)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

_PROFILE_CTE = RAW_LOGS_CTE + r""",
addrs AS (SELECT DISTINCT ip_address FROM raw_logs WHERE ip_address IS NOT NULL),
parts AS (
    SELECT ip_address, [try_cast(split_part(ip_address, '.', i) AS BIGINT) FOR i IN range(1, 5)] AS p,
           [length(ltrim(split_part(ip_address, '.', i), '0')) FOR i IN range(1, 5)] AS w
    FROM addrs
),
profile AS (
    SELECT ip_address,
           coalesce(regexp_matches(ip_address, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
                    AND list_max(w) <= 3 AND list_max(p) <= 255, false) AS is_valid,
           p
    FROM parts
),
valued AS (
    SELECT ip_address, is_valid,
           CASE WHEN is_valid THEN 4 END AS family,
           CASE WHEN is_valid THEN p[1] * 16777216 + p[2] * 65536 + p[3] * 256 + p[4] END AS ipv4_int
    FROM profile
)"""

ADDRESS_PROFILE_SQL = "WITH " + _PROFILE_CTE + """
SELECT ip_address, is_valid, family::INTEGER AS family, ipv4_int::BIGINT AS ipv4_int,
       (ipv4_int // 65536 * 65536)::BIGINT AS join_key
FROM valued"""

ADDRESS_LOCATIONS_SQL = "WITH " + _PROFILE_CTE + """
SELECT v.ip_address, l.start_ip, l.end_ip, l.city, l.region, l.country, l.timezone
FROM valued v LEFT JOIN ip_locations l ON v.ipv4_int BETWEEN l.start_ip_int AND l.end_ip_int
WHERE v.is_valid"""

BUSIEST_ADDRESS_SQL = "WITH " + _PROFILE_CTE + """,
busiest AS (SELECT ip_address, ipv4_int FROM valued JOIN raw_logs USING (ip_address) WHERE is_valid
            GROUP BY ALL ORDER BY count(*) DESC, ipv4_int, ip_address LIMIT 1)
SELECT ip_address, city, region, country, lat, lng, postal, timezone
FROM busiest JOIN ip_locations ON ipv4_int BETWEEN start_ip_int AND end_ip_int"""

RANGES_PER_CITY_SQL = """
SELECT city, region, country, count(*) AS range_count FROM ip_locations GROUP BY city, region, country"""

NEAREST_RANGES_SQL = """
SELECT distance_km, start_ip, end_ip, city, region, country, postal, timezone FROM (
    SELECT *, """ + haversine_sql("42.556", "-87.8705", "lat", "lng", "6371.0088") + """ AS distance_km
    FROM ip_locations)
ORDER BY distance_km, start_ip_int LIMIT 10"""
