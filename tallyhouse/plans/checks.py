"""Data checks: table inventory with row counts, and order-free column fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import table_path
from tallyhouse.sources.tables import try_read

# Tables the warehouse is expected to hold, plus one archive that was never created.
EXPECTED_TABLES = ("game_log_records", "ip_locations", "daypart_hours", "trail_points", "trail_features", "places",
                   "landed_files", "landed_lines", "load_history", "menu_items", "staff_profiles", "social_posts",
                   "orders_archive")
# Hex digits of the MD5 used per value; 15 digits (60 bits) keep every term inside a long.
FINGERPRINT_HEX_DIGITS = 15


def table_inventory(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> DataFrame:
    """Per expected name: whether the table can be read and its row count (NULL when absent).

    The counts of all present tables run as one job over a union of single-row aggregates.
    """
    parts = []
    for name in names:
        df = try_read(spark, table_path(tables_dir, name))
        if df is None:
            parts.append(spark.createDataFrame([(name, False, None)], "table_name string, present boolean, row_count bigint"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_hash(c: Column, digits: int = FINGERPRINT_HEX_DIGITS) -> Column:
    """First `digits` hex digits of the lower-case MD5 of the value's UTF-8 bytes, as an integer; 0 for NULL."""
    h = F.conv(F.substring(F.md5(c.cast("string")), 1, digits), 16, 10).cast("decimal(20,0)")
    return F.when(c.isNull(), F.lit(0).cast("decimal(20,0)")).otherwise(h)


def fingerprint(df: DataFrame, column: str, check_name: str) -> DataFrame:
    """One row: the sum of value hashes over all rows (order-free) and the row count."""
    return df.agg(F.sum(value_hash(F.col(column))).cast("decimal(38,0)").alias("fingerprint"),
                  F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit(check_name).alias("check_name"), "fingerprint", "row_count")


def check_fingerprint(df: DataFrame, column: str, check_name: str, expected) -> DataFrame:
    """Step, pass flag, actual and expected fingerprint, for a graded comparison."""
    return fingerprint(df, column, check_name).select(
        "check_name", (F.col("fingerprint") == F.lit(expected).cast("decimal(38,0)")).alias("passed"),
        F.col("fingerprint").alias("actual"), F.lit(expected).cast("decimal(38,0)").alias("expected"))


# ---------------------------------------------------------------- queries

def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_inventory(spark, tables_dir, EXPECTED_TABLES)


def column_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprint(spark.read.parquet(table_path(tables_dir, "places")), "name", "places_name")


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, true AS present, (SELECT count(*) FROM {n}) AS row_count" for n in EXPECTED_TABLES[:-1]]
    + ["SELECT 'orders_archive', false, NULL::BIGINT"])

COLUMN_FINGERPRINT_SQL = """
SELECT 'places_name' AS check_name,
       sum(CASE WHEN name IS NULL THEN 0 ELSE ('0x' || substr(md5(name), 1, 15))::BIGINT END)::DECIMAL(38, 0)
           AS fingerprint,
       count(*) AS row_count
FROM places"""
