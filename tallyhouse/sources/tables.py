"""Stored tables: write, append, snapshot and existence checks over Parquet folders."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write `df` as a Parquet table at `path`; returns the path."""
    df.write.mode(mode).parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Append the rows of `df` to the table at `path` (created when missing)."""
    df.write.mode("append").parquet(path)
    return path


def declare_table(spark: SparkSession, path: str, columns: str) -> str:
    """Declare a Parquet table at `path`; `columns` are SQL column definitions, defaults included. Returns its name."""
    name = f"stored_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")
    return name


def insert_columns(table: str, rows: DataFrame, columns: Mapping[str, str]) -> None:
    """Append `rows` to a declared table. `columns` maps the columns to fill to SQL expressions over `rows`.

    They are matched by name, in any order; each value must fit its column's type. Columns that aren't named get
    their declared default, which is worked out once for all rows, or null.
    """
    view = f"rows_{uuid.uuid4().hex}"
    rows.select(*[F.expr(expression).alias(name) for name, expression in columns.items()]).createOrReplaceTempView(view)
    names = ", ".join(f"`{name}`" for name in columns)
    try:
        rows.sparkSession.sql(f"INSERT INTO {table} ({names}) SELECT {names} FROM {view}")
    finally:
        rows.sparkSession.catalog.dropTempView(view)


def snapshot_table(spark: SparkSession, source_path: str, backup_path: str) -> str:
    """Independent copy of a table: a distributed read and write, never a move."""
    spark.read.parquet(source_path).write.mode("errorifexists").parquet(backup_path)
    return backup_path


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None when it does not exist or cannot be read."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the files now, so a missing table is seen here
        return df
    except AnalysisException:
        return None


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    """An empty DataFrame with the schema of `df`."""
    return spark.createDataFrame([], df.schema)
