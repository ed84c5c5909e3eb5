"""Join points to the non-overlapping range that holds them, through an equality key.

A plain `value BETWEEN start AND end` join has no equality key, so Spark can only run
it as a nested loop. Here every range is copied into each fixed-width bucket it
touches (a range over three /16 blocks gives three rows), points get the bucket of
their value, and the join is an equi-join on the bucket followed by the exact range
test. Wide ranges are therefore never missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def bucket_ranges(ranges: DataFrame, start: str, end: str, bits: int) -> DataFrame:
    """One row per (range, bucket touched); bucket = value >> bits."""
    return ranges.withColumn(
        "_range_bucket",
        F.explode(F.sequence(F.shiftright(F.col(start), bits), F.shiftright(F.col(end), bits))),
    )


def range_join(points: DataFrame, value: Column | str, ranges: DataFrame, start: str, end: str,
               how: str = "inner", bits: int = 16) -> DataFrame:
    """Attach to each point the columns of the range with start <= value <= end.

    `how` is "inner" (points outside every range drop out) or "left" (they keep NULL
    range columns). The bucketed range side is broadcast when its row count is
    proven small; otherwise both sides shuffle on the bucket and AQE splits skew.
    Range column names must not clash with point column names.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    pts = points.withColumn("_point_value", value_col).withColumn(
        "_point_bucket", F.shiftright(F.col("_point_value"), bits))
    rng = bucket_ranges(ranges, start, end, bits)
    cond = (
        (F.col("_point_bucket") == F.col("_range_bucket"))
        & (F.col("_point_value") >= F.col(start))
        & (F.col("_point_value") <= F.col(end))
    )
    return pts.join(rng, cond, how).drop("_point_value", "_point_bucket", "_range_bucket")
