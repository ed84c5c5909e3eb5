"""Date and time expressions: parsing loose ISO text, minute boundaries, compact text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, a space or 'T', time, and an optional fraction; nothing before or after.
ISO_WALL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"


def parse_wall_time(text: Column) -> Column:
    """Wall time (timestamp without zone) from ISO text; NULL for any other form."""
    return F.when(text.rlike(ISO_WALL_TIME), text.try_cast("timestamp_ntz"))


def minute_boundaries(start: Column, end: Column) -> Column:
    """Number of minute boundaries crossed going from `start` to `end`."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))


def compact_wall_time(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' plus '.fraction' with trailing zeros removed (none when zero)."""
    fraction = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(fraction == "", F.lit("")).otherwise(F.concat(F.lit("."), fraction)),
    )


def local_wall_time(utc_wall_time: Column, zone: Column) -> Column:
    """Wall time in `zone` of the instant whose UTC wall time is given (DST included)."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall_time)


# Date and time layouts accepted when a load states no format, tried in this order.
AUTO_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm", "yyyy-MM-dd", "yyyy/MM/dd HH:mm:ss", "yyyy/MM/dd", "MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy",
    "dd-MMM-yyyy", "d MMM yyyy",
)


def parse_any_wall_time(text: Column, formats=AUTO_TIMESTAMP_FORMATS) -> Column:
    """Wall time from text in any of the accepted layouts (first that fits); NULL otherwise."""
    trimmed = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(trimmed, F.lit(f)).cast("timestamp_ntz") for f in formats])
