"""Staged delimited files: listings, name patterns and fields split by position.

A staged file is seen through two tables: its listing (path, size, modification
time) and its lines (path, line number, text). Fields are split with one linear
regular expression: a field goes on to the next separator outside double quotes,
wherever in the field the quotes stand. A quote that never closes is ordinary text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def field_pattern(sep: str = ";", quote: str | None = '"') -> str:
    """Regex whose group 1 is one field, when run over the line plus a trailing separator."""
    s = re.escape(sep)
    if not quote:
        return f"([^{s}]*){s}"
    q = re.escape(quote)
    return f"((?:[^{q}{s}]++|{q}[^{q}]*+{q}|{q})*+){s}"


def split_fields(line: Column, sep: str = ";", quote: str | None = '"', trim: bool = False) -> Column:
    """Fields of a delimited line, separators inside quotes kept, enclosing quotes removed.

    An empty line has one empty field. `trim` removes spaces around fields, outside their
    quotes. `quote=None` turns quoting off, so quote characters are ordinary text.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(field_pattern(sep, quote)), 1)
    raw = F.transform(raw, lambda field: F.trim(field)) if trim else raw
    if not quote:
        return raw
    q = re.escape(quote)
    return F.transform(raw, lambda f: F.regexp_replace(f, f"(?s)^{q}(.*){q}\\z", "$1"))


def positional_columns(fields: Column, n: int, prefix: str = "c") -> list[Column]:
    """`prefix1`..`prefixN` from a field array; a field past the end is NULL."""
    return [F.try_element_at(fields, F.lit(i)).alias(f"{prefix}{i}") for i in range(1, n + 1)]


def select_files(listing: DataFrame, suffix: str | None = None, pattern: str | None = None,
                 names: list[str] | None = None) -> DataFrame:
    """Files chosen by path suffix, a whole-path regular expression, or a list of paths."""
    out = listing
    if suffix is not None:
        out = out.where(F.col("relative_path").endswith(suffix))
    if pattern is not None:
        out = out.where(F.col("relative_path").rlike(f"^(?:{pattern})\\z"))
    if names is not None:
        out = out.where(F.col("relative_path").isin(names))
    return out


def lines_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the chosen files (the file listing is far smaller than the lines)."""
    return lines.join(files.select("relative_path"), "relative_path", "left_semi")


def file_listing(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Directory table: one row per file, with its name and line count (0 when empty)."""
    counts = lines.groupBy("relative_path").agg(F.count(F.lit(1)).alias("line_count"))
    return files.join(counts, "relative_path", "left").select(
        "relative_path",
        F.substring_index(F.col("relative_path"), "/", -1).alias("file_name"),
        "size_bytes", "last_modified",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )


def positional_scan(files: DataFrame, lines: DataFrame, n: int = 6, sep: str = ";") -> DataFrame:
    """Query staged files in place as text columns c1..cN, header lines included."""
    chosen = lines_of(files, lines)
    fields = split_fields(F.col("line"), sep)
    return chosen.select("relative_path", "line_no", *positional_columns(fields, n))
