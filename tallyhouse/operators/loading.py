"""Checking staged lines against a target layout, and the load error policies.

Every data line is split by position and checked in one projection: the field count,
then each field in order. `error` names the first failing check and is NULL for a
good line. The policies are filters over that result, using one per-file tally, so
no line is read twice and nothing but file names and counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.staged import split_fields

# An optional sign and digits, after spaces are trimmed.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class Field:
    """One positional column of a staged file."""

    name: str
    kind: str = "text"  # "text" or "integer"
    required: bool = False  # text must be non-empty
    max_length: int | None = None  # text longer than this is an error (or cut)


# Layout of the staged order exports: order_id;amount;profit;quantity;category;subcategory
ORDER_EXPORT_FIELDS = (
    Field("order_id", required=True),
    Field("amount", "integer"),
    Field("profit", "integer"),
    Field("quantity", "integer"),
    Field("category", max_length=30),
    Field("subcategory", max_length=30),
)

LINE_KEY = ["relative_path", "line_no"]


class LoadAborted(RuntimeError):
    """Raised by the abort policy, or by a dry run, when a checked line is bad."""


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i + 1))


def check_lines(lines: DataFrame, layout: Sequence[Field] = ORDER_EXPORT_FIELDS, sep: str = ";",
                cut_to_width: dict[str, int] | None = None) -> DataFrame:
    """Typed columns and an `error` text (NULL when good) for every data line.

    `cut_to_width` turns length checks off for the named text fields and keeps their
    first N characters instead.
    """
    cut_to_width = cut_to_width or {}
    fields = split_fields(F.col("line"), sep)
    n = len(layout)
    checks = [F.when(F.size(fields) != n, F.format_string(f"expected {n} fields, found %d", F.size(fields)))]
    typed = []
    for i, spec in enumerate(layout):
        raw = _field(fields, i)
        if spec.kind == "integer":
            text = F.trim(raw)
            value = text.try_cast("bigint")
            checks.append(F.when(~text.rlike(INTEGER_TEXT) | value.isNull(),
                                 F.format_string(f"{spec.name} '%s' is not an integer", raw)))
            typed.append(value.alias(spec.name))
        else:
            if spec.required:
                checks.append(F.when(F.length(raw) == 0, F.lit(f"{spec.name} is empty")))
            if spec.name in cut_to_width:
                typed.append(F.substring(raw, 1, cut_to_width[spec.name]).alias(spec.name))
            else:
                if spec.max_length is not None:
                    checks.append(F.when(F.length(raw) > spec.max_length,
                                         F.lit(f"{spec.name} longer than {spec.max_length} characters")))
                typed.append(raw.alias(spec.name))
    # The field count is checked first; per-field checks only speak for well-formed lines.
    error = F.when(F.size(fields) != n, checks[0]).otherwise(F.coalesce(*checks[1:]))
    return lines.select(*LINE_KEY, "line", *typed, error.alias("error"))


def data_lines(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Lines after each file's header."""
    return lines.where(F.col("line_no") > header_lines)


def good_rows(checked: DataFrame, layout: Sequence[Field] = ORDER_EXPORT_FIELDS) -> DataFrame:
    return checked.where(F.col("error").isNull()).select(*LINE_KEY, *[f.name for f in layout])


def file_tallies(checked: DataFrame) -> DataFrame:
    """Per file: data lines parsed, good lines and bad lines."""
    return checked.groupBy("relative_path").agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count(F.when(F.col("error").isNull(), 1)).alias("rows_loaded"),
        F.count("error").alias("error_count"),
    )


def _skip_files(checked: DataFrame, layout: Sequence[Field], skip: Column) -> DataFrame:
    skipped = file_tallies(checked).where(skip).select("relative_path")
    return good_rows(checked, layout).join(skipped, "relative_path", "left_anti")


def load_continue(checked: DataFrame, layout: Sequence[Field] = ORDER_EXPORT_FIELDS) -> DataFrame:
    """Load every good line and skip bad ones."""
    return good_rows(checked, layout)


def load_skip_file(checked: DataFrame, layout: Sequence[Field] = ORDER_EXPORT_FIELDS, max_errors: int = 1) -> DataFrame:
    """Skip a whole file once its bad lines reach `max_errors`; other files load their good lines."""
    return _skip_files(checked, layout, F.col("error_count") >= max_errors)


def load_skip_file_percent(checked: DataFrame, pct: float, layout: Sequence[Field] = ORDER_EXPORT_FIELDS) -> DataFrame:
    """Skip a whole file when 100 * bad lines > pct * data lines."""
    return _skip_files(checked, layout, F.col("error_count") * 100 > F.lit(pct) * F.col("rows_parsed"))


def first_bad_line(checked: DataFrame):
    """(relative_path, line_no, error) of the first bad line in path and line order, or None."""
    row = checked.where(F.col("error").isNotNull()).agg(
        F.min(F.struct(*LINE_KEY, "error")).alias("first")).collect()[0]["first"]
    return None if row is None else (row["relative_path"], row["line_no"], row["error"])


def load_abort(checked: DataFrame, layout: Sequence[Field] = ORDER_EXPORT_FIELDS) -> DataFrame:
    """All lines, or LoadAborted naming the first bad line; checked before anything is written."""
    bad = first_bad_line(checked)
    if bad is not None:
        raise LoadAborted(f"load aborted: bad line {bad[1]} of {bad[0]}: {bad[2]}")
    return good_rows(checked, layout)


def validation_errors(checked: DataFrame) -> DataFrame:
    """Dry run: every bad line as it was stored, with the first failing check."""
    return checked.where(F.col("error").isNotNull()).select(
        *LINE_KEY, F.col("line").alias("rejected_record"), "error")


def validate_first_rows(lines: DataFrame, n: int, layout: Sequence[Field] = ORDER_EXPORT_FIELDS) -> DataFrame:
    """Dry run: the first `n` data lines in path and line order, typed, or LoadAborted if one is bad. Only these are parsed."""
    found = lines.select(*LINE_KEY, "line").orderBy(*LINE_KEY).limit(n).collect()  # at most n rows
    checked = check_lines(lines.sparkSession.createDataFrame(found, lines.select(*LINE_KEY, "line").schema), layout)
    bad = first_bad_line(checked)
    if bad is not None:
        raise LoadAborted(f"validation failed: line {bad[1]} of {bad[0]}: {bad[2]}")
    return good_rows(checked, layout)


def split_rejected(rejects: DataFrame, n: int = 6, sep: str = ";") -> DataFrame:
    """Rejected lines cut on every separator (quotes not special) into f1..fN; '' past the end."""
    return rejects.select(*LINE_KEY, *[
        F.split_part(F.col("rejected_record"), F.lit(sep), F.lit(i)).alias(f"f{i}") for i in range(1, n + 1)])


def failed_file_report(checked: DataFrame) -> DataFrame:
    """Per-file outcome of a skip-bad-lines load, for files that had bad lines only."""
    return file_tallies(checked).where(F.col("error_count") > 0).select(
        "relative_path", "rows_parsed", "rows_loaded", "error_count",
        F.when(F.col("rows_loaded") > 0, "PARTIALLY_LOADED").otherwise("LOAD_FAILED").alias("status"))


def load_status(rows_loaded: Column, error_count: Column) -> Column:
    return F.when(error_count == 0, "LOADED").when(rows_loaded > 0, "PARTIALLY_LOADED").otherwise("LOAD_FAILED")
