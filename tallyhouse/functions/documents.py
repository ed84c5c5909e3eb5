"""JSON documents as VARIANT values: parse once, then read typed paths.

Paths are case-sensitive (`$.user.id`, `$.a[0].b`); a missing key, a JSON null or
a value of another type gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and digits: integer text accepted from a number or a string.
INTEGER_TEXT = r"^-?[0-9]+\z"


def parse(text: Column) -> Column:
    """Text to VARIANT; text that is not JSON gives NULL."""
    return F.try_parse_json(text)


def get(doc: Column, path: str, type_: str = "string") -> Column:
    """Value at `path` cast to `type_`, or NULL when absent or not castable."""
    return F.try_variant_get(doc, path, type_)


def get_integer(doc: Column, path: str) -> Column:
    """Whole number at `path`, written as a JSON number or as a string of digits."""
    text = get(doc, path, "string")
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def array_at(doc: Column, path: str) -> Column:
    """The array at `path` as array<variant>; NULL when absent or not an array."""
    return get(doc, path, "array<variant>")


def array_length(doc: Column, path: str) -> Column:
    """Number of elements of the array at `path`; NULL when absent or not an array."""
    return F.array_size(array_at(doc, path))


def row_as_document(*columns: str) -> Column:
    """The named columns of a row (all when none are named) as one VARIANT object."""
    cols = [F.col(c) for c in columns] if columns else [F.col("*")]
    return F.to_variant_object(F.struct(*cols))
