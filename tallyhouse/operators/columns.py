"""Column changes of a stored table, as projections (ALTER TABLE ADD / DROP / DEFAULT)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_column(df: DataFrame, name: str, type_: str, default: object | Column | None = None) -> DataFrame:
    """Add `name`; existing rows get `default` (NULL when none is given)."""
    value = default if isinstance(default, Column) else F.lit(default)
    return df.withColumn(name, value.cast(type_))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns; the caller rewrites the table from the result."""
    return df.drop(*names)


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column], schema: Mapping[str, str]) -> DataFrame:
    """Project `df` onto `schema` (name -> type); columns it lacks take their default or NULL."""
    cols = []
    for name, type_ in schema.items():
        if name in df.columns:
            cols.append(F.col(name).cast(type_).alias(name))
        else:
            cols.append(defaults.get(name, F.lit(None)).cast(type_).alias(name))
    return df.select(*cols)
