"""Rows kept or dropped because a match exists in another table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shared_root

# Lists of at most this many keys are sent to every task.
SMALL_LIST = 1_000_000


def where_any_exists(df: DataFrame, keys: Sequence[str], *others: DataFrame) -> DataFrame:
    """Rows of `df` whose `keys` occur together in at least one of `others`.

    Each table marks the rows by an existence join, so a row appears as often as in `df`, however
    many matches it has and in however many tables. Null keys match nothing.
    """
    def found(other: DataFrame):
        return other.where(reduce(and_, [F.col(key) == F.col(f"_kept.{key}").outer() for key in keys])).exists()

    return df.alias("_kept").where(reduce(or_, map(found, others)))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """`keys`, marked for broadcast if a count finds them few, so the table they are joined to needs no shuffle.

    Spark's own estimate for a list drawn from a large table is the table's size. A long list is left to Spark.
    The list is stored, as working it out for the count and again for each join would read that table each time.
    """
    shared_root(keys.sparkSession)  # makes sure a checkpoint folder is known
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.limit(SMALL_LIST + 1).count() <= SMALL_LIST else keys
