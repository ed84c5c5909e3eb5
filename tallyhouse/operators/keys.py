"""Dense surrogate keys, running totals over an order, and unique-key checks.

Dense numbering needs to know how many rows come before each row. Instead of a
global window (one task for the whole table), rows are numbered inside their
partition, partitions are counted (one small row each), and each partition's start
offset comes from a window over those few counts. The input is materialised first
with a reliable checkpoint so that partition numbers stay the same between the
count and the numbering, also when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import shared_root

_PART_BITS = 33  # monotonically_increasing_id keeps the row's index in the low 33 bits


def _stable(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)  # makes sure a checkpoint folder is known
    return df.checkpoint(eager=True)


def _with_partition_positions(df: DataFrame) -> DataFrame:
    mid = F.monotonically_increasing_id()
    return df.withColumn("_mid", mid).withColumn("_part", F.shiftright(F.col("_mid"), _PART_BITS)) \
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _PART_BITS) - 1)))


def assign_sequence(df: DataFrame, column: str, start: int = 1, step: int = 1) -> DataFrame:
    """Add `column` = start, start+step, ... over all rows, each value used once.

    Which row gets which value is not specified. A later load passes
    `start = high_water_mark + step` so keys never repeat across loads.
    """
    base = _stable(_with_partition_positions(df))
    sizes = base.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    joined = base.join(offsets, "_part")
    index = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos")
    return joined.select(*df.columns, (F.lit(start) + F.lit(step) * index).cast("bigint").alias(column))


def prefix_sums(df: DataFrame, order: Sequence[str], value: str, column: str = "sum_before") -> DataFrame:
    """Add `column`: the sum of `value` over all rows that come before this row in `order`.

    The rows are range-partitioned and sorted on `order`, materialised, then summed
    inside each partition; partition totals give each partition's offset.
    """
    order = list(order)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    base = _stable(_with_partition_positions(sorted_df))
    totals = base.groupBy("_part").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_part", F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_local", F.sum(value).over(within))
    joined = local.join(offsets, "_part")
    total_before = F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    return joined.select(*df.columns, total_before.cast("bigint").alias(column))


def global_rank(df: DataFrame, value: str, column: str = "rank") -> DataFrame:
    """Add `column`: 1 + the number of rows with a smaller `value` (ties share a rank).

    Rows are first counted per distinct value, so the ordering work runs over the
    distinct values, split across tasks by `prefix_sums`, never over one task.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    before = prefix_sums(counts, [value], "_n", column="_before")
    ranks = before.select(F.col(value).alias("_rank_value"), (F.col("_before") + 1).cast("int").alias(column))
    return df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"])).drop("_rank_value")


def duplicate_keys(df: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Key values held by two or more rows, with their row count as `copies`."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), *extra).where(F.col("copies") > 1)


class UniqueKeyViolation(ValueError):
    """Raised when a write would break a table's unique key."""


def write_with_unique_key(df: DataFrame, path: str, keys: Sequence[str]) -> str:
    """Write `df` to `path` only when no key value repeats; otherwise raise and write nothing."""
    dupes = duplicate_keys(df, keys).limit(5).collect()
    if dupes:
        raise UniqueKeyViolation(f"unique key {list(keys)} broken, e.g. {[tuple(r) for r in dupes]}")
    df.write.mode("errorifexists").parquet(path)
    return path
