"""Table changes as functions from DataFrames to DataFrames.

Plain Parquet tables cannot be updated in place, so each change computes the rows to
append or the next version of a table; the caller writes that to a new folder. No
change ever overwrites the folder it reads from.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.existence import broadcast_if_small


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def first_per_key(source: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """One row per distinct key: the row with the smallest `prefer` columns.

    Expressed as a min over a struct, so copies of a hot key are folded map-side
    before the shuffle instead of being sorted together in one window task.
    """
    keys, prefer = list(keys), list(prefer)
    rest = [c for c in source.columns if c not in keys and c not in prefer]
    picked = source.groupBy(*keys).agg(F.min(F.struct(*prefer, *rest)).alias("_pick"))
    return picked.select(*[F.col(c) for c in keys], *[F.col("_pick")[c].alias(c) for c in prefer + rest]) \
        .select(*source.columns)


def merge_insert(target: DataFrame, source: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """Rows that an insert-only MERGE on `keys` appends to `target`.

    Keys compare with plain equality, so a source row with a NULL key part never
    matches and is inserted as it is. Among source rows sharing a complete key, the
    one with the smallest `prefer` columns is inserted, once. A rerun with the same
    source therefore inserts nothing with a complete key.

    Both tables are read several times, so they should be stored. Keys that occur once
    in both together, as most do, are found by their hash; their rows are neither sorted
    nor shuffled.
    """
    keys = list(keys)
    key = F.when(_all_present(keys), F.xxhash64(*keys)).alias("_key")
    repeated = source.select(key).unionByName(target.select(key)).where(F.col("_key").isNotNull()) \
        .groupBy("_key").count().where(F.col("count") > 1).select("_key")
    repeated = broadcast_if_small(repeated)
    keyed = source.select("*", key)
    alone = keyed.join(repeated, "_key", "left_anti").drop("_key")
    candidates = first_per_key(keyed.join(repeated, "_key", "left_semi").drop("_key"), keys, prefer)
    existing = target.select(*keys, key).join(repeated, "_key", "left_semi").drop("_key")
    return alone.unionByName(candidates.join(existing, keys, "left_anti"))


def merge_update(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 assignments: Mapping[str, Column], prefer: Sequence[str]) -> DataFrame:
    """Next version of `target` after `MERGE ... WHEN MATCHED THEN UPDATE`.

    `assignments` maps target columns to expressions over the source columns, which
    are visible as `src_<name>`. Target rows with no match stay as they are. When
    several source rows match one target row, the one with the smallest `prefer`
    columns is used, so the result does not depend on the source order. Only target rows
    whose key has the hash of a source key are joined; the others are passed on as read.
    """
    keys = list(keys)
    src = first_per_key(source.where(_all_present(keys)), keys, prefer)
    src = src.select(*[F.col(c).alias(f"src_{c}") for c in src.columns], F.lit(True).alias("_matched"))
    cond = None
    for k in keys:
        term = F.col(k) == F.col(f"src_{k}")
        cond = term if cond is None else cond & term
    key = F.when(_all_present(keys), F.xxhash64(*keys)).alias("_key")
    named = broadcast_if_small(source.select(key).where(F.col("_key").isNotNull()))
    keyed = target.select("*", key)
    joined = keyed.join(named, "_key", "left_semi").join(src, cond, "left")
    return keyed.join(named, "_key", "left_anti").drop("_key").unionByName(joined.select(*[
        F.when(F.col("_matched"), assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in target.columns
    ]))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows that survive `DELETE ... WHERE condition`; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def update_where(df: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None) -> DataFrame:
    """`UPDATE ... SET ... WHERE`: every assignment sees the old values of the row."""
    hit = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns
    ])
