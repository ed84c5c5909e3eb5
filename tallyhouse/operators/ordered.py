"""Successor of each row within a group, without putting a whole group in one task.

`Window.partitionBy(group).orderBy(...)` sends every row of a group to one task, so a
group that holds a third of the data becomes a third of the job on one core. Here the
rows are windowed inside small buckets (for example one gamer-hour, or 4,096 points of
one trail), which bounds the work of each window partition. Only the last row of a
bucket needs the first row of the next non-empty bucket; that comes from a window over
the per-bucket first rows, which are far fewer than the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, group: Sequence[str], bucket: Sequence[Column], order: Sequence[str],
              values: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add `prefix + v` for each value column: its value on the next row of the group.

    Rows are ordered within `group` by the `order` columns, ascending with NULLs first.
    `bucket` expressions must coarsen that order: every row of an earlier bucket sorts
    before every row of a later one. Without any, each group is ordered in one task, which
    is cheaper where all groups are small. The last row of a group gets NULLs.
    """
    group, order, values = list(group), list(order), list(values)
    if not bucket:
        # Sorted by a number first, as most comparisons then need not look at the text of the group.
        whole = Window.partitionBy(F.xxhash64(*group), *group).orderBy(*order)
        return df.select("*", *[F.lead(F.col(v)).over(whole).alias(prefix + v) for v in values])
    bucket_names = [f"_bucket{i}" for i in range(len(bucket))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(bucket, bucket_names)])
    inner = Window.partitionBy(*group, *bucket_names).orderBy(*order)
    tagged = tagged.select(
        "*",
        *[F.lead(F.col(v)).over(inner).alias(f"_in_{v}") for v in values],
        F.lead(F.lit(1)).over(inner).isNull().alias("_bucket_last"),
    )
    # First row of every bucket, then the first row of the following bucket.
    firsts = tagged.groupBy(*group, *bucket_names).agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values])).alias("_first"))
    outer = Window.partitionBy(*group).orderBy(*bucket_names)
    bridges = firsts.select(
        *[F.col(c).alias(f"_b_{c}") for c in group + bucket_names],
        F.lead(F.col("_first")).over(outer).alias("_next_first"),
    )
    cond = None
    for c in group + bucket_names:
        term = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        cond = term if cond is None else cond & term
    joined = tagged.join(bridges, cond, "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col("_bucket_last"), F.col("_next_first")[f"_v_{v}"]).otherwise(F.col(f"_in_{v}")).alias(prefix + v)
            for v in values
        ],
    )
