"""Connected components of a graph held in a DataFrame, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import new_work_dir


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the shared work folder and read again, so that loops don't grow its plan."""
    path = new_work_dir(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Component of every node in `links` (a, b): rows (node, root), one root node per component.

    In every turn each node joins the neighbour, or itself, that comes first; links between joined
    nodes vanish. The first turn orders nodes by themselves, which ends stars around their smallest
    node; later turns draw an order by hash, so that chains shrink by a constant share. No node's
    links are gathered in one place, and the driver only learns whether links are left.
    """
    links = stored(links.where("a <> b").distinct())
    places = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().select("node", F.col("node").alias("root"))
    turn = 0
    while not links.isEmpty():
        draw = F.xxhash64 if turn else lambda node, _: F.lit(0)
        order = lambda name: F.struct(draw(F.col(name), F.lit(turn)).alias("order"), F.col(name).alias("node"))
        both = links.select("a", "b").union(links.select("b", "a"))
        joined = stored(both.groupBy("a").agg(F.min(order("b")).alias("first"))
                        .select("a", F.least("first", order("a")).getField("node").alias("to")))
        places = places.join(joined, places["root"] == joined["a"], "left").select("node", F.coalesce("to", "root").alias("root"))
        other = joined.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        links = stored(links.join(joined, "a").join(other, "b").select(F.col("to").alias("a"), F.col("b_to").alias("b"))
                       .where("a <> b").distinct())
        turn += 1
    return stored(places)
