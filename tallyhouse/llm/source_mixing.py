"""Mix sources to target weights: exact block quotas dealt to output shards by a splitting tree.

Every source is cut into blocks by a hash of its documents' ids, and a permutation puts its blocks
in drawing order. A target says how many words the mix takes from a source: whole passes over its
blocks, and then blocks in drawing order until the rest is filled. These exact numbers of blocks are
split between two halves of the output shards by a multivariate hypergeometric draw, each half again,
down to single shards. The draws follow from the seed and the node, so every task finds any shard's
blocks on its own. A shard's documents are then shuffled within the shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import shared_root

BLOCKS_IN_GROUP = 1024
STARTS = 50


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null; words lie between spaces and ASCII controls tab to return."""
    filled = F.coalesce(text, F.lit(""))
    return (F.size(F.split(filled, r"[ \t-\r]+", -1)) - filled.rlike(r"^([ \t-\r]|\z)").cast("int")
            - filled.rlike(r"[ \t-\r]\z").cast("int")).cast("long")


def fill_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of sizes by weight, no target above `most` times its size; what is cut off is reshared."""
    targets, free, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] > most * sizes[i] * total]
        if not over or not total:
            for i in free:
                targets[i] = left * weights[i] / total if total else 0.0
            break
        for i in over:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in over)
        free = [i for i in free if i not in set(over)]
    return targets


def shard_blocks(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every source in one shard: a walk down the splitting tree."""
    first, held, low, high = np.zeros(len(quotas), np.int64), quotas.astype(np.int64), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        count = int(held.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(held, count, method="marginals")
        if shard < middle:
            held, high = left, middle
        else:
            first, held, low = first + left, held - left, middle
    return first, held


def _fill(rest: pd.DataFrame) -> pd.DataFrame:
    """Of one group of blocks, those that fill best what is left to take.

    Blocks are taken in drawing order where they still fit, from several starting places.
    """
    rest = rest.sort_values("place")
    words, space = rest["words"].to_numpy(), float(rest["space"].iloc[0])
    best, least = np.zeros(0, np.int64), space
    for start in np.unique(np.linspace(0, len(words), STARTS, endpoint=False).astype(int)):
        left, taken = space, []
        for number in np.roll(np.arange(len(words)), -start):
            if words[number] <= left:
                left -= words[number]
                taken.append(number)
        if left < least or not len(best):
            best, least = np.array(taken, np.int64), left
    chosen = rest.iloc[np.sort(best)]
    return pd.DataFrame({"s": chosen["s"], "block": chosen["block"], "draw": chosen["blocks_before"] + np.arange(len(chosen))})


def mix(docs: DataFrame, weights: Callable[[list[str | None]], Sequence[float]], doc_id: str = "doc_id", source: str = "source",
        text: str = "text", most: float = 3, shard_words: int = 2_000_000, block_words: int = 32_768, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The mixed corpus, and the table of sources it follows.

    `weights` gets the sources in code point order, null last, and returns their weights. The first
    result has the columns of `docs`, a row for every time a document is taken (never more than
    `most`, a whole number), and is laid out by shard and shuffled within it. The second has source,
    source_size and target in words. Null and empty texts have no words and come along with their
    block; repeated rows are taken alike; an empty table gives an empty mix. Reruns agree.
    """
    spark = docs.sparkSession
    shared_root(spark)  # makes sure that a checkpoint folder is known
    named = F.when(F.col(source).isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col(source).cast("string")))
    sized = docs.select(named.alias("name"), F.xxhash64(F.col(doc_id), F.lit(seed)).alias("hash"), word_count(F.col(text)).alias("words")).checkpoint()
    # One row per source: as many as there are weights to set.
    found = sorted(sized.groupBy("name").agg(F.sum("words").alias("size")).collect(), key=lambda row: (row.name == "-", row.name))
    sizes = [row["size"] for row in found]
    names = [None if row["name"] == "-" else row["name"][1:] for row in found]
    targets = fill_targets(sizes, weights(names), most)
    rng, rows = np.random.default_rng(seed), []
    for number, (row, size, target) in enumerate(zip(found, sizes, targets)):
        blocks = max(BLOCKS_IN_GROUP, math.ceil(size / block_words))
        step = next(x for x in rng.integers(1, blocks, 1000).tolist() if math.gcd(x, blocks) == 1)
        passes = min(int(target // size), int(most)) if size else 0
        rows.append((row["name"], number, blocks, step, passes, float(target - passes * size), size, float(target)))
    table = spark.createDataFrame(rows, "name string, s int, blocks long, step long, passes int, space double, size long, target double")
    report = table.select(F.when(F.col("name") != "-", F.expr("substring(name, 2)")).alias("source"), F.col("size").alias("source_size"), "target")

    block = F.pmod("hash", "blocks").alias("block")
    cut = (sized.join(table.select("name", "s", "blocks", "step"), "name").select("s", "blocks", "step", block, "words")
           .groupBy("s", "block", "blocks", "step").agg(F.sum("words").alias("words"))
           .withColumn("place", F.expr("block * step % blocks")).withColumn("group", F.expr(f"place div {BLOCKS_IN_GROUP}")))
    before = Window.partitionBy("s").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = (cut.groupBy("s", "group").agg(F.sum("words").alias("held"), F.count(F.lit(1)).alias("n"))
              .withColumn("words_before", F.coalesce(F.sum("held").over(before), F.lit(0)))
              .withColumn("blocks_before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    within = Window.partitionBy("s", "group").orderBy("place")
    ordered = (cut.join(groups, ["s", "group"]).join(table.select("s", "passes", F.col("space").alias("rest")), "s")
               .withColumn("number", F.col("blocks_before") + F.row_number().over(within) - 1)
               .withColumn("space", F.col("rest") - F.col("words_before"))).checkpoint()
    whole = ordered.where("held <= space").select("s", "block", F.col("number").alias("draw"))
    last = ordered.where("held > space AND space > 0").select("s", "block", "place", "words", "space", "blocks_before")
    part = whole.unionByName(last.groupBy("s").applyInPandas(_fill, "s int, block long, draw long")).checkpoint()

    present = {row.s: row.n for row in ordered.groupBy("s").agg(F.count(F.lit(1)).alias("n")).collect()}
    partial = {row.s: row.n for row in part.groupBy("s").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = np.array([partial.get(number, 0) + row[4] * present.get(number, 0) for number, row in enumerate(rows)], np.int64)
    counts = spark.createDataFrame([(n, partial.get(n, 0), present.get(n, 0)) for n in range(len(rows))], "s int, taken long, present long")
    again = (ordered.join(counts, "s").where("passes > 0")
             .select("s", "block", F.explode(F.expr("transform(sequence(0, passes - 1), p -> taken + p * present + number)")).alias("draw")))
    shards = max(1, math.ceil(sum(targets) / shard_words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, held = shard_blocks(quotas, shards, int(shard), seed)
                yield pd.DataFrame({"s": np.arange(len(held)), "shard": shard, "first": first, "held": held})

    dealt = (spark.range(shards).mapInPandas(deal, "s int, shard long, first long, held long").where("held > 0")
             .select("s", "shard", F.explode(F.expr("sequence(first, first + held - 1)")).alias("draw")))
    draws = part.unionByName(again).join(dealt, ["s", "draw"])

    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")  # whatever its columns are called
    placed = (docs.select(row, named.alias("name"), F.xxhash64(F.col(doc_id), F.lit(seed)).alias("hash"))
              .join(table.select("name", "s", "blocks"), "name").select("row", "hash", "s", block))
    mixed = (placed.join(draws, ["s", "block"]).withColumn("turn", F.xxhash64("hash", "draw"))
             .repartition("shard").sortWithinPartitions("shard", "turn"))
    return mixed.select("row.*"), report


def document_shares(docs: DataFrame) -> DataFrame:
    """What a mix of all sources, weighted 1, 2, 3 in turn, takes of every document.

    Rows with the same id, or without one, lie in one block and are taken equally often.
    """
    mixed, sources = mix(docs.select("doc_id", "source", "text"), lambda names: [1 + n % 3 for n in range(len(names))])
    key = ["source", "doc_id"]
    drawn = mixed.select(*key, F.lit(1).alias("taken"), F.lit(0).alias("held"))
    times = (drawn.unionByName(docs.select(*key, F.lit(0).alias("taken"), F.lit(1).alias("held")))
             .groupBy(F.col("source").alias("_of"), F.col("doc_id").alias("_id")).agg(F.expr("sum(taken) div sum(held)").alias("_times")))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .join(times, F.col("source").eqNullSafe(F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_id")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("_times")).alias("taken")))
