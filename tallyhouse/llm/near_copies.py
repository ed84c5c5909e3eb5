"""Near copies: consistent weighted samples of TF-IDF word shingles, banded, then verified.

A text is the weighted set of its runs of five words. Improved consistent weighted sampling draws
shingles so that two texts draw the same one as often as their weighted Jaccard similarity says.
Each shingle competes in one of a fixed number of bins, so a text is read once for all its samples;
an empty bin borrows from another. Texts that agree on all samples of a band are candidates.

Few copies are compared with each other pair by pair: equal texts are one node, and in a bucket of
candidates every text is first compared with a leader, the text that shares buckets with most
others, as an original does with its edited copies. Further rounds take the next leaders for buckets
whose texts are not yet in one group. What is still apart then is compared pair by pair, in blocks
of limited size, so that no link between candidates is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import components, stored
from tallyhouse.llm.text_arrays import row_of_each, slices, split_words
from tallyhouse.session import shared_root

SHINGLE_WORDS = 5
FAMILIES = 2  # independent sets of bins
BINS = 64
BAND = 4  # samples that must agree
FEATURES = 1 << 14  # shingles are counted by this many hash values
PRIOR = 1000  # occurrences that every feature is credited with
BLOCK = 256  # texts of a bucket that are compared with as many others in one go
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = values + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(values: np.ndarray, salt: int) -> np.ndarray:
    return ((_mix(values, salt) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of five words, case aside; a shorter text is one run of all its words."""
    words, starts = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.dictionary_encode()
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(coded.dictionary))
    hashes = np.append(each[coded.indices.to_numpy()], np.zeros(SHINGLE_WORDS, np.uint64))
    lengths = np.diff(starts)
    rows = row_of_each(starts)
    last = np.maximum(starts[1:] - SHINGLE_WORDS, starts[:-1])[rows]
    at = np.flatnonzero(np.arange(len(rows)) <= last)
    rows = rows[at]
    out = np.zeros(len(at), np.uint64)
    for step in range(SHINGLE_WORDS):
        out = _mix(out ^ np.where(step < lengths[rows], hashes[at + step], np.uint64(0)), step)
    return rows, out


def weighted(texts: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and TF-IDF weight of every different shingle of every text."""
    rows, found = shingles(texts)
    _, first, times = np.unique(_mix(found ^ _mix(rows.astype(np.uint64), 1)), return_index=True, return_counts=True)
    rows, found = rows[first], found[first]
    return rows, found, (1 + np.log(times)) * rarity[(found % np.uint64(FEATURES)).astype(np.int64)]


def band_keys(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Keys of every text's bands; a text without words has zeros."""
    rows, found, weights = weighted(texts, rarity)
    count, keys = len(texts), []
    for family in range(FAMILIES):
        salt = 10 * (family + 1)
        place = rows * BINS + (_mix(found, salt) % np.uint64(BINS)).astype(np.int64)
        rate = -np.log(_uniform(found, salt + 1) * _uniform(found, salt + 2))
        scale = -np.log(_uniform(found, salt + 3) * _uniform(found, salt + 4))
        shift = _uniform(found, salt + 5)
        level = np.floor(np.log(weights) / rate + shift)
        rank = np.log(scale) - rate * (level - shift) - rate
        least = np.full(count * BINS, np.inf)
        np.minimum.at(least, place, rank)
        won = rank == least[place]
        drawn = np.zeros(count * BINS, np.uint64)
        drawn[place[won]] = _mix(found[won] ^ level[won].astype(np.int64).astype(np.uint64), salt + 6)
        drawn, filled = drawn.reshape(count, BINS), np.isfinite(least).reshape(count, BINS)
        source, turn = np.where(filled, np.arange(BINS), -1), 0
        some = filled.any(axis=1)
        while (source[some] < 0).any():
            turn += 1
            other = (_mix(np.arange(BINS, dtype=np.uint64), 1000 * salt + turn) % np.uint64(BINS)).astype(np.int64)
            source = np.where((source < 0) & filled[:, other], other, source)
        drawn = np.where(some[:, None], np.take_along_axis(drawn, np.maximum(source, 0), axis=1), np.uint64(0))
        for band in range(BINS // BAND):
            key = np.full(count, family * BINS + band, np.uint64)
            for column in range(band * BAND, (band + 1) * BAND):
                key = _mix(key ^ drawn[:, column], column)
            keys.append(np.where(some, key, np.uint64(0)))
    return np.stack(keys, axis=1).astype(np.int64)


def similarities(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    sides, totals = [], np.zeros(len(left))
    for texts in (left, right):
        rows, found, weights = weighted(texts, rarity)
        totals += np.bincount(rows, weights, len(left))
        sides.append((_mix(found ^ _mix(rows.astype(np.uint64), 1)), rows, weights))
    _, a, b = np.intersect1d(sides[0][0], sides[1][0], return_indices=True)
    shared = np.bincount(sides[0][1][a], np.minimum(sides[0][2][a], sides[1][2][b]), len(left))
    return shared / np.maximum(totals - shared, 1e-12)


def links_within(texts: pa.Array, roots: np.ndarray, blocks: np.ndarray, rarity: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts as similar as `similar` or more, which join all groups that such pairs connect.

    Texts with the same root are in one group already. With two blocks, pairs lie between them.
    """
    rows, found, weights = weighted(texts, rarity)
    order = np.argsort(rows, kind="stable")
    rows, weights = rows[order], weights[order]
    codes = np.unique(found[order], return_inverse=True)[1]
    totals = np.bincount(rows, weights, len(texts))
    starts = np.searchsorted(rows, np.arange(len(texts) + 1))
    across = blocks.min() != blocks.max()
    roots = np.unique(roots, return_inverse=True)[1]
    own, left, right = np.zeros(len(codes) and codes.max() + 1), [], []
    for one in np.flatnonzero(blocks == blocks.min()):
        others = roots != roots[one]
        if across:
            others &= blocks != blocks[one]
        if not others.any():
            continue
        mine = slice(starts[one], starts[one + 1])
        own[codes[mine]] = weights[mine]
        shared = np.bincount(rows, np.minimum(own[codes], weights), len(texts))
        own[codes[mine]] = 0
        close = np.flatnonzero(others & (shared >= similar * np.maximum(totals + totals[one] - shared, 1e-12)))
        # One link for each group that is joined; its texts have one root from then on.
        joined, first = np.unique(roots[close], return_index=True)
        left += [one] * len(first)
        right += close[first].tolist()
        roots[np.isin(roots, joined)] = roots[one]
    return np.array(left, np.int64), np.array(right, np.int64)


def _rarity(docs: DataFrame) -> np.ndarray:
    """Weight of every feature: minus the logarithm of its share of all shingles in the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for part in slices(batches, "text"):
            total += np.bincount((shingles(part.column("text"))[1] % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
        at = np.flatnonzero(total)
        yield pa.record_batch({"feature": pa.array(at, pa.int64()), "n": pa.array(total[at], pa.int64())})

    # One row per feature, a fixed number of them, whatever the corpus is.
    rows = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    counts = np.full(FEATURES, float(PRIOR))
    for row in rows:
        counts[row.feature] += row.n
    return -np.log(counts / counts.sum())


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similar: float = 0.8, rounds: int = 2) -> DataFrame:
    """One row per row of `docs`: doc_id, group_id, group_size, kept.

    A group is connected by links between texts whose weighted similarity is `similar` or more, and
    named by its smallest id, whose row is kept. Texts of fewer than five words are near copies when
    their words are the same. Null and empty texts are copies of each other. Rows that repeat the
    kept id are kept with it; an empty table gives an empty result; other columns are not read.
    """
    shared_root(docs.sparkSession)  # makes sure that a checkpoint folder is known
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(rows))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keys = band_keys(part.column("text"), rarity.value)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "node": pa.array([xxhash.xxh3_128_digest(x) for x in part.column("text").cast(pa.binary()).to_pylist()], pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel()))})

    kind = rows.schema["doc_id"].dataType.simpleString()
    sampled = rows.mapInArrow(sample, f"doc_id {kind}, node binary, bands array<bigint>").checkpoint()
    entries = sampled.groupBy("node").agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("band")).where("band <> 0")
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = entries.join(shared, "band").checkpoint()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield pa.record_batch({"text": part.column("text"), "node": pa.array(
                [xxhash.xxh3_128_digest(x) for x in part.column("text").cast(pa.binary()).to_pylist()], pa.binary())})

    # Texts of candidates only, each once.
    texts = (rows.select("text").mapInArrow(name, "text string, node binary").join(members.select("node").distinct(), "node", "left_semi")
             .groupBy("node").agg(F.first("text").alias("text"))).checkpoint()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "left_text"):
            close = similarities(part.column("left_text"), part.column("right_text"), rarity.value) >= similar
            yield part.select(["a", "b"]).filter(pa.array(close))

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        nodes = block.column("node").combine_chunks()
        roots = block.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
        left, right = links_within(block.column("text").combine_chunks(), roots, block.column("own").to_numpy(), rarity.value, similar)
        return pa.table({"a": nodes.take(pa.array(left)), "b": nodes.take(pa.array(right))})

    def joined(groups: DataFrame, found: DataFrame) -> DataFrame:
        """`groups` with those made one that the links in `found` connect."""
        roots = (found.join(groups.select(F.col("node").alias("a"), F.col("root").alias("_a")), "a")
                 .join(groups.select(F.col("node").alias("b"), F.col("root").alias("_b")), "b"))
        merged = components(roots.select(F.col("_a").alias("a"), F.col("_b").alias("b"))).withColumnRenamed("node", "old").withColumnRenamed("root", "new")
        return stored(groups.join(merged, F.col("root") == F.col("old"), "left").select("node", "reach", F.coalesce("new", "root").alias("root")))

    groups = stored(members.groupBy("node").agg(F.sum("n").alias("reach")).select("node", "reach", F.col("node").alias("root")))
    members = members.select("node", "band")
    for _ in range(rounds):
        placed = members.join(groups, "node")
        leaders = stored(placed.groupBy("band").agg(F.min(F.struct((-F.col("reach")).alias("order"), "node", "root")).alias("first"),
                                                    F.min("root").alias("low"), F.max("root").alias("high"))
                         .where("low <> high").select("band", "first"))
        pairs = (placed.join(leaders, "band").where("root <> first.root")
                 .select(F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct())
        found = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left_text")), "a")
                 .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right_text")), "b")
                 .select("a", "b", "left_text", "right_text").mapInArrow(verify, "a binary, b binary"))
        groups = joined(groups, found)
        # A leader has been compared with its whole bucket; a bucket in one group is done.
        members = members.join(leaders, "band").where("node <> first.node").select("node", "band")

    placed = stored(members.join(groups, "node").select("node", "band", "root"))
    apart = (placed.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
                                        F.bit_xor(F.xxhash64("node")).alias("_same"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("_again"))
             .where("low <> high").groupBy("n", "_same", "_again").agg(F.min("band").alias("band")))  # of buckets with the same texts, one
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = (placed.join(apart, "band").withColumn("own", F.pmod(F.xxhash64("node", F.lit(2)), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("band", "node", "root", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    groups = joined(groups, dealt.join(texts, "node").groupBy("band", "low", "high").applyInArrow(compare, "a binary, b binary"))
    grouped = sampled.select("doc_id", "node").join(groups, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
    sizes = grouped.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "root").select("doc_id", "group_id", "group_size", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))
