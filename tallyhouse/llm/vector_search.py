"""Nearest vectors by p-stable hashing that visits the likeliest buckets first.

Several tables hash every vector by a few random projections, each cut into intervals. From a query's
place in these intervals follows how likely a near vector is to lie in each bucket around it; buckets are
visited in that order until a set share is covered. What all tables find is compared by exact distance.

Vectors never meet in pairs on the wire: buckets lie on shelves of bounded size, queries go to the shelves
that hold their buckets, and each shelf returns a query's nearest ones only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.components import stored

TABLES = 4
PROJECTIONS = 8
INTERVALS = 3  # per projection; the outer two are open
WIDTH = 1.2  # of an interval, in standard deviations of the projected sample
SAMPLE_ROWS = 4_000  # they set the intervals' places and widths
SAMPLE_QUERIES = 200  # their exact neighbours set how many buckets are visited
SHARE_FOUND = 0.97  # of these neighbours that the visited buckets must hold
SHELF_ROWS = 16_384
SHELF_QUERIES = 32_768
QUERIES_AT_ONCE = 64

_GRID = np.linspace(-8, 8, 4001)
_NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _GRID])


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    width = matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(0, matrix.size + 1, width).astype(np.int32)), pa.array(matrix.ravel()))


@dataclass
class Hashing:
    """Hash functions of all tables; `radius` is how far away a near vector may be."""
    directions: np.ndarray  # (dimensions, tables * projections)
    cuts: np.ndarray  # (tables * projections, intervals - 1)
    tables: int
    radius: float = 1.0

    @staticmethod
    def draw(sample: np.ndarray, tables: int, projections: int, intervals: int, width: float, seed: int = 0) -> Hashing:
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((sample.shape[1], tables * projections))
        placed = sample @ directions
        middle, spread = placed.mean(axis=0)[:, None], placed.std(axis=0)[:, None]
        shift = rng.uniform(-0.25, 0.25, middle.shape)
        return Hashing(directions, middle + (np.arange(1, intervals) - intervals / 2 + shift) * width * spread, tables)

    @property
    def buckets(self) -> int:
        """Buckets of a table, empty ones included."""
        return (self.cuts.shape[1] + 1) ** (len(self.cuts) // self.tables)

    def bucket_of(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in every table: (vectors, tables)."""
        intervals = (vectors @ self.directions)[:, :, None] >= self.cuts
        digits = intervals.sum(axis=2).reshape(len(vectors), self.tables, -1)
        return digits @ (self.cuts.shape[1] + 1) ** np.arange(digits.shape[2])[::-1]

    def turns(self, query: np.ndarray) -> np.ndarray:
        """For every table's buckets, the share of near vectors expected in likelier ones: (tables, buckets)."""
        edges = np.pad(self.cuts, ((0, 0), (1, 1)), constant_values=((0, 0), (-np.inf, np.inf)))
        away = (edges - (query @ self.directions)[:, None]) / max(self.radius, 1e-300)
        chances = np.diff(np.interp(away, _GRID, _NORMAL), axis=1).reshape(self.tables, -1, edges.shape[1] - 1)
        turns = np.empty((self.tables, self.buckets))
        for table, rows in enumerate(chances):
            chance = np.ones(1)
            for row in rows:
                chance = np.outer(chance, row).ravel()
            order = np.argsort(-chance, kind="stable")
            turns[table, order] = np.cumsum(chance[order]) - chance[order]
        return turns


def nearest_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
               visited: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's `k` nearest rows with another id, ties to smaller ids: query number, row number, distance.

    `visited` (queries, rows) says which rows count. A quick product preselects; distances are taken from differences.
    """
    norms = (rows**2).sum(axis=1)
    near = norms - 2 * (queries @ rows.T) + (queries**2).sum(axis=1)[:, None]
    near[query_ids[:, None] == ids] = np.inf
    if visited is not None:
        near[~visited] = np.inf
    last = np.partition(near, min(k, near.shape[1]) - 1, axis=1)[:, min(k, near.shape[1]) - 1]
    slack = 1e-9 * (1 + norms.max() + (queries**2).sum(axis=1))
    query, row = np.nonzero((near <= (last + slack)[:, None]) & np.isfinite(near))
    distance = np.concatenate([np.zeros(0), *[
        np.sqrt(((queries[query[at:at + 65536]] - rows[row[at:at + 65536]]) ** 2).sum(axis=1)) for at in range(0, len(query), 65536)]])
    order = np.lexsort((ids[row], distance, query))
    query, row, distance = query[order], row[order], distance[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], row[place < k], distance[place < k]


def _usable(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Rows (vec_id, vector) that can be compared: with an id, and finite components that aren't all 0."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(f"`{id_column}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def _top(found: DataFrame, k: int) -> DataFrame:
    """The `k` nearest per query, each neighbour once."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(*[F.min_by(name, "score").alias(name) for name in found.columns[2:]])
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def fit(vectors: DataFrame, queries: DataFrame, k: int, tables: int = TABLES, projections: int = PROJECTIONS,
        intervals: int = INTERVALS) -> tuple[Hashing, float]:
    """Hash functions, and the share of expected neighbours up to which a query's buckets are visited.

    At most SAMPLE_ROWS vectors place the intervals. At most SAMPLE_QUERIES queries are compared with
    all vectors; the share is set so that the visited buckets hold SHARE_FOUND of their true neighbours.
    """
    draw = F.xxhash64("vec_id")
    sample = np.array([row.vector for row in vectors.orderBy(draw, "vec_id").limit(SAMPLE_ROWS).collect()])
    hashing = Hashing.draw(sample, tables, projections, intervals, WIDTH)
    asked = queries.orderBy(draw, "vec_id").limit(SAMPLE_QUERIES).collect()
    ids, points = np.array([row.vec_id for row in asked]), np.array([row.vector for row in asked])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, SHELF_ROWS) for at in range(0, len(batch), SHELF_ROWS)):
                rows, row_ids = _matrix(part.column("vector")), part.column("vec_id").to_numpy()
                query, row, distance = nearest_of(points, ids, rows, row_ids, k)
                yield pa.record_batch({"query_id": ids[query], "vec_id": row_ids[row], "score": distance, "vector": _lists(rows[row])})

    found = _top(vectors.mapInArrow(compare, "query_id long, vec_id long, score double, vector array<double>"), k).collect()
    if not found:
        return hashing, 1.0
    hashing.radius = float(np.quantile([row.score for row in found], 0.9))
    turns = {number: hashing.turns(point) for number, point in zip(ids.tolist(), points)}
    buckets = hashing.bucket_of(np.array([row.vector for row in found]))
    needed = [min(turns[row.query_id][range(tables), own]) for row, own in zip(found, buckets)]
    return hashing, float(np.quantile(needed, SHARE_FOUND, method="higher"))


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector: str = "vector",
                    tables: int = TABLES, projections: int = PROJECTIONS, intervals: int = INTERVALS) -> DataFrame:
    """Each query's `k` nearest rows of `table` found: query_id, rank, vec_id, score (Euclidean distance).

    `queries` has the same id and vector columns; rows with a query's own id are no neighbours of it. Ties go
    to smaller ids, and repeated rows count once. A query gets fewer than `k` neighbours only if `table` has fewer. Rows without an id take no part, nor do vectors that are null, empty,
    all 0, or hold null or non-finite components; the rest must have the same length.
    """
    vectors, queries = _usable(table, id_column, vector), _usable(queries, id_column, vector)
    spark = table.sparkSession
    if vectors.isEmpty() or queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashing, share = fit(vectors, queries, k, tables, projections, intervals)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = hashing.bucket_of(_matrix(batch.column("vector"))) + np.arange(tables) * hashing.buckets
                bucket, n = np.unique(own, return_counts=True)
                yield pa.record_batch({"bucket": bucket, "n": n})

    # One count per bucket at most, so the list is as long for any number of vectors.
    counts = np.zeros(tables * hashing.buckets, np.int64)
    for row in vectors.mapInArrow(hashed, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    # A table's buckets fill its shelves in turn: small ones share a shelf, large ones are spread over several.
    own = counts.reshape(tables, -1)
    before = (np.cumsum(own, axis=1) - own + np.arange(tables)[:, None] * -(-own[0].sum() // SHELF_ROWS) * SHELF_ROWS).ravel()

    def shelved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = hashing.bucket_of(_matrix(batch.column("vector"))) + np.arange(tables) * hashing.buckets
                mixed = (batch.column("vec_id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
                for bucket in own.T:
                    shelf = (before[bucket] + (mixed % counts[bucket].astype(np.uint64)).astype(np.int64)) // SHELF_ROWS
                    yield pa.record_batch({"shelf": shelf, "bucket": bucket, "vec_id": batch.column("vec_id"), "vector": batch.column("vector")})

    def asking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, point in zip(batch.column("vec_id").to_pylist(), _matrix(batch.column("vector")) if len(batch) else []):
                turns = hashing.turns(point).ravel()
                filled = np.flatnonzero(counts)
                order = filled[np.argsort(turns[filled], kind="stable")]
                enough = np.searchsorted(np.cumsum(counts[order]), tables * (k + 1)) + 1  # k others at least, if there are any
                chosen = np.sort(np.union1d(order[:enough], filled[turns[filled] <= share]))
                first, last = before[chosen] // SHELF_ROWS, (before[chosen] + counts[chosen] - 1) // SHELF_ROWS
                shelf = np.concatenate([np.arange(a, b + 1) for a, b in zip(*np.unique(np.column_stack([first, last]), axis=0).T)])
                shelf = np.unique(shelf)
                begin, end = np.searchsorted(last, shelf), np.searchsorted(first, shelf, side="right")
                yield pa.record_batch({
                    "shelf": shelf, "query_id": np.full(len(shelf), query), "point": _lists(np.repeat(point[None], len(shelf), axis=0)),
                    "buckets": pa.array([chosen[a:b] for a, b in zip(begin, end)], pa.list_(pa.int64()))})

    asked = stored(queries.mapInArrow(asking, "shelf long, query_id long, point array<double>, buckets array<long>"))
    # A shelf that very many queries visit is copied, and each copy serves a part of them.
    copies = asked.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / SHELF_QUERIES).cast("int").alias("copies"))
    placed = (vectors.mapInArrow(shelved, "shelf long, bucket long, vec_id long, vector array<double>").join(copies, "shelf")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies"))
    asked = asked.join(copies, "shelf").withColumn("copy", F.pmod(F.xxhash64("query_id"), "copies").cast("int")).drop("copies")

    def search(key: tuple, rows: pa.Table, asks: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(asks):
            points, query_ids = _matrix(asks.column("point")), asks.column("query_id").to_numpy()
            rows = rows.sort_by("vec_id")
            matrix, ids, own = _matrix(rows.column("vector")), rows.column("vec_id").to_numpy(), rows.column("bucket").to_numpy()
            once = np.append(True, (ids[1:] != ids[:-1]) | (matrix[1:] != matrix[:-1]).any(axis=1))  # repeated rows count once
            matrix, ids, own = matrix[once], ids[once], own[once]
            lowest, wanted = own.min(), asks.column("buckets").to_pylist()
            for at in range(0, len(asks), QUERIES_AT_ONCE):
                some = slice(at, at + QUERIES_AT_ONCE)
                open_ = np.zeros((len(query_ids[some]), own.max() - lowest + 1), bool)
                for number, buckets in enumerate(wanted[some]):
                    buckets = np.array(buckets) - lowest
                    open_[number, buckets[(buckets >= 0) & (buckets < open_.shape[1])]] = True
                query, row, distance = nearest_of(points[some], query_ids[some], matrix, ids, k, open_[:, own - lowest])
                found.append(pa.table({"query_id": query_ids[some][query], "vec_id": ids[row], "score": distance}))
        return pa.concat_tables(found) if found else pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    met = (placed.groupBy("shelf", "copy").cogroup(asked.groupBy("shelf", "copy"))
           .applyInArrow(search, "query_id long, vec_id long, score double"))
    return _top(met, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def every_hundredth(embeddings: DataFrame) -> DataFrame:
    """The ten nearest vectors of every row whose id is divisible by 100."""
    return nearest_vectors(embeddings, embeddings.where("vec_id % 100 = 0"), 10, vector="embedding")
