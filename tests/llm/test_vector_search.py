"""Vector search against exact neighbours."""

import math

import numpy as np
import pytest

from tallyhouse.llm import vector_search


def exact(rows, query, k):
    own, point = query
    ways = {(math.dist(point, other), name) for name, other in rows if name != own}
    return sorted(ways)[:k]


@pytest.fixture(scope="module")
def clustered():
    """Made-up vectors in 40 tight groups."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    return [(n, (centres[n % 40] + 0.05 * rng.normal(size=16)).tolist()) for n in range(2000)]


def test_neighbours_in_groups_are_found_with_exact_distances(spark, clustered):
    table = spark.createDataFrame(clustered, "vec_id long, vector array<double>")
    rows = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 5).collect()
    hits = 0
    for number in range(0, 2000, 20):
        mine = [(row.score, row.vec_id) for row in sorted((r for r in rows if r.query_id == number), key=lambda r: r["rank"])]
        assert len(mine) == 5 and mine == sorted(mine)
        true = exact(clustered, clustered[number], 5)
        assert np.allclose([score for score, _ in mine], [math.dist(clustered[number][1], clustered[other][1]) for _, other in mine], atol=1e-12)
        hits += len({other for _, other in mine} & {other for _, other in true})
    assert hits >= 0.95 * 500


def test_few_buckets_are_visited_where_vectors_lie_in_groups(clustered):
    points = np.array([vector for _, vector in clustered])
    hashing = vector_search.Hashing.draw(points, 4, 8, 3, 1.2)
    hashing.radius = 0.3
    buckets = hashing.bucket_of(points)
    near = hashing.turns(points[0])[np.arange(4), buckets] <= 0.9
    assert near[np.arange(0, 2000, 40)].any(axis=1).all() and near.any(axis=1).mean() < 0.3


def test_odd_vectors_ties_and_repeated_rows(spark):
    # Made-up rows: many copies of one vector, repeated rows, and vectors that can't be compared.
    rows = [(n, [1.0, 1.0], 1) for n in range(30, 0, -1)] + [(5, [1.0, 1.0], 1), (40, [1.0, 2.0], 1), (41, [0.0, 0.0], 1), (42, None, 1), (43, [], 1),
            (44, [None, 1.0], 1), (45, [math.nan, 1.0], 1), (46, [math.inf, 1.0], 1), (None, [1.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, rank int")
    found = vector_search.nearest_vectors(table, table.where("vec_id in (2, 40, 41, 42)"), 4).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == [(2, 1, 1, 0.0), (2, 2, 3, 0.0), (2, 3, 4, 0.0), (2, 4, 5, 0.0),
                                            *[(40, n, n, 1.0) for n in range(1, 5)]]
    few = table.where("vec_id in (7, 40)")
    assert [tuple(row) for row in vector_search.nearest_vectors(few, few, 9).orderBy("query_id").collect()] == [(7, 1, 40, 1.0), (40, 1, 7, 1.0)]
    assert vector_search.nearest_vectors(table.limit(0), table, 4).count() == vector_search.nearest_vectors(table, table.limit(0), 4).count() == 0


def test_a_shelf_with_many_queries_is_split(spark, clustered, monkeypatch):
    monkeypatch.setattr(vector_search, "SHELF_QUERIES", 7)
    monkeypatch.setattr(vector_search, "SHELF_ROWS", 300)
    table = spark.createDataFrame(clustered[:1000], "vec_id long, vector array<double>")
    rows = vector_search.nearest_vectors(table, table.where("vec_id < 100"), 3).collect()
    assert len(rows) == 300 and len({(row.query_id, row.vec_id) for row in rows}) == 300
