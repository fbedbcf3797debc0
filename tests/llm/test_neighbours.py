"""Exact top-k search against all inner products."""

import random

import pytest

from visitlens.llm import neighbours


def plain(vectors, k):
    """The k best partners of each row whose id is even."""
    whole = [(i, v) for i, v in vectors if i is not None and v is not None and None not in v]
    found = []
    for i, q in whole:
        if i % 2 == 0:
            scores = sorted((-sum(x * y for x, y in zip(q, v)), j) for j, v in whole if j != i)
            found += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, vectors, k, **more):
    df = spark.createDataFrame(
        [(i, v, 1, "x") for i, v in vectors], "vec_id long, vector array<long>, score int, query string"
    )
    found = neighbours.top_k(df.repartition(4), "vec_id % 2 = 0", k, **more).collect()
    return sorted(tuple(row) for row in found)


@pytest.mark.parametrize("slices", [1, 2, 3])
def test_equals_all_products(spark, monkeypatch, slices):
    monkeypatch.setattr(neighbours, "VECTORS", 40)
    monkeypatch.setattr(neighbours, "QUERIES", 30)
    rng = random.Random(slices)
    vectors = [(i, [rng.randint(-9, 9) for _ in range(7)]) for i in range(250)]
    vectors += [(i, vectors[4][1]) for i in range(1000, 1100)]
    assert search(spark, vectors, 5, slices=slices) == plain(vectors, 5)


def test_odd_vectors(spark):
    rng = random.Random(6)
    vectors = [(i, [rng.randint(-3, 3) for _ in range(rng.randint(0, 4))]) for i in range(12)]
    vectors += [(None, [1, 2]), (12, None), (14, [1, None]), (16, [0, 0]), vectors[2], vectors[3]]
    assert search(spark, vectors, 5) == plain(vectors, 5)
    assert search(spark, vectors, 50) == plain(vectors, 50)


def test_large_numbers_stay_exact(spark):
    vectors = [(i, [(1 << 30) + i, -(1 << 29), i]) for i in range(9)]
    assert search(spark, vectors, 3) == plain(vectors, 3)


def test_few_vectors(spark):
    assert search(spark, [], 5) == search(spark, [(2, [1])], 5) == []
    assert search(spark, [(2, [1]), (3, [4])], 5) == [(2, 1, 3, 4)]
