"""Exact search against all products. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from logsift.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, cell string, score string"


def check(spark, rows: list[tuple], k: int = 4, every: int = 3) -> None:
    df = spark.createDataFrame([(i, v, 0, "a", "b") for i, v in rows], SCHEMA).repartition(3)
    vectors = neighbours.whole_vectors(df)
    found = neighbours.highest_products(vectors.where(f"vec_id % {every} = 0"), vectors, k).orderBy("query_id", "rank").collect()
    length = max([1, *(len(v) for _, v in rows if v is not None)])
    usable = {i: [int(np.floor(1024 * x)) for x in v] + [0] * (length - len(v)) for i, v in rows
              if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    wanted = []
    for query in sorted(i for i in usable if i % every == 0):
        best = sorted((-sum(a * b for a, b in zip(usable[query], v)), i) for i, v in usable.items() if i != query)[:k]
        wanted += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert list(map(tuple, found)) == wanted


@pytest.mark.parametrize("spread", [0.05, 1.0])
@pytest.mark.parametrize("chunk", [20, 1 << 14])
def test_equals_all_products(spark, monkeypatch, spread, chunk):
    """Clustered or not, of any length, with copies, ties, repeated rows and vectors that can't be used."""
    monkeypatch.setattr(neighbours, "CHUNK", chunk)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 5)) * 3
    rows = [(i, (centres[i % 8] + spread * rng.normal(size=5)).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)] + [(i, [0.0] * 5) for i in range(340, 350)] + rows[:5]
    rows += [(350, None), (351, [1.0, None, 0.0, 0.0, 0.0]), (352, [float("nan")] * 5), (353, [float("inf")] * 5), (354, []), (355, [1.0, 2.0]), (357, [])]
    check(spark, rows)


def test_clusters_are_not_all_searched():
    """A query next to one pivot is not sent to cells far from it."""
    pivots = np.eye(4) * 1000
    cells = neighbours.Cells(pivots, np.full(4, 50.0), np.full((4, 3), 10.0))
    assert cells.reachable(np.array([[900, 0, 0, 0]])).tolist() == [[True, False, False, False]]


def test_few_or_no_vectors(spark):
    check(spark, [])
    check(spark, [(0, [0.5])])
    check(spark, [(0, [0.5]), (1, [-0.5]), (3, [1e6])])


def test_products_beyond_floats_are_exact():
    a = np.array([[2**31 + 1, 3]])
    assert neighbours.exact_products(a, a).tolist() == [[(2**31 + 1) ** 2 + 9]]
