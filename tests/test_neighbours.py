"""Nearest neighbours found box by box equal those of a full comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.neighbours import boxes, nearest, nearest_neighbours, squared_distances


def test_every_point_lies_in_one_box():
    points = np.unique(np.random.default_rng(1).integers(0, 9, (800, 3)), axis=0).astype(float)
    cells = boxes(points, 20)
    inside = squared_distances(points, cells) == 0
    assert (inside.sum(axis=1) == 1).all() and inside.sum(axis=0).max() <= 20


@pytest.mark.parametrize("cell", [3, 40, 2_000])
def test_neighbours_equal_brute_force(spark, cell):
    points = np.random.default_rng(2).integers(0, 30, (500, 3))
    points[100:250] = points[0]
    points[-1] = 10_000
    ids = np.random.default_rng(4).permutation(5_000)[:500]
    df = spark.createDataFrame([(int(i), *map(int, p)) for i, p in zip(ids, points)], "id long, a int, b int, c int")
    want = set()
    for i, p in zip(ids, points):
        others = sorted((float(((p - q) ** 2).sum()) ** 0.5, int(j)) for j, q in zip(ids, points) if j != i)[:4]
        want |= {(int(i), rank, j, d) for rank, (d, j) in enumerate(others, 1)}
    rows = [tuple(r) for r in nearest_neighbours(df, 4, cell).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_searches_of_one_box_together():
    draw = np.random.default_rng(6)
    queries, points = draw.integers(0, 9, (300, 3)).astype(float), draw.integers(0, 9, (1_500, 3)).astype(float)
    ids, within = draw.permutation(1_500), draw.integers(0, 4, 300).astype(float)
    for limit in (None, within):
        found = nearest(queries, points, ids, 4, limit).to_pylist()
        for n, query in enumerate(queries):
            near = sorted(zip(((points - query) ** 2).sum(axis=1).tolist(), ids.tolist()))[:4]
            assert [(f["squared"], f["id"]) for f in found[n]] == [pair for pair in near if limit is None or pair[0] <= limit[n]]


def test_neighbours_of_few_rows(spark):
    df = spark.createDataFrame([(7, 1), (3, 1), (5, 4)], "id long, a int")
    assert {tuple(r) for r in nearest_neighbours(df, 5).collect()} == {(7, 1, 3, 0.0), (7, 2, 5, 3.0), (3, 1, 7, 0.0), (3, 2, 5, 3.0), (5, 1, 3, 3.0), (5, 2, 7, 3.0)}
    assert nearest_neighbours(df.limit(1), 5).count() == 0
    assert nearest_neighbours(df.limit(0), 5).count() == 0
