"""Hard negatives and whitening against plain numpy, on made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripstar.llm.negatives import MultiIndex, cells_of, fit_codebook, halves, mine
from tripstar.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
NONE = float("nan")


@pytest.fixture(scope="module")
def rows():
    """Clusters, many equal vectors, a repeated row and rows that take no part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    near = (centres[rng.integers(0, 6, 500)] + 0.4 * rng.normal(size=(500, 8))).astype(np.float32)
    found = [(k, v.tolist(), int(rng.integers(0, 4)), "x") for k, v in enumerate(near)]
    found += [(1000 + k, [0.5] * 8, k % 2, None) for k in range(300)]
    odd = [None, [], [1.0] * 7, [1.0] * 7 + [None], [1.0] * 7 + [NONE], [float("inf")] * 8]
    found += [(2000 + k, v, 1, None) for k, v in enumerate(odd)] + [(2100, [1.0] * 8, None, None), (None, [1.0] * 8, 1, None), found[3]]
    random.Random(2).shuffle(found)
    return found


def is_complete(vector):
    return vector is not None and len(vector) == 8 and all(x is not None and np.isfinite(x) for x in vector)


def test_negatives_equal_brute_force(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    valid = sorted((r[0], r[2], r[1]) for r in rows if None not in (r[0], r[2]) and is_complete(r[1]))
    ids, labels = np.array([r[0] for r in valid]), np.array([r[1] for r in valid])
    vectors = np.floor(256 * np.array([r[2] for r in valid])).astype(int)
    expected = []
    for a in np.unique(ids, return_index=True)[1]:
        if ids[a] % 20:
            continue
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[a] and ids[p] != ids[a]][:5]:
            hard = [h for h in order if labels[h] != labels[a] and 30 * scores[p] <= 100 * scores[h] <= 90 * scores[p]][:10]
            expected += [(ids[a], ids[p], k + 1, ids[h], scores[p], scores[h]) for k, h in enumerate(hard)]
    found = mine(table, table.where("vec_id % 20 = 0"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == sorted(tuple(map(int, row)) for row in expected)


def test_cells_come_by_falling_bounds_that_hold():
    vectors = np.random.default_rng(1).integers(-200, 200, size=(400, 6)).astype(float)
    books = tuple(fit_codebook(part, 5) for part in halves(vectors))
    index = MultiIndex(vectors, cells_of(vectors, books), books)
    visits = list(index.cells(vectors[7]))
    bounds = [bound for bound, _ in visits]
    assert bounds == sorted(bounds, reverse=True)
    assert sum(cell.stop - cell.start for _, cell in visits) == len(vectors)
    assert all((index.vectors[cell] @ vectors[7]).max() <= bound + 0.5 for bound, cell in visits)


def test_whitened_components_equal_numpy(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    valid = [(r[0], r[1]) for r in rows if is_complete(r[1])]
    x = np.floor(64 * np.array([v for _, v in valid])).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    found = whiten(table, 3).orderBy("vec_id", "component").toPandas()
    assert len(found) == 3 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for k in (1, 2, 3):
        part = found[found.component == k]
        own = np.abs(centred @ axes[:, -k] / np.sqrt(values[-k]))
        assert np.allclose(sorted(np.abs(part.whitened)), sorted(own), atol=1e-9)
        assert np.allclose(part.explained, values[-k] / values.sum())
        assert sorted(map(int, part.deviation)) == sorted(((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist())


def test_large_components_are_summed_exactly(spark):
    rows = [(k, [1e9 * k, 1.0 * k * k, 0.0]) for k in range(50)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert sorted(set(found.component)) == [1] and abs((found.whitened**2).mean() - 1) < 1e-9


def test_tables_without_vectors_or_variance_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    equal = spark.createDataFrame([(k, [1.0, 2.0], 1, None) for k in range(9)], SCHEMA)
    assert whiten(empty).collect() == whiten(equal).collect() == []
    assert mine(empty, empty).collect() == mine(equal, equal).collect() == []
    assert whiten(equal).columns == whiten(empty).columns
