"""Held-out quality of the tip and fare models, PageRank against an exact solve, anomaly scores."""

from __future__ import annotations

import datetime as dt

import numpy as np
from conftest import data_dir

from tripstar.model import TRIP_SCHEMA
from tripstar.operators.graph import zone_pagerank
from tripstar.sources.tables import trip_records

PATH = data_dir("sf0.01")


def _exact_pagerank(pairs, damping=0.85):
    """Brute force: solve the PageRank equations as one linear system over (pickup, dropoff) rows."""
    nodes = sorted({z for pair in pairs for z in pair if z is not None})
    index = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d in pairs:
        if s is not None and d is not None:
            m[index[d], index[s]] += 1.0
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    m[:, dangling] = 1.0 / n
    # r = (1 - d) / n + d * M r  <=>  (I - d M) r = (1 - d) / n
    rank = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return {z: rank[i] for z, i in index.items()}


def test_pagerank_matches_exact_solution(spark):
    trips = trip_records(spark, data_dir("sf0.001"))
    pairs = [(r[0], r[1]) for r in trips.select("PULocationID", "DOLocationID").collect()]
    want = _exact_pagerank(pairs)
    got = {r["zone"]: r["rank"] for r in zone_pagerank(trips).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for z, r in want.items():
        assert abs(got[z] - r) < 1e-10


def test_pagerank_keeps_zones_seen_on_one_side_only(spark):
    T = dt.datetime(2024, 1, 1, 8, 0)
    # Made-up trips: zone 4 only ever appears with a missing dropoff, zone 5 never sends
    # (dangling), and 1 -> 1 is a same-zone trip.
    ends = [(1, 2), (1, 2), (2, 3), (3, 1), (1, 1), (2, 5), (4, None), (None, 3), (3, 5)]
    rows = [
        (1, T, T + dt.timedelta(minutes=5), 1, 1.0, 1, "N", pu, do, 1,
         5.0, 0.0, 0.5, 1.0, 0.0, 1.0, 7.5, 0.0, "2024-01")
        for pu, do in ends
    ]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    want = _exact_pagerank(ends)
    got = {r["zone"]: r["rank"] for r in zone_pagerank(trips).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for z, r in want.items():
        assert abs(got[z] - r) < 1e-10


def test_pagerank_has_zone_and_rank_columns(spark):
    trips = trip_records(spark, data_dir("sf0.001"))
    assert zone_pagerank(trips).dtypes == [("zone", "int"), ("rank", "double")]
