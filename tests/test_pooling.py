"""Shared rides, against a plain walk over the trips and against the statement of the result."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import assert_same_rows, data_dir, duck_rows, spark_rows

from tripstar.operators.pooling import pool_trips

SCHEMA = "tripID long, PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, passenger_count long, seats string"


def walked(trips: list[tuple]) -> list[tuple]:
    """Trip by trip, in one pass over each pair of zones."""
    rides: dict[tuple, list[list]] = {}
    for trip_id, pu, do, pickup, passengers, _ in sorted((t for t in trips if t[3]), key=lambda t: (t[3], t[0])):
        seats = passengers or 1
        own = rides.setdefault((pu, do), [])
        if own and pickup <= own[-1][3] + dt.timedelta(minutes=5) and own[-1][5] + seats <= 4:
            own[-1][4] += 1
            own[-1][5] += seats
        else:
            own.append([trip_id, pu, do, pickup, 1, seats])
    return [tuple(r) for own in rides.values() for r in own]


@pytest.mark.parametrize("seconds", [20, 100, 900])
def test_busy_and_quiet_zones_across_hours(spark, seconds):
    """Made-up trips: at the busiest, rides are full all day, so each hour depends on all hours before."""
    rnd = random.Random(seconds)
    start = dt.datetime(2024, 3, 9, 21)
    trips = []
    for trip_id in range(3000):
        pickup = start + dt.timedelta(seconds=rnd.randrange(0, 1500 * seconds, 10))
        zones = rnd.choice([(237, 161), (237, 161), (1, None), (None, None)])
        trips.append((trip_id, *zones, rnd.choice([None, pickup] + 20 * [pickup]), rnd.choice([None, 0, 1, 1, 1, 1, 2, 3, 6]), "kept apart"))
    assert_same_rows(spark_rows(pool_trips(spark.createDataFrame(trips, SCHEMA))), walked(trips))


def test_edges(spark):
    """Made-up trips: exactly five minutes apart over midnight, one microsecond more, and none at all."""
    late = dt.datetime(2024, 12, 31, 23, 59, 59, 999999)
    times = [late, late + dt.timedelta(minutes=5), late + dt.timedelta(minutes=5, microseconds=1)]
    trips = spark.createDataFrame([(i, 1, 2, t, 1, None) for i, t in enumerate(times)], SCHEMA)
    assert sorted(spark_rows(pool_trips(trips))) == [(0, 1, 2, late, 2, 2), (2, 1, 2, times[2], 1, 1)]
    assert spark_rows(pool_trips(trips.limit(0))) == []
