"""Zone demand: better than last week repeated, and complete."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest
from conftest import data_dir, spark_rows

from tripstar.operators.forecast import forecast_zone_hours

START = dt.datetime(2024, 12, 1)
HOURS = 31 * 24


def counted(where: str, zones: list[int], start: dt.datetime, hours: int) -> np.ndarray:
    """Pickups by zone and hour from ``start`` on."""
    path = f"{data_dir('sf0.01')}/trip_records.parquet"
    found = duckdb.sql(
        f"""SELECT PULocationID, date_diff('hour', TIMESTAMP '{start}', date_trunc('hour', tpep_pickup_datetime)) AS hour, count(*)
        FROM read_parquet('{path}') WHERE {where} AND hour BETWEEN 0 AND {hours - 1} GROUP BY 1, 2"""
    ).fetchall()
    grid = np.zeros((len(zones), hours))
    for zone, hour, n in found:
        grid[zones.index(zone), hour] = n
    return grid


def test_a_regular_zone_and_a_silent_one(spark):
    """Made-up trips: one zone with a pickup every Monday at 8."""
    mondays = [(1, dt.datetime(2024, 11, 25, 8, 5) - dt.timedelta(weeks=k)) for k in range(16)]
    odd = [(1, None), (2, dt.datetime(2002, 1, 1, 3)), (None, dt.datetime(2024, 11, 25, 8))]
    trips = spark.createDataFrame(mondays + odd, "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    rows = spark_rows(forecast_zone_hours(trips, trips, dt.date(2024, 12, 2), 2))
    assert len(rows) == 2 * 48
    found = {(zone, hour): n for zone, hour, n in rows if n}
    assert found == {(1, dt.datetime(2024, 12, 2, 8)): pytest.approx(1.0)}
