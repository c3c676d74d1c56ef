"""Seven hand-written trips in two monthly loads, with every expected ID written out."""

from __future__ import annotations

import datetime as dt

import pytest

from tripstar.model import MONTH, TRIP_SCHEMA
from tripstar.plans.warehouse import Warehouse
from tripstar.session import work_dir
from tripstar.sources.trips import month_rows

T = dt.datetime


def _trip(month, pickup, dropoff, passengers, distance, rate, payment):
    return (1, pickup, dropoff, passengers, distance, rate, "N", 100, 200, payment,
            10.0, 0.5, 0.5, 1.0, 0.0, 1.0, 13.0, None, month)


# Made-up trips covering a Sunday, an exact duplicate, NULL keys, a leap day
# crossing a month boundary, an unlabelled code, a pair recurring in a later
# load, a new smallest code (renumbering) and a spring-forward hour.
TRIPS = [
    _trip("2024-02", T(2024, 2, 4, 8, 0), T(2024, 2, 4, 8, 20), 1, 2.5, 1, 1),
    _trip("2024-02", T(2024, 2, 4, 8, 0), T(2024, 2, 4, 8, 20), 1, 2.5, 1, 1),
    _trip("2024-02", T(2024, 2, 10, 12, 0), None, None, 0.0, None, 2),
    _trip("2024-02", T(2024, 2, 29, 23, 50), T(2024, 3, 1, 0, 10), 2, 17.3, 2, 2),
    _trip("2024-02", None, T(2024, 2, 11, 9, 0), 1, 2.5, 99, 4),
    _trip("2024-03", T(2024, 2, 29, 23, 50), T(2024, 3, 1, 0, 10), 0, 1.1, 1, 0),
    _trip("2024-03", T(2024, 3, 10, 2, 30), T(2024, 3, 10, 2, 45), 6, None, 5, 6),
]


@pytest.fixture(scope="module")
def warehouse(spark):
    trips = spark.createDataFrame(TRIPS, TRIP_SCHEMA)
    wh = Warehouse(spark, work_dir(spark, "golden"))
    first = wh.load_month(month_rows(trips, "2024-02"), "2024-02")
    assert (first.first_trip_id, first.last_trip_id) == (1, 5)
    dims = {n: sorted((r[0], r[1]) for r in wh.dimensions()[n].collect()) for n in ("passenger_count", "rate_code")}
    assert dims["passenger_count"] == [(1, 1), (2, 2)]
    assert dims["rate_code"] == [(1, 1), (2, 2), (99, 3)]
    wh.load_month(month_rows(trips, "2024-03"), "2024-03")
    return wh


def _members(wh, name):
    return [tuple(r) for r in wh.dimensions()[name].orderBy(wh.dimensions()[name].columns[1]).collect()]


def test_value_dimensions(warehouse):
    assert [m[0] for m in _members(warehouse, "passenger_count")] == [0, 1, 2, 6]
    assert [m[0] for m in _members(warehouse, "trip_distance")] == [0.0, 1.1, 2.5, 17.3]
    assert _members(warehouse, "rate_code") == [
        (1, 1, "Standard rate"), (2, 2, "JFK"), (5, 3, "Negotiated fare"), (99, 4, "Other")
    ]
    assert _members(warehouse, "payment_type") == [
        (0, 1, "Other"), (1, 2, "Credit card"), (2, 3, "Cash"), (4, 4, "Dispute"), (6, 5, "Voided trip")
    ]


def test_datetime_dimension(warehouse):
    rows = warehouse.datetime_dim().orderBy("datetime_id").collect()
    got = [(r["datetime_id"], tuple(r[f"pick_{p}"] for p in ("year", "month", "day", "hour", "weekday")),
            tuple(r[f"drop_{p}"] for p in ("year", "month", "day", "hour", "weekday"))) for r in rows]
    assert got == [
        (1, (2024, 2, 4, 8, 1), (2024, 2, 4, 8, 1)),
        (2, (2024, 2, 10, 12, 7), (None,) * 5),
        (3, (2024, 2, 29, 23, 5), (2024, 3, 1, 0, 6)),
        (4, (2024, 3, 10, 2, 1), (2024, 3, 10, 2, 1)),
    ]
    assert [r[MONTH] for r in rows] == ["2024-02", "2024-02", "2024-02", "2024-03"]


def test_star_view_ids(warehouse):
    rows = warehouse.star_view(name=None).orderBy("tripID").collect()
    got = [(r["tripID"], r["datetime_id"], r["passenger_count_id"], r["trip_distance_id"],
            r["rate_code_id"], r["payment_type_id"]) for r in rows]
    assert got == [
        (1, 1, 2, 3, 1, 2),
        (2, 1, 2, 3, 1, 2),
        (3, None, None, 1, None, 3),
        (4, 3, 3, 4, 2, 3),
        (5, None, 2, 3, 4, 4),
        (6, 3, 1, 2, 1, 1),
        (7, 4, 4, None, 3, 5),
    ]


def test_fact_keeps_the_extra_column_and_duplicates(warehouse):
    fact = warehouse.fact()
    assert "congestion_surcharge" in fact.columns
    assert fact.count() == 7
    assert "congestion_surcharge" not in warehouse.star_view(name=None).columns


def test_empty_dimension_and_empty_month(spark):
    """A load whose passenger counts are all NULL, then a month with no rows, then a normal one."""
    first = [_trip("2024-01", T(2024, 1, 3, 9), T(2024, 1, 3, 9, 30), None, 1.0, 1, 1)]
    last = [_trip("2024-03", T(2024, 3, 3, 9), T(2024, 3, 3, 9, 30), 2, 1.0, 1, 1)]
    wh = Warehouse(spark, work_dir(spark, "edge"))
    wh.load_month(spark.createDataFrame(first, TRIP_SCHEMA), "2024-01")
    assert wh.dimensions()["passenger_count"].count() == 0
    empty = wh.load_month(spark.createDataFrame([], TRIP_SCHEMA), "2024-02")
    assert (empty.trips, empty.first_trip_id) == (0, None)
    third = wh.load_month(spark.createDataFrame(last, TRIP_SCHEMA), "2024-03")
    assert (third.first_trip_id, third.last_trip_id) == (2, 2)
    assert [r[0] for r in wh.dimensions()["passenger_count"].collect()] == [2]
    rows = wh.star_view(name=None).orderBy("tripID").collect()
    assert [(r["tripID"], r["datetime_id"], r["passenger_count_id"]) for r in rows] == [(1, 1, None), (2, 2, 1)]


def test_unreadable_stored_dimension_stops_the_load(spark):
    """A finished load whose stored dimension is gone is damage: the next load fails instead of restarting IDs."""
    import shutil

    import pytest

    wh = Warehouse(spark, work_dir(spark, "damaged"))
    first = spark.createDataFrame([_trip("2024-01", T(2024, 1, 3, 9), T(2024, 1, 3, 9, 30), 1, 1.0, 1, 1)], TRIP_SCHEMA)
    wh.load_month(first, "2024-01")
    version = f"{wh.root}/rate_code_dim/loaded=2024-01"
    shutil.rmtree(version[len("file:"):] if version.startswith("file:") else version)
    second = spark.createDataFrame([_trip("2024-02", T(2024, 2, 3, 9), T(2024, 2, 3, 9, 30), 1, 1.0, 2, 1)], TRIP_SCHEMA)
    with pytest.raises(Exception):
        wh.load_month(second, "2024-02")
    assert wh.finished_months() == ["2024-01"]
