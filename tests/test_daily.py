"""Daily figures kept current over monthly loads."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir, duck_rows, spark_rows

from tripstar.operators.reports import daily_trip_counts
from tripstar.plans.daily import RESTATED_DAILY_FIGURES_SQL, DailyFigures, restated_daily_figures
from tripstar.session import work_dir
from tripstar.sources.tables import trip_records
from tripstar.sources.trips import month_rows


def test_restated_figures_equal_the_statement(spark):
    root = work_dir(spark, "test-daily")
    folder = data_dir("sf0.001")
    assert_same_rows(spark_rows(restated_daily_figures(spark, folder, root)), duck_rows(folder, RESTATED_DAILY_FIGURES_SQL))
    trips, daily = trip_records(spark, folder), DailyFigures(spark, root)
    figures = daily_trip_counts(trips).select("pickup_date", "n_trips", "total_amount")
    assert_same_rows(spark_rows(daily.read()), spark_rows(figures))
    assert not daily.load(month_rows(trips, "2024-03"), "2024-03")


def test_stopped_load_is_redone(spark, monkeypatch):
    trips = trip_records(spark, data_dir("sf0.001"))
    daily = DailyFigures(spark, work_dir(spark, "test-daily-stop"))
    assert daily.read() is None and daily.restated().collect() == []
    daily.load(month_rows(trips, "2024-01"), "2024-01")
    before = spark_rows(daily.read())
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", None)
        with pytest.raises(TypeError):
            daily.load(month_rows(trips, "2024-02"), "2024-02")
    assert_same_rows(spark_rows(daily.read()), before)
    daily.load(month_rows(trips, "2024-02"), "2024-02")
    both = daily_trip_counts(trips.where("source_month < '2024-03'")).select("pickup_date", "n_trips", "total_amount")
    assert_same_rows(spark_rows(daily.read()), spark_rows(both))
