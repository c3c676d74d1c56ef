"""Physical plans: pushed filters, pruned scans, broadcast lookups and no Python in the hot path."""

from __future__ import annotations

from conftest import data_dir

from tripstar.operators import reports
from tripstar.plans import loads
from tripstar.sources.tables import trip_records
from tripstar.sources.trips import month_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark):
    trips = trip_records(spark, data_dir("sf0.001"))
    plan = _plan(month_rows(trips, "2024-03").select("payment_type"))
    assert "PushedFilters: [IsNotNull(source_month), EqualTo(source_month,2024-03)]" in plan
    assert "ReadSchema: struct<payment_type:bigint,source_month:string>" in plan


def test_report_reads_only_its_columns(spark):
    trips = trip_records(spark, data_dir("sf0.001"))
    plan = _plan(reports.payment_mix_by_zone(trips))
    assert "ReadSchema: struct<PULocationID:int,payment_type:bigint>" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_star_view_broadcasts_value_dimensions(spark):
    trips = trip_records(spark, data_dir("sf0.001"))
    wh = loads.bulk_warehouse(spark, trips)
    view = wh.star_view(name=None)
    view.count()
    final = view._jdf.queryExecution().executedPlan().toString()
    assert final.count("BroadcastHashJoin") >= 4
    assert "EvalPython" not in final


def test_aggregations_are_partial_first(spark):
    trips = trip_records(spark, data_dir("sf0.001"))
    plan = _plan(reports.monthly_kpis(trips))
    assert "partial_sum" in plan and "partial_count" in plan
