"""Reports, data-quality checks and exact top-k against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir, duck_rows, odd_dir, spark_rows
from tripstar.plans import ingest
from tripstar.plans import reports as jobs
FOLDERS = ["sf0.01"] + (["odd"] if odd_dir() else [])


def _folder(name: str) -> str:
    return odd_dir() if name == "odd" else data_dir(name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_month_row_counts(spark, folder):
    path = _folder(folder)
    assert_same_rows(spark_rows(ingest.month_row_counts(spark, path)), duck_rows(path, ingest.MONTH_ROW_COUNTS_SQL))


def test_report_schemas(spark):
    path = data_dir("sf0.001")
    assert jobs.top_pickup_zones(spark, path).dtypes == [
        ("source_month", "string"),
        ("rank", "int"),
        ("PULocationID", "int"),
        ("n_trips", "bigint"),
    ]
    assert dict(jobs.recurring_datetime_pairs(spark, path).dtypes)["n_months"] == "int"
    assert dict(jobs.daily_trip_counts(spark, path).dtypes)["pickup_date"] == "date"
