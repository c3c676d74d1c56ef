"""Landing: month statuses, a repeat that replaces partitions, and the quarantine."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from tripstar.model import MONTH, TRIP_SCHEMA
from tripstar.plans import ingest
from tripstar.session import work_dir
from tripstar.sources.tables import trip_records, trip_text_rows


def test_landing_statuses_and_repeat(spark):
    path = data_dir("sf0.001")
    root = work_dir(spark, "test-raw")
    report = {r[MONTH]: r for r in ingest.extract_months_to_raw(spark, path, root).collect()}
    manifest = spark.read.parquet(f"{path}/file_manifest.parquet")
    ok_months = {r[0] for r in manifest.where(F.col("http_status") == 200).select(MONTH).distinct().collect()}
    trips = trip_records(spark, path)
    text = trip_text_rows(spark, path)
    have = {r[0] for r in trips.select(MONTH).union(text.select(MONTH)).distinct().collect()}
    for month, row in report.items():
        if month not in ok_months:
            assert row["status"] == "missing" and row["n_rows"] == 0
        elif month not in have:
            assert row["status"] == "failed" and row["n_rows"] == 0
        else:
            assert row["status"] == "landed"
    raw = spark.read.parquet(f"{root}/raw")
    landed_rows = trips.join(spark.createDataFrame([(m,) for m, r in report.items() if r["status"] == "landed"], "source_month string"), MONTH, "left_semi").count()
    expected = landed_rows + ingest.conform_trip_text(spark, path).count()
    assert raw.count() == expected
    again = {r[MONTH]: r for r in ingest.extract_months_to_raw(spark, path, root).collect()}
    assert again == report
    assert spark.read.parquet(f"{root}/raw").count() == expected
    rejected = ingest.validate_trip_text(spark, path).count()
    if rejected:
        assert spark.read.parquet(f"{root}/quarantine").count() == rejected
    assert {f.name: f.dataType for f in raw.schema.fields if f.name != MONTH} == {
        f.name: f.dataType for f in TRIP_SCHEMA.fields if f.name != MONTH
    }


def test_loads_from_the_raw_zone_match_loads_from_the_delivered_table(spark):
    from conftest import assert_same_rows, spark_rows

    from tripstar.plans import loads
    from tripstar.plans.warehouse import Warehouse
    from tripstar.sources.trips import read_trips

    path = data_dir("sf0.001")
    root = work_dir(spark, "test-raw-load")
    ingest.extract_months_to_raw(spark, path, root)
    raw = read_trips(spark, f"{root}/raw")
    months = ["2024-01", "2024-02", "2024-03"]
    wh = Warehouse(spark, f"{root}/wh")
    loads.backfill(wh, raw, months)
    expected = loads.bulk_warehouse(spark, trip_records(spark, path).where(F.col(MONTH).isin(months)))
    assert_same_rows(spark_rows(wh.fact()), spark_rows(expected.fact()))
    assert_same_rows(spark_rows(wh.star_view(name=None)), spark_rows(expected.star_view(name=None)))
