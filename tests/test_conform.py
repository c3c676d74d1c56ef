"""Conversion of a month delivered with text timestamps and double codes."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, data_dir, duck_rows, odd_dir, spark_rows
from pyspark.sql import functions as F

from tripstar.functions.conform import conform_trip_text, parse_wallclock, reject_reason
from tripstar.model import TRIP_SCHEMA
from tripstar.plans import ingest
from tripstar.sources.tables import trip_text_rows

# Timestamp texts made up for the test, with the value each should convert to.
TEXTS = [
    ("2024-01-05 10:20:30", dt.datetime(2024, 1, 5, 10, 20, 30)),
    (" 2024-01-05T10:20:30 ", dt.datetime(2024, 1, 5, 10, 20, 30)),
    ("2024-01-05 10:20:30.000", dt.datetime(2024, 1, 5, 10, 20, 30)),
    ("2024-01-05 10:20:30.123456", dt.datetime(2024, 1, 5, 10, 20, 30, 123456)),
    ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2023-02-29 10:00:00", None),
    ("2024-01-05 24:00:00", None),
    ("2024-01-05 10:60:00", None),
    ("2024-01-05 10:20:60", None),
    ("2024-01-05 10:20:30.1234567", None),
    ("2024-1-5 10:20:30", None),
    ("N/A", None),
    ("", None),
    ("   ", None),
    ("noon on tuesday", None),
    ("x" * 500, None),
]


def test_text_timestamps(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXTS], "s string")
    got = [r[0] for r in df.select(parse_wallclock("s")).collect()]
    assert got == [want for _, want in TEXTS]


def test_wall_clock_is_not_shifted_by_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "s string")
        assert df.select(parse_wallclock("s")).first()[0] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _row(pickup, dropoff, pc=1.0, rate=1.0, pay=1.0):
    return (1, pickup, dropoff, pc, 1.5, rate, "N", 10, 20, pay, 7.0, 0.5, 0.5, 1.0, 0.0, 1.0, 10.0, 2.5, "2025-01")


TEXT_SCHEMA = (
    "VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count double, "
    "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
    "payment_type double, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, source_month string"
)


def test_reasons_and_codes(spark):
    good = "2025-01-02 03:04:05"
    rows = [
        _row(good, good),
        _row(None, None, None, None, 0.0),
        _row("bad", "bad", 2.5),
        _row(good, "2025-13-01 00:00:00", 2.5),
        _row(good, good, 2.5),
        _row(good, good, 1.0, float("nan")),
        _row(good, good, 1.0, 99.0, 4.0),
    ]
    df = spark.createDataFrame(rows, TEXT_SCHEMA)
    reasons = [r[0] for r in df.select(reject_reason(df)).collect()]
    assert reasons == [None, None, "bad_pickup", "bad_dropoff", "bad_code", "bad_code", None]
    out = conform_trip_text(df)
    assert out.schema == TRIP_SCHEMA
    assert out.count() == 3
    assert sorted(r["RatecodeID"] or 0 for r in out.collect()) == [0, 1, 99]


def test_conform_and_validate_partition_the_file(spark):
    path = data_dir("sf0.01")
    total = trip_text_rows(spark, path).count()
    good = ingest.conform_trip_text(spark, path)
    bad = ingest.validate_trip_text(spark, path)
    assert good.count() + bad.count() == total
    assert bad.columns == ingest.VALIDATION_COLUMNS
    assert good.schema == TRIP_SCHEMA
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_month_range_counts(spark):
    path = data_dir("sf0.01")
    from tripstar.sources.tables import trip_records

    rng = ingest.read_month_range(spark, path)
    assert rng.schema == TRIP_SCHEMA
    expected = trip_records(spark, path).count() + ingest.conform_trip_text(spark, path).count()
    assert rng.count() == expected
    assert ingest.read_month_range(spark, path, "2024-03", "2024-04").select("source_month").distinct().count() == 2


FOLDERS = ["sf0.01"] + (["odd"] if odd_dir() else [])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "name,sql",
    [
        ("validate_trip_text", ingest.VALIDATE_TRIP_TEXT_SQL),
        ("conform_trip_text", ingest.CONFORM_TRIP_TEXT_SQL),
        ("read_month_range", ingest.READ_MONTH_RANGE_SQL),
        ("extract_months_to_raw", ingest.EXTRACT_MONTHS_TO_RAW_SQL),
    ],
)
def test_ingest_jobs_match_sql(spark, folder, name, sql):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    assert_same_rows(spark_rows(getattr(ingest, name)(spark, path)), duck_rows(path, sql))
