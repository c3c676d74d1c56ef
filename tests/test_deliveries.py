"""Monthly files as delivered: in parts, again, out of order, unnamed, unreadable or absent."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, data_dir, spark_rows
from pyspark.sql import functions as F

from tripstar.__main__ import main
from tripstar.functions.calendar import trip_minutes
from tripstar.functions.conform import conform_trip_text, parse_wallclock
from tripstar.model import MONTH, TRIP_SCHEMA
from tripstar.operators.numbering import staging_scope
from tripstar.operators.reports import peak_active_trips
from tripstar.plans.deliveries import _converted, load_deliveries, load_range, replace_month
from tripstar.plans.warehouse import Warehouse
from tripstar.session import work_dir
from tripstar.sources.trips import read_month_range, with_file_month
from tripstar.streaming.hourly import hour_of


def _trip(hour, month, passengers=1):
    """A made-up trip of one hour."""
    start = dt.datetime(int(month[:4]), int(month[5:]), 3, hour)
    return (1, start, start + dt.timedelta(hours=1), passengers, 1.0, 1, "N", 1, 2, 1) + (1.0,) * 7 + (None, month)


@pytest.fixture(scope="module")
def loaded(spark):
    root = work_dir(spark, "test-deliveries")

    def write(name, rows, change=lambda df: df):
        path = f"{root}/{name}"
        change(spark.createDataFrame(rows, TRIP_SCHEMA).drop(MONTH)).write.parquet(path)
        return path

    march = [_trip(h, "2024-03") for h in range(4)]
    first = write("yellow_tripdata_2024-03.parquet", march[:2], lambda df: df.withColumn("note", F.lit("kept")))
    second = write("yellow_tripdata_2024-03_part2.parquet", march[2:])
    again = write("again/yellow_tripdata_2024-03_part2.parquet", march[2:])
    february = write(
        "yellow_tripdata_2024-02.parquet",
        [_trip(5, "2024-02"), _trip(6, "2024-02", 2)],
        lambda df: df.withColumn("passenger_count", F.col("passenger_count") + F.when(F.hour("tpep_pickup_datetime") == 6, 0.5).otherwise(0.0)),
    )
    empty = write("yellow_tripdata_2024-01.parquet", [])
    # A few bytes made up to stand for a download that broke off.
    broken = f"{root}/yellow_tripdata_2023-12.parquet"
    with open(broken.removeprefix("file:"), "w") as file:
        file.write("PAR1 truncated")
    wh = Warehouse(spark, f"{root}/warehouse")
    assert [d.status for d in load_deliveries(wh, [broken])] == ["unreadable"]
    found = load_deliveries(wh, [first, empty, second, again])
    found += load_deliveries(wh, [february, again])
    return wh, found


def test_months_load_whole_and_in_order_of_arrival(loaded):
    wh, found = loaded
    assert [f.status for f in found] == ["unreadable", "repeated", "loaded", "loaded", "loaded", "repeated"]
    assert wh.finished_months() == ["2024-03", "2024-02"]
    rows = wh.fact().orderBy("tripID").select("tripID", MONTH).collect()
    assert [tuple(r) for r in rows] == [(1, "2024-03"), (2, "2024-03"), (3, "2024-03"), (4, "2024-03"), (5, "2024-02")]


def test_columns_of_some_files_and_rejected_rows_are_kept(spark, loaded):
    wh, _ = loaded
    assert wh.fact().where("note = 'kept'").count() == 2
    rejected = spark.read.parquet(wh.path("quarantine")).select(F.col(MONTH).cast("string"), "reason", "passenger_count")
    assert spark_rows(rejected) == [("2024-02", "bad_code", 2.5)]


def write_trips(spark, path, trips, change=lambda df: df):
    change(spark.createDataFrame(trips, TRIP_SCHEMA).drop(MONTH)).write.parquet(path)
    return path


def trip_ids(wh):
    return [tuple(r) for r in wh.fact().orderBy("tripID").select("tripID", MONTH, F.hour("tpep_pickup_datetime")).collect()]


def test_late_parts_join_their_month(spark):
    """Parts with equal rows are all kept, whether they come together or months apart."""
    root = work_dir(spark, "test-late")
    wh = Warehouse(spark, f"{root}/warehouse")
    one, other, late, equal = (f"{root}/{k}_2024-03.parquet" for k in ("one", "other", "late", "equal"))
    write_trips(spark, one, [_trip(1, "2024-03")])
    write_trips(spark, other, [_trip(1, "2024-03")])
    april = write_trips(spark, f"{root}/2024-04.parquet", [_trip(1, "2024-04")])
    assert [d.status for d in load_deliveries(wh, [one, other, april])] == ["loaded"] * 3
    write_trips(spark, late, [_trip(2, "2024-03", 3), _trip(0, "2024-03")])
    write_trips(spark, equal, [_trip(1, "2024-03")])
    assert [d.status for d in load_deliveries(wh, [late])] == ["loaded"]
    assert [d.status for d in load_deliveries(wh, [late, equal, one])] == ["repeated", "repeated", "loaded"]
    expected = [(1, "2024-03", 1), (2, "2024-03", 1), (3, "2024-04", 1), (4, "2024-03", 0), (5, "2024-03", 2), (6, "2024-03", 1)]
    assert trip_ids(wh) == expected
    assert spark_rows(wh.dimensions()["passenger_count"].orderBy("passenger_count")) == [(1, 1), (3, 2)]
    assert wh.star_view(name=None).where("datetime_id IS NULL OR passenger_count_id IS NULL").count() == 0


def test_stopped_late_part_is_redone(spark, monkeypatch):
    root = work_dir(spark, "test-late-stop")
    wh = Warehouse(spark, f"{root}/warehouse")
    load_deliveries(wh, [write_trips(spark, f"{root}/a_2024-03.parquet", [_trip(1, "2024-03")])])
    late = write_trips(spark, f"{root}/b_2024-03.parquet", [_trip(2, "2024-03", 4)])
    with monkeypatch.context() as patch:
        patch.setattr("tripstar.plans.warehouse.new_fact_rows_counted", None)
        with pytest.raises(TypeError):
            load_deliveries(wh, [late])
    assert trip_ids(wh) == [(1, "2024-03", 1)]
    assert [d.status for d in load_deliveries(wh, [late])] == ["loaded"]
    assert trip_ids(wh) == [(1, "2024-03", 1), (2, "2024-03", 2)]


def test_corrected_file_is_known_when_it_comes_again(spark):
    root = work_dir(spark, "test-changed")
    wh = Warehouse(spark, f"{root}/warehouse")
    first = write_trips(spark, f"{root}/2024-03.parquet", [_trip(1, "2024-03"), _trip(2, "2024-03")])
    corrected = write_trips(spark, f"{root}/corrected/2024-03.parquet", [_trip(2, "2024-03")])
    load_deliveries(wh, [first])
    assert [d.status for d in load_deliveries(wh, [corrected])] == ["changed"]
    assert replace_month(wh, spark.read.parquet(corrected), "2024-03") == "replaced"
    assert [d.status for d in load_deliveries(wh, [corrected, first])] == ["repeated"] * 2
    late = write_trips(spark, f"{root}/late_2024-03.parquet", [_trip(5, "2024-03")])
    load_deliveries(wh, [late])
    assert trip_ids(wh) == [(3, "2024-03", 2), (4, "2024-03", 5)]


def test_columns_that_come_go_and_change_type(spark):
    """The fact stays readable after every load, and reading it opens no file for its columns."""
    root = work_dir(spark, "test-columns")
    wh = Warehouse(spark, f"{root}/warehouse")
    fees = {"2024-01": None, "2024-02": ("airport_fee", "long"), "2024-03": ("Airport_Fee", "double"), "2024-04": ("AIRPORT_FEE", "int")}
    paths = []
    for month, fee in fees.items():
        change = (lambda df, fee=fee: df.withColumn(fee[0], F.lit(7).cast(fee[1]))) if fee else (lambda df: df)
        paths.append(write_trips(spark, f"{root}/{month}.parquet", [_trip(1, month)], change))
    for k, _ in enumerate(fees):
        load_range(wh, paths, "2024-01", f"2024-0{k + 1}")
        assert wh.fact().count() == k + 1
    fact = wh.fact()
    assert dict(fact.dtypes)["airport_fee"] == "double" and len(fact.columns) == len(TRIP_SCHEMA) + 2
    assert spark_rows(fact.orderBy(MONTH).select("airport_fee")) == [(None,), (7.0,), (7.0,), (7.0,)]
    whole = read_month_range(spark, paths, "2024-02", "2024-04")
    assert sorted(spark_rows(whole.select(MONTH, "airport_fee"))) == [(f"2024-0{k}", 7.0) for k in (2, 3, 4)]


def test_months_of_untagged_files_below_a_folder(spark):
    root = work_dir(spark, "test-folder")
    for month in ("2024-01", "2024-02"):
        write_trips(spark, f"{root}/files/trips_{month}.parquet", [_trip(1, month)], lambda df: df.coalesce(1))
    files = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/files")
    assert set(spark_rows(with_file_month(files, f"{root}/files").select(MONTH))) == {(None,)}
    assert read_month_range(spark, [f"{root}/files/trips_{m}.parquet" for m in ("2024-01", "2024-02")], "2024-02", "2024-03").count() == 1


def test_rows_without_a_month_are_quarantined(spark):
    root = work_dir(spark, "test-homeless")
    rows = [_trip(1, "2024-03"), (*_trip(2, "2024-03")[:-1], None)]
    spark.createDataFrame(rows, TRIP_SCHEMA).write.parquet(f"{root}/trips.parquet")
    wh = Warehouse(spark, f"{root}/warehouse")
    assert [d.status for d in load_deliveries(wh, [f"{root}/trips.parquet"])] == ["loaded"]
    assert spark.read.parquet(f"{wh.path('quarantine')}/*no_month*").select("reason").collect() == [("no_month",)]


def test_file_repeats_a_month_loaded_without_files(spark):
    root = work_dir(spark, "test-unlisted")
    trips = [_trip(h, "2024-03") for h in range(3)]
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.load_month(spark.createDataFrame(trips[:2], TRIP_SCHEMA), "2024-03")
    paths = [write_trips(spark, f"{root}/2024-03_{name}.parquet", rows) for name, rows in (("again", trips[:2]), ("further", trips[2:]))]
    assert [d.status for d in load_deliveries(wh, paths)] == ["repeated", "loaded"]
    assert wh.fact().count() == 3


def test_absent_month_is_not_recorded(spark):
    root = work_dir(spark, "test-absent")
    with pytest.raises(SystemExit):
        main(["load-month", data_dir("sf0.001"), root, "2031-01"])
    assert Warehouse(spark, root).finished_months() == []


def test_hours_and_text_keep_wall_clock_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.createDataFrame([("\t2024-03-10 02:30:00\n",)], "t string").select(parse_wallclock("t").alias("t"))
        assert spark_rows(text.select("t", hour_of("t"))) == [(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_trip_across_a_clock_change_keeps_its_length(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [(dt.datetime(2024, 3, 10, 2, 10), dt.datetime(2024, 3, 10, 3, 5)), (dt.datetime(2024, 3, 10, 2, 40), dt.datetime(2024, 3, 10, 2, 30))]
        trips = spark.createDataFrame(times, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
        assert spark_rows(trips.select(trip_minutes())) == [(55.0,), (-10.0,)]
        assert peak_active_trips(trips).first()["peak_trips"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_largest_whole_code_converts(spark):
    row = spark.createDataFrame([_trip(1, "2024-05")], TRIP_SCHEMA).withColumn("RatecodeID", F.lit(9.1e18))
    assert_same_rows(spark_rows(conform_trip_text(row).select("RatecodeID")), [(9_100_000_000_000_000_000,)])


def test_text_is_converted_once_for_a_load(spark):
    text = spark.createDataFrame([("2024-01-01 00:00:00", 1.0)], "tpep_pickup_datetime string, payment_type double")
    columns = {f.name: F.lit(None).cast("string" if "datetime" in f.name else f.dataType) for f in TRIP_SCHEMA.fields if f.name not in text.columns}
    text = text.withColumns(columns)
    with staging_scope(spark):
        held = _converted(text)
        assert held.storageLevel.useMemory
        assert not _converted(held).where("false").storageLevel.useMemory
    assert not held.storageLevel.useMemory
