"""Streaming jobs on small folders of files that the tests deliver one at a time."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from conftest import assert_same_rows, data_dir, spark_rows
from pyspark.sql import functions as F

from tripstar.model import MONTH, TRIP_SCHEMA
from tripstar.plans import loads
from tripstar.session import work_dir
from tripstar.sources import fs
from tripstar.sources.tables import trip_records
from tripstar.sources.trips import months_of
from tripstar.streaming.file_status import MANIFEST_SCHEMA, run_file_status
from tripstar.streaming.hourly import hourly_batch, run_hourly_pickups
from tripstar.streaming.month_files import run_month_file_loader
from tripstar.streaming.zone_totals import run_zone_totals

BASE_TIME = 1_700_000_000


def _deliver(spark, df, folder, name, seq):
    tmp = work_dir(spark, "deliver")
    df.coalesce(1).write.parquet(tmp)
    local = tmp[len("file:"):] if tmp.startswith("file:") else tmp
    part = glob.glob(os.path.join(local, "part-*.parquet"))[0]
    folder = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name)
    shutil.copyfile(part, target)
    os.utime(target, (BASE_TIME + seq, BASE_TIME + seq))


def test_month_files_load_once_across_restarts(spark):
    path = data_dir("sf0.001")
    trips = trip_records(spark, path)
    months = months_of(trips)[:4]
    root = work_dir(spark, "test-stream")
    src, wh_root, ckpt = f"{root}/in", f"{root}/wh", f"{root}/ckpt"
    for i, m in enumerate(months[:2]):
        _deliver(spark, trips.where(F.col(MONTH) == m), src, f"{m}.parquet", i)
    run_month_file_loader(spark, src, wh_root, ckpt)
    for i, m in enumerate(months[2:], start=2):
        _deliver(spark, trips.where(F.col(MONTH) == m), src, f"{m}.parquet", i)
    _deliver(spark, trips.where(F.col(MONTH) == months[1]), f"{src}/again", f"{months[1]}.parquet", 10)
    wh = run_month_file_loader(spark, src, wh_root, ckpt)
    assert wh.finished_months() == months
    expected = loads.bulk_warehouse(spark, trips.where(F.col(MONTH).isin(months))).fact()
    assert_same_rows(spark_rows(wh.fact()), spark_rows(expected))


# Made-up pickups: batch 1 ends at 2024-01-31 12:00, so batch 2's watermark
# is 2024-01-29 12:00 and only its later rows count.
def _trip(pickup, month, total=1.0):
    return (1, pickup, pickup, 1, 1.0, 1, "N", 1, 2, 1, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, total, None, month)


def test_hourly_watermark_drops_rows_at_or_before_it(spark):
    T = dt.datetime
    batch1 = [_trip(T(2024, 1, 31, 12, 0), "2024-01"), _trip(T(2024, 1, 5, 8, 15), "2024-01"),
              _trip(T(2030, 1, 1), "2024-01"), _trip(None, "2024-01")]
    batch2 = [_trip(T(2024, 1, 29, 12, 0), "2024-02"), _trip(T(2024, 1, 29, 12, 30), "2024-02"),
              _trip(T(2024, 2, 3, 7, 5), "2024-02"), _trip(T(2023, 12, 1), "2024-02")]
    root = work_dir(spark, "test-hourly")
    _deliver(spark, spark.createDataFrame(batch1, TRIP_SCHEMA), f"{root}/in", "a.parquet", 0)
    _deliver(spark, spark.createDataFrame(batch2, TRIP_SCHEMA), f"{root}/in", "b.parquet", 1)
    out = run_hourly_pickups(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt")
    got = sorted((r["window_start"], r["n_trips"]) for r in out.collect())
    assert got == [
        (T(2024, 1, 5, 8), 1),
        (T(2024, 1, 29, 12), 1),
        (T(2024, 1, 31, 12), 1),
        (T(2024, 2, 3, 7), 1),
    ]


def test_hourly_batches_read_their_trips_once(spark):
    rows = [_trip(dt.datetime(2024, 1, 5, 8, k), "2024-01") for k in range(9)]
    read = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    batch = spark.createDataFrame(rows, TRIP_SCHEMA).mapInArrow(count, TRIP_SCHEMA)
    hourly_batch(spark, work_dir(spark, "test-hourly"), 48)(batch, 0)
    assert read.value == len(rows)


def test_zone_totals_do_not_depend_on_order(spark):
    path = data_dir("sf0.001")
    trips = trip_records(spark, path)
    months = months_of(trips)[:3]
    results = []
    for order in (months, list(reversed(months))):
        root = work_dir(spark, "test-zones")
        for i, m in enumerate(order):
            _deliver(spark, trips.where(F.col(MONTH) == m), f"{root}/in", f"{m}.parquet", i)
        results.append(spark_rows(run_zone_totals(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt")))
    exact = trips.where(F.col(MONTH).isin(months)).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("r")
    )
    assert_same_rows(results[0], spark_rows(exact))
    assert_same_rows(results[1], spark_rows(exact))


def test_zone_totals_keep_no_state_beside_their_table(spark):
    """Also trips without a zone stay one row when they come in several files."""
    rows = [_trip(dt.datetime(2024, 1, day), "2024-01", float(day)) for day in (1, 2)]  # made up for the test
    rows = [[None if name == "PULocationID" else v for name, v in zip(TRIP_SCHEMA.names, row)] for row in rows]
    root = work_dir(spark, "test-zones")
    for i, row in enumerate(rows):
        _deliver(spark, spark.createDataFrame([row], TRIP_SCHEMA), f"{root}/in", f"{i}.parquet", i)
    totals = run_zone_totals(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt")
    assert spark_rows(totals) == [(None, 2, 3.0)]
    assert not fs.exists(spark, f"{root}/ckpt/state")


def test_file_status_keeps_latest_attempt(spark):
    T = dt.datetime
    # Made-up download attempts: an error, a time-out, then success; and a file that never succeeds.
    attempts = [
        (1, "u", "f1", "2024-01", T(2024, 3, 1, 10), 503, "text/html", 10),
        (2, "u", "f1", "2024-01", T(2024, 3, 1, 11), None, None, None),
        (3, "u", "f1", "2024-01", T(2024, 3, 1, 12), 200, "application/octet-stream", 999),
        (4, "u", "f2", "2024-02", T(2024, 3, 2, 10), 404, "text/html", 5),
        (5, "u", "f2", "2024-02", T(2024, 3, 2, 11), None, None, None),
    ]
    root = work_dir(spark, "test-status")
    for i, row in enumerate(attempts):
        _deliver(spark, spark.createDataFrame([row], MANIFEST_SCHEMA), f"{root}/in", f"a{i}.parquet", i)
    out = {r["file_name"]: r for r in run_file_status(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt").collect()}
    assert (out["f1"]["attempts"], out["f1"]["last_status"], out["f1"]["ever_ok"]) == (3, 200, True)
    assert (out["f2"]["attempts"], out["f2"]["last_status"], out["f2"]["ever_ok"]) == (2, None, False)
    assert out["f2"]["last_requested_at"] == T(2024, 3, 2, 11)


def test_month_file_loader_recovers_from_a_failed_batch(spark, monkeypatch):
    """The first run dies while writing a fact partition; the restarted stream replays and finishes it."""
    from tripstar.plans.warehouse import Warehouse

    path = data_dir("sf0.001")
    trips = trip_records(spark, path)
    months = months_of(trips)[:2]
    root = work_dir(spark, "test-stream-fail")
    src, wh_root, ckpt = f"{root}/in", f"{root}/wh", f"{root}/ckpt"
    for i, m in enumerate(months):
        _deliver(spark, trips.where(F.col(MONTH) == m), src, f"{m}.parquet", i)
    original = Warehouse._write_partition
    calls = {"fact": 0}

    def failing(self, df, table, column, value, max_rows=None):
        if table == "fact_table" and value == months[1] and calls["fact"] == 0:
            calls["fact"] += 1
            original(self, df.limit(5), table, column, value, max_rows)
            raise RuntimeError("executor lost while writing the fact")
        return original(self, df, table, column, value, max_rows)

    monkeypatch.setattr(Warehouse, "_write_partition", failing)
    try:
        run_month_file_loader(spark, src, wh_root, ckpt)
    except Exception:
        pass
    assert Warehouse(spark, wh_root).finished_months() == months[:1]
    wh = run_month_file_loader(spark, src, wh_root, ckpt)
    assert wh.finished_months() == months
    expected = loads.bulk_warehouse(spark, trips.where(F.col(MONTH).isin(months))).fact()
    assert_same_rows(spark_rows(wh.fact()), spark_rows(expected))
