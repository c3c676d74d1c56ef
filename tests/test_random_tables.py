"""Every statement-backed job on a small generated table full of awkward values.

The rows are made up for the test: NULL and NaN keys, -0.0 distances and
amounts, negative and huge values, flag spellings, duplicates, late and
far-off pickups, reversed and day-long trips and a spring-forward hour.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from conftest import assert_same_rows, duck_rows, spark_rows

from tripstar.model import TRIP_SCHEMA
from tripstar.plans import ingest, loads

MONTHS = ["2024-02", "2024-03", "2024-04"]


def _rows(seed: int = 11, n: int = 400):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        month = rnd.choice(MONTHS)
        y, m = int(month[:4]), int(month[5:])
        pickup = dt.datetime(y, m, rnd.randint(1, 28), rnd.randint(0, 23), rnd.randint(0, 59), rnd.choice([0, 30]))
        if rnd.random() < 0.08:
            pickup = pickup - dt.timedelta(days=rnd.choice([3, 40, 4000]))
        if rnd.random() < 0.03:
            pickup = dt.datetime(2024, 3, 10, 2, rnd.randint(0, 59))
        dropoff = pickup + dt.timedelta(minutes=rnd.choice([-5, 0, 7, 12, 12, 25, 2000]))
        if rnd.random() < 0.06:
            pickup = None
        if rnd.random() < 0.06:
            dropoff = None
        pc = rnd.choice([None, 0, 1, 1, 1, 2, 3, 6])
        dist = rnd.choice([None, float("nan"), -0.0, 0.0, 1.5, 2.25, 2.25, -1.0, 7000.0, 3.1])
        rate = rnd.choice([None, 1, 1, 1, 2, 5, 99])
        flag = rnd.choice([None, "N", "N", "Y", "n", " N", "y", "N "])
        pay = rnd.choice([0, 1, 1, 1, 2, 3, 4, 6])
        sign = -1.0 if pay in (3, 4) else 1.0
        fare = sign * rnd.choice([0.0, 5.5, 12.0, 30.25])
        tip = sign * rnd.choice([0.0, 1.5, 3.0]) if pay == 1 else 0.0 * sign
        parts = [fare, sign * 0.5, sign * 0.5, tip, 0.0 * sign, sign * 1.0]
        cong = rnd.choice([None, 2.5, 0.0])
        total = sum(parts) + (cong or 0.0) + rnd.choice([0.0, 0.0, 0.0, 0.01, 3.0])
        out.append(
            (rnd.choice([None, 1, 2, 6]), pickup, dropoff, pc, dist, rate, flag, rnd.choice([1, 237, 237, 161]),
             rnd.choice([161, 2, 237]), pay, *parts, total, cong, month)
        )
    out += out[:25]
    return out


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="random-trips-")
    df = spark.createDataFrame(_rows(), TRIP_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(path, "trip_records.parquet"))
    text = df.limit(30).selectExpr(
        *[
            f"CAST({c} AS STRING) AS {c}" if c.startswith("tpep") else
            f"CAST({c} AS DOUBLE) AS {c}" if c in ("passenger_count", "RatecodeID", "payment_type") else
            ("'2024-05' AS source_month" if c == "source_month" else c)
            for c in df.columns
        ]
    )
    text.coalesce(1).write.parquet(os.path.join(path, "trip_text_rows.parquet"))
    return path
LOAD_CASES = {
    "star_view": loads.STAR_VIEW_SQL,
    "labelled_star_view": loads.LABELLED_STAR_VIEW_SQL,
    "dim_datetime_per_load": loads.DIM_DATETIME_PER_LOAD_SQL,
    "month_reconciliation": loads.MONTH_RECONCILIATION_SQL,
    "unmatched_star_rows": loads.UNMATCHED_STAR_ROWS_SQL,
    "orphan_datetime_members": loads.ORPHAN_DATETIME_MEMBERS_SQL,
    "star_fanout_check": loads.STAR_FANOUT_CHECK_SQL,
    "preview_new_members": loads.PREVIEW_NEW_MEMBERS_SQL,
    "high_water_marks": loads.HIGH_WATER_MARKS_SQL,
}


@pytest.mark.parametrize("name", sorted(LOAD_CASES))
def test_load_job_on_generated_rows(spark, folder, name):
    assert_same_rows(spark_rows(getattr(loads, name)(spark, folder)), duck_rows(folder, LOAD_CASES[name]))


def test_conversion_on_generated_rows(spark, folder):
    for name, sql in (("conform_trip_text", ingest.CONFORM_TRIP_TEXT_SQL), ("validate_trip_text", ingest.VALIDATE_TRIP_TEXT_SQL)):
        assert_same_rows(spark_rows(getattr(ingest, name)(spark, folder)), duck_rows(folder, sql))
