"""Estimates within their stated error of exact values; the sample within its count bounds."""

from __future__ import annotations

import math
from collections import Counter

from conftest import data_dir, duck_rows
from pyspark.sql import functions as F

from tripstar.plans import reports as jobs
from tripstar.sources.tables import trip_records

PATH = data_dir("sf0.01")


def _lower_quantile(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_distinct_pairs_within_five_percent(spark):
    est = {r[0]: r[1] for r in jobs.approx_distinct_datetime_pairs(spark, PATH).collect()}
    exact = dict(
        duck_rows(
            PATH,
            "SELECT source_month, count(*) FROM (SELECT DISTINCT source_month, tpep_pickup_datetime, "
            "tpep_dropoff_datetime FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL) GROUP BY 1",
        )
    )
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_fare_quantiles_within_five_percent(spark):
    est = {r[0]: r for r in jobs.approx_fare_quantiles(spark, PATH).collect()}
    fares = {}
    for month, fare in duck_rows(PATH, "SELECT source_month, fare_amount FROM trip_records"):
        fares.setdefault(month, []).append(fare)
    for month, values in fares.items():
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = _lower_quantile(values, q)
            assert abs(est[month][col] - exact) <= 0.05 * abs(exact)


def test_duration_median_within_five_percent(spark):
    est = {r[0]: r for r in jobs.approx_duration_median_by_zone(spark, PATH).collect()}
    rows = duck_rows(
        PATH,
        "SELECT PULocationID, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS m "
        "FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL",
    )
    per_zone = {}
    for zone, m in rows:
        if 0 < m <= 1440:
            per_zone.setdefault(zone, []).append(m)
    assert est.keys() == per_zone.keys()
    for zone, values in per_zone.items():
        assert est[zone]["n_trips"] == len(values)
        exact = _lower_quantile(values, 0.5)
        assert abs(est[zone]["median_minutes"] - exact) <= 0.05 * exact


def test_sample_size_and_rows(spark):
    trips = trip_records(spark, PATH)
    n = trips.count()
    sample = jobs.sample_trips(spark, PATH)
    k = sample.count()
    bound = 5 * math.sqrt(0.0099 * n) + 1
    assert abs(k - 0.01 * n) <= bound
    src = Counter(tuple(r) for r in trips.where(F.col("PULocationID") > 0).collect())
    got = Counter(tuple(r) for r in sample.collect())
    for row, c in got.items():
        if not any(isinstance(v, float) and math.isnan(v) for v in row):
            assert src[row] >= c


def test_top_zone_pairs_are_the_busiest(spark):
    got = jobs.approx_top_zone_pairs(spark, PATH).collect()
    counts = sorted((c for *_, c in duck_rows(PATH, "SELECT PULocationID, DOLocationID, count(*) FROM trip_records GROUP BY 1, 2")), reverse=True)
    c20 = counts[19]
    assert len(got) == 20
    assert all(r["est_trips"] >= 0.98 * c20 for r in got)
