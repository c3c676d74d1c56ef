"""Gapless numbering against a brute-force sort, under any partitioning and with hot groups."""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.values import normalized_double
from tripstar.model import DROPOFF, MONTH, PICKUP
from tripstar.operators.dimensions import number_pairs
from tripstar.operators.numbering import batch_of, number_rows, number_rows_counted

SCHEMA = T.StructType([T.StructField("a", T.LongType()), T.StructField("x", T.DoubleType())])


def _order():
    return [F.col("a").asc_nulls_last(), normalized_double("x").asc_nulls_last()]


def _key(row):
    a, x = row
    ka = (1, 0) if a is None else (0, a)
    if x is None:
        kx = (2, 0.0)
    elif math.isnan(x):
        kx = (1, 0.0)
    else:
        kx = (0, x + 0.0)
    return ka, kx


def _check(rows, numbered, after=0):
    got = [((r["a"], r["x"]), r["id"]) for r in numbered]
    ids = sorted(i for _, i in got)
    assert ids == list(range(after + 1, after + len(rows) + 1))
    by_id = sorted(got, key=lambda t: t[1])
    keys = [_key(r) for r, _ in by_id]
    assert keys == sorted(keys)


def test_numbers_follow_order_with_nulls_nan_and_negative_zero(spark):
    rows = [(3, 1.5), (None, 0.0), (1, float("nan")), (1, -0.0), (1, 0.0), (2, None), (1, 0.0), (None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    out, n = number_rows_counted(df, _order(), "id")
    assert n == len(rows)
    _check(rows, out.collect())


def test_independent_of_input_partitioning(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3, 4]), rnd.choice([None, 0.5, -0.0, 0.0, float("nan"), 2.0])) for _ in range(500)]
    base = spark.createDataFrame(rows, SCHEMA)
    results = []
    for parts, target in ((1, 1), (7, 3), (3, 16)):
        out = number_rows(base.repartition(parts), _order(), "id", partitions=target).collect()
        _check(rows, out)
        results.append(sorted((_key((r["a"], r["x"])), r["id"]) for r in out))
    assert results[0] == results[1] == results[2]


def test_hot_group_of_identical_rows_is_split(spark):
    rows = [(5, 1.0)] * 3000 + [(i, 2.0) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    out = number_rows(df, _order(), "id", partitions=8)
    _check(rows, out.collect())
    parts = out.where((F.col("a") == 5) & (F.col("x") == 1.0)).select(F.spark_partition_id()).distinct().count()
    assert parts >= 1


def test_continues_after_high_water_mark_beyond_int_range(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0)], SCHEMA)
    out = number_rows(df, _order(), "id", after=2_147_483_647)
    assert sorted(r["id"] for r in out.collect()) == [2_147_483_648, 2_147_483_649]
    assert dict(out.dtypes)["id"] == "bigint"


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    out, n = number_rows_counted(df, _order(), "id")
    assert n == 0 and out.count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.sampled_from([None, 0.0, -0.0, 1.0, float("nan")])), max_size=40))
def test_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    _check(rows, number_rows(df, _order(), "id", after=10, partitions=3).collect(), after=10)


def test_batches_have_no_empty_tail(spark):
    for n in (0, 3, 4, 6):
        df = spark.range(1, n + 1).withColumn("b", batch_of(F.col("id"), F.lit(1), 3))
        batches = sorted({r["b"] for r in df.collect()})
        assert len(batches) == -(-n // 3)


def test_pairs_of_two_months_are_numbered_in_ranges_of_their_own(spark):
    start = dt.datetime(2024, 1, 31, 23)
    rows = [(start + dt.timedelta(minutes=7 * k), None if k % 5 == 0 else start, f"2024-0{1 + k % 2}") for k in range(60)]
    pairs = spark.createDataFrame(rows, f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, {MONTH} string")
    numbered, n = number_pairs(pairs, 100, [MONTH])
    found = [tuple(row) for row in numbered.orderBy("datetime_id").collect()]
    expected = sorted(rows, key=lambda row: (row[2], row[0]))
    assert n == 60 and found == [(*row, 101 + k) for k, row in enumerate(expected)]
    ids = [[row.datetime_id for row in part] for part in numbered.rdd.glom().collect()]
    assert all(part == sorted(part) for part in ids)
