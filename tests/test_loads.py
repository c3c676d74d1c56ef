"""Dimensions, fact and star view against DuckDB statements, and load behaviour.

The bulk build and the month-by-month loads must give the same tables; a
repeated month must change nothing; an interrupted month must finish as if
it had run once.
"""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir, duck_rows, odd_dir, spark_rows
from pyspark.sql import functions as F

from tripstar.model import DATETIME_COLUMNS, MONTH, STAR_COLUMNS, TRIP_COLUMNS, TRIP_ID, VALUE_DIMENSIONS
from tripstar.operators.dimensions import build_dimension
from tripstar.plans import loads
from tripstar.plans.warehouse import Warehouse
from tripstar.session import work_dir
from tripstar.sources.tables import trip_records
from tripstar.sources.trips import month_rows, months_of

FOLDERS = ["sf0.01"] + (["odd"] if odd_dir() else [])


def _folder(name):
    return odd_dir() if name == "odd" else data_dir(name)


@pytest.fixture(scope="module", params=FOLDERS)
def bulk(request, spark):
    path = _folder(request.param)
    trips = trip_records(spark, path)
    return path, loads.bulk_warehouse(spark, trips)


def test_value_dimensions_match_sql(bulk):
    path, wh = bulk
    sql = {
        "rate_code": loads.RATE_CODE_DIM_SQL,
        "payment_type": loads.PAYMENT_TYPE_DIM_SQL,
        "passenger_count": loads.PASSENGER_COUNT_DIM_SQL,
        "trip_distance": loads.TRIP_DISTANCE_DIM_SQL,
    }
    for spec in VALUE_DIMENSIONS:
        assert_same_rows(spark_rows(wh.dimension(spec)), duck_rows(path, sql[spec.name]))


def test_datetime_dimension_matches_sql(bulk):
    path, wh = bulk
    assert_same_rows(spark_rows(wh.datetime_dim()), duck_rows(path, loads.DATETIME_DIM_SQL))


def test_fact_matches_sql(bulk):
    path, wh = bulk
    assert_same_rows(spark_rows(loads.fact_columns(wh.fact())), duck_rows(path, loads.FACT_LOAD_SQL))


def test_star_view_matches_sql(bulk, spark):
    path, wh = bulk
    view = wh.star_view()
    assert view.columns == STAR_COLUMNS
    assert_same_rows(spark_rows(view), duck_rows(path, loads.STAR_VIEW_SQL))
    assert spark.table("star_view").count() == view.count()


def test_labelled_star_view_matches_sql(bulk):
    path, wh = bulk
    assert_same_rows(spark_rows(wh.labelled_star_view()), duck_rows(path, loads.LABELLED_STAR_VIEW_SQL))


def test_gapless_ids(bulk):
    _, wh = bulk
    fact = wh.fact()
    stats = fact.agg(F.min(TRIP_ID), F.max(TRIP_ID), F.countDistinct(TRIP_ID), F.count(F.lit(1))).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    dt = wh.datetime_dim()
    stats = dt.agg(F.min("datetime_id"), F.max("datetime_id"), F.countDistinct("datetime_id"), F.count(F.lit(1))).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


@pytest.mark.parametrize(
    "name,sql",
    [
        ("dim_datetime_per_load", loads.DIM_DATETIME_PER_LOAD_SQL),
        ("dimension_create", loads.DIMENSION_CREATE_SQL),
        ("dimension_merge", loads.DIMENSION_MERGE_SQL),
        ("preview_new_members", loads.PREVIEW_NEW_MEMBERS_SQL),
        ("trip_lineage", loads.TRIP_LINEAGE_SQL),
        ("high_water_marks", loads.HIGH_WATER_MARKS_SQL),
        ("upload_batches", loads.UPLOAD_BATCHES_SQL),
        ("month_reconciliation", loads.MONTH_RECONCILIATION_SQL),
        ("unmatched_star_rows", loads.UNMATCHED_STAR_ROWS_SQL),
        ("orphan_datetime_members", loads.ORPHAN_DATETIME_MEMBERS_SQL),
        ("star_fanout_check", loads.STAR_FANOUT_CHECK_SQL),
        ("load_month", loads.LOAD_MONTH_SQL),
        ("rerun_loaded_month", loads.RERUN_LOADED_MONTH_SQL),
        ("load_drifted_month", loads.LOAD_DRIFTED_MONTH_SQL),
    ],
)
def test_load_jobs_match_sql(spark, name, sql):
    path = data_dir("sf0.001")
    assert_same_rows(spark_rows(getattr(loads, name)(spark, path)), duck_rows(path, sql))


def test_upload_batches_small_size(spark):
    path = data_dir("sf0.001")
    out = loads.upload_batches(spark, path, size=100).collect()
    trips = trip_records(spark, path)
    per_month = {r[0]: r[1] for r in trips.groupBy(MONTH).count().collect()}
    for month, n in per_month.items():
        batches = sorted((r["batch"], r["n_rows"]) for r in out if r[MONTH] == month)
        assert len(batches) == -(-n // 100)
        assert all(b[1] == 100 for b in batches[:-1])
        assert sum(b[1] for b in batches) == n


@pytest.mark.parametrize("folder", ["sf0.001"] + (["odd"] if odd_dir() else []))
def test_monthly_loads_equal_bulk_build(spark, folder):
    """Loading month by month gives the bulk build's tables; a repeated month changes nothing."""
    path = _folder(folder)
    trips = trip_records(spark, path)
    bulk = loads.bulk_warehouse(spark, trips)
    inc = Warehouse(spark, work_dir(spark, "test-inc"))
    results = loads.backfill(inc, trips)
    assert [r.status for r in results] == ["loaded"] * len(results)
    for spec in VALUE_DIMENSIONS:
        assert_same_rows(spark_rows(inc.dimension(spec)), spark_rows(bulk.dimension(spec)))
    assert_same_rows(spark_rows(inc.datetime_dim()), spark_rows(bulk.datetime_dim()))
    assert_same_rows(spark_rows(inc.fact()), spark_rows(bulk.fact()))
    assert_same_rows(spark_rows(inc.load_log()), spark_rows(bulk.load_log()))
    before = sorted(spark_rows(inc.table_states()))
    assert inc.load_month(month_rows(trips, "2024-06"), "2024-06").status == "skipped"
    assert sorted(spark_rows(inc.table_states())) == before


def test_interrupted_load_finishes_as_one_run(spark):
    """A load stopped after its dimensions and part of its fact files is redone cleanly."""
    path = data_dir("sf0.001")
    trips = trip_records(spark, path)
    months = months_of(trips)
    last = months[-1]
    wh = loads.bulk_warehouse(spark, trips.where(F.col(MONTH) < last))
    rows = month_rows(trips, last)
    # Leave the state a stopped run would: new dimension versions and datetime
    # members, and a fact partition holding only part of the month.
    from tripstar.plans.warehouse import DimensionStore

    prev = months[-2]
    for spec in VALUE_DIMENSIONS:
        DimensionStore(spark, wh.root, spec).merge(rows, last, prev)
    partial = rows.limit(10).withColumn(TRIP_ID, F.lit(999_999).cast("bigint"))
    wh._write_partition(partial.drop(MONTH), "fact_table", MONTH, last)
    assert wh.finished_months() == months[:-1]
    result = wh.load_month(rows, last)
    assert result.status == "loaded"
    expected = loads.bulk_warehouse(spark, trips)
    assert_same_rows(spark_rows(wh.fact()), spark_rows(expected.fact()))
    assert_same_rows(spark_rows(wh.datetime_dim()), spark_rows(expected.datetime_dim()))
    for spec in VALUE_DIMENSIONS:
        assert_same_rows(spark_rows(wh.dimension(spec)), spark_rows(expected.dimension(spec)))


def test_merge_equals_build_from_both(spark):
    trips = trip_records(spark, data_dir("sf0.001"))
    a, b = month_rows(trips, "2024-01"), month_rows(trips, "2024-02")
    for spec in VALUE_DIMENSIONS:
        merged = build_dimension(b, spec, build_dimension(a, spec))
        assert_same_rows(spark_rows(merged), spark_rows(build_dimension(a.unionByName(b), spec)))


def test_fact_keeps_columns_and_types(spark):
    path = data_dir("sf0.001")
    df = loads.load_month(spark, path)
    assert df.columns == TRIP_COLUMNS + [TRIP_ID]
    assert dict(df.dtypes)[TRIP_ID] == "bigint"
    assert dict(df.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"


def test_datetime_columns(spark):
    df = loads.dim_datetime_per_load(spark, data_dir("sf0.001"))
    assert df.columns == DATETIME_COLUMNS


def test_results_do_not_depend_on_time_zone_or_partitioning(spark):
    path = data_dir("sf0.001")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        trips = trip_records(spark, path).repartition(7)
        wh = loads.bulk_warehouse(spark, trips)
        assert_same_rows(spark_rows(wh.star_view(name=None)), duck_rows(path, loads.STAR_VIEW_SQL))
        assert_same_rows(spark_rows(wh.datetime_dim().drop(MONTH)), duck_rows(path, loads.DIM_DATETIME_SQL))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
