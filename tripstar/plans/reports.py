"""Report jobs: each reads the trip records of a data folder and returns one report.

These are the entry points a scheduler calls with a session and the folder
of input tables; the DataFrame logic lives in :mod:`tripstar.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import approx, quality, reports
from tripstar.sources.tables import trip_records


def trips_by_payment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_payment_month(trip_records(spark, data_dir))


def trips_by_rate_code_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_rate_code_month(trip_records(spark, data_dir))


def revenue_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_weekday_hour(trip_records(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trip_counts(trip_records(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_kpis(trip_records(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_pickup_zones(trip_records(spark, data_dir))


def zone_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_pair_volume(trip_records(spark, data_dir))


def passenger_count_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.passenger_count_mix(trip_records(spark, data_dir))


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tip_share_by_payment(trip_records(spark, data_dir))


def vendor_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_month_summary(trip_records(spark, data_dir))


def store_forward_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_forward_share(trip_records(spark, data_dir))


def trip_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_duration_by_hour(trip_records(spark, data_dir))


def fare_per_mile_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fare_per_mile_by_rate(trip_records(spark, data_dir))


def peak_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_hour_per_zone(trip_records(spark, data_dir))


def zone_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_month_growth(trip_records(spark, data_dir))


def payment_mix_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_mix_by_zone(trip_records(spark, data_dir))


def running_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_revenue_by_day(trip_records(spark, data_dir))


def weekday_weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_weekend_split(trip_records(spark, data_dir))


def amount_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_totals_by_month(trip_records(spark, data_dir))


def null_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_key_report(trip_records(spark, data_dir))


def unlabelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unlabelled_codes(trip_records(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_trip_rows(trip_records(spark, data_dir))


def late_filed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_filed_trips(trip_records(spark, data_dir))


def out_of_range_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_range_pickups(trip_records(spark, data_dir))


def negative_amount_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_amount_trips(trip_records(spark, data_dir))


def amount_mismatch_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.amount_mismatch_trips(trip_records(spark, data_dir))


def invalid_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_duration_trips(trip_records(spark, data_dir))


def flag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_variants(trip_records(spark, data_dir))


def recurring_datetime_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.recurring_datetime_pairs(trip_records(spark, data_dir))


def approx_distinct_datetime_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_datetime_pairs(trip_records(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles(trip_records(spark, data_dir))


def approx_top_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_zone_pairs(trip_records(spark, data_dir))


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_trips(trip_records(spark, data_dir))


def approx_duration_median_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_duration_median_by_zone(trip_records(spark, data_dir))


def peak_active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_active_trips(trip_records(spark, data_dir))
