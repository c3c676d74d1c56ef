"""Ingest jobs: landing monthly files, reading month ranges and converting drifted files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.conform import conform_trip_text as conform_rows
from tripstar.model import MONTH
from tripstar.session import work_dir
from tripstar.sources.landing import land_months
from tripstar.sources.tables import (
    TRIP_RECORDS,
    TRIP_TEXT_ROWS,
    file_manifest,
    table_path,
    trip_text_rows,
)
from tripstar.sources.trips import read_month_range as read_range
from tripstar.sources.trips import rejected

VALIDATION_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "RatecodeID",
    "payment_type",
    "PULocationID",
    "DOLocationID",
    "total_amount",
    "reason",
]


def extract_months_to_raw(spark: SparkSession, data_dir: str, raw_root: str | None = None) -> DataFrame:
    """Land every requested month in a raw zone and report each as landed, missing or failed.

    ``raw_root`` receives ``raw/`` (partitioned by source_month) and
    ``quarantine/``; by default a fresh folder below the checkpoint folder.
    """
    root = raw_root or work_dir(spark, "raw")
    sources = [spark.read.parquet(table_path(data_dir, t)) for t in (TRIP_RECORDS, TRIP_TEXT_ROWS)]
    report = land_months(file_manifest(spark, data_dir), sources, f"{root}/raw", f"{root}/quarantine")
    return report


def read_month_range(spark: SparkSession, data_dir: str, first: str = "2024-01", last: str = "2025-01") -> DataFrame:
    """Trip rows of the months first..last from both delivered tables, in the model's types."""
    paths = [table_path(data_dir, t) for t in (TRIP_RECORDS, TRIP_TEXT_ROWS)]
    return read_range(spark, paths, first, last)


def conform_trip_text(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The drifted month converted to the model's types; rejected rows go to a quarantine folder."""
    raw = trip_text_rows(spark, data_dir)
    target = quarantine or work_dir(spark, "quarantine")
    rejected(raw).write.mode("overwrite").parquet(target)
    return conform_rows(raw)


def validate_trip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the drifted month that cannot convert, with the first reason found."""
    return rejected(trip_text_rows(spark, data_dir)).select(*VALIDATION_COLUMNS)


def month_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each monthly load as delivered, before any conversion or rejection."""
    parts = [spark.read.parquet(table_path(data_dir, t)).select(MONTH) for t in (TRIP_RECORDS, TRIP_TEXT_ROWS)]
    return parts[0].unionByName(parts[1]).groupBy(MONTH).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


MONTH_ROW_COUNTS_SQL = """
SELECT source_month, count(*) AS n_rows
FROM (SELECT source_month FROM trip_records UNION ALL SELECT source_month FROM trip_text_rows)
GROUP BY 1
"""

__all__ = [
    "conform_trip_text",
    "extract_months_to_raw",
    "month_row_counts",
    "read_month_range",
    "validate_trip_text",
]


# ------------------------------------------- DuckDB statements of the results
_TS_PATTERN = r"'^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d)(\.\d{1,6})?$'"


def _parsed_sql(col: str) -> str:
    """DuckDB expression converting a timestamp text as the conversion rules state."""
    s = f"trim({col})"

    def g(i: int) -> str:
        return f"regexp_extract({s}, {_TS_PATTERN}, {i})"

    micros = f"CAST(rpad(coalesce(nullif(substr({g(7)}, 2), ''), '0'), 6, '0') AS BIGINT)"
    made = (
        f"try(make_timestamp(CAST({g(1)} AS BIGINT), CAST({g(2)} AS BIGINT), CAST({g(3)} AS BIGINT), "
        f"CAST({g(4)} AS BIGINT), CAST({g(5)} AS BIGINT), CAST({g(6)} AS DOUBLE)))"
    )
    valid_parts = f"CAST({g(4)} AS INTEGER) < 24 AND CAST({g(5)} AS INTEGER) < 60"
    return (
        f"CASE WHEN regexp_matches({s}, {_TS_PATTERN}) AND {valid_parts} "
        f"THEN {made} + to_microseconds({micros}) END"
    )


def _code_ok_sql(col: str) -> str:
    return f"({col} IS NULL OR (NOT isnan({col}) AND abs({col}) < 9e18 AND {col} = floor({col})))"


_CHECKED_SQL = f"""
SELECT *,
       {_parsed_sql("tpep_pickup_datetime")} AS __pickup,
       {_parsed_sql("tpep_dropoff_datetime")} AS __dropoff
FROM trip_text_rows
"""
_REASON_SQL = f"""
CASE WHEN tpep_pickup_datetime IS NOT NULL AND __pickup IS NULL THEN 'bad_pickup'
     WHEN tpep_dropoff_datetime IS NOT NULL AND __dropoff IS NULL THEN 'bad_dropoff'
     WHEN NOT ({_code_ok_sql("passenger_count")} AND {_code_ok_sql("RatecodeID")} AND {_code_ok_sql("payment_type")})
     THEN 'bad_code' END
"""
VALIDATE_TRIP_TEXT_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, RatecodeID, payment_type,
       PULocationID, DOLocationID, total_amount, reason
FROM (SELECT *, {_REASON_SQL} AS reason FROM ({_CHECKED_SQL})) WHERE reason IS NOT NULL
"""
CONFORM_TRIP_TEXT_SQL = f"""
SELECT VendorID, __pickup AS tpep_pickup_datetime, __dropoff AS tpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, CAST(RatecodeID AS BIGINT) AS RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, CAST(payment_type AS BIGINT) AS payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, source_month
FROM (SELECT *, {_REASON_SQL} AS reason FROM ({_CHECKED_SQL})) WHERE reason IS NULL
"""
READ_MONTH_RANGE_SQL = f"""
SELECT * FROM trip_records WHERE source_month BETWEEN '2024-01' AND '2025-01'
UNION ALL
SELECT * FROM ({CONFORM_TRIP_TEXT_SQL}) WHERE source_month BETWEEN '2024-01' AND '2025-01'
"""
EXTRACT_MONTHS_TO_RAW_SQL = """
WITH req AS (SELECT source_month, max(file_name) AS file_name,
                    bool_or(coalesce(http_status = 200, false)) AS ok
             FROM file_manifest GROUP BY 1),
cnt AS (SELECT source_month, count(*) AS n
        FROM (SELECT source_month FROM trip_records UNION ALL SELECT source_month FROM trip_text_rows) GROUP BY 1)
SELECT r.source_month, r.file_name,
       CASE WHEN NOT r.ok THEN 'missing' WHEN coalesce(c.n, 0) = 0 THEN 'failed' ELSE 'landed' END AS status,
       CASE WHEN r.ok AND coalesce(c.n, 0) > 0 THEN c.n ELSE 0 END AS n_rows
FROM req r LEFT JOIN cnt c USING (source_month)
"""
