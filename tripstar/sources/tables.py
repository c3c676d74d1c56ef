"""The input tables of a trip data folder.

A data folder holds ``trip_records.parquet`` (monthly files in the model's
types, tagged with ``source_month``), ``trip_text_rows.parquet`` (a month
delivered with drifted types) and ``file_manifest.parquet`` (the log of
download attempts for the monthly files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.sources.trips import read_trips

TRIP_RECORDS = "trip_records"
TRIP_TEXT_ROWS = "trip_text_rows"
FILE_MANIFEST = "file_manifest"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records in the model's types."""
    return read_trips(spark, table_path(data_dir, TRIP_RECORDS))


def trip_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drifted month as delivered: text timestamps, codes as doubles."""
    return spark.read.parquet(table_path(data_dir, TRIP_TEXT_ROWS))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, FILE_MANIFEST))
