"""Monthly trip files: reading them in the model's types.

Files of different months may store a column with different types (codes as
doubles, for example), and Parquet's schema merging fails on long versus
double.  Each file is therefore cast to the model's types on its own before
files are combined with ``unionByName``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.conform import CODE_COLUMNS, conform_trip_text, reject_reason
from tripstar.model import DROPOFF, MONTH, PICKUP, TRIP_SCHEMA
from tripstar.sources.columns import spelt_like, stack_tables


#: A month in the name of a file.
MONTH_PATTERN = r"\d{4}-(?:0[1-9]|1[0-2])"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with the schema of its files."""
    return spark.read.parquet(path)


def to_model_types(df: DataFrame) -> DataFrame:
    """Cast the model's columns to the model's types; other columns pass through after them.

    Only for columns whose values already have the model's meaning (numbers
    as numbers, timestamps as timestamps); drifted text goes through
    :func:`conform_trip_text` instead.
    """
    df = spelt_like(df, TRIP_SCHEMA.names)
    known = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields if f.name in df.columns]
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields if f.name not in df.columns]
    extra = [F.col(c) for c in df.columns if c not in TRIP_SCHEMA.fieldNames()]
    out = df.select(*known, *missing, *extra)
    return out.select(*TRIP_SCHEMA.fieldNames(), *[c for c in df.columns if c not in TRIP_SCHEMA.fieldNames()])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trip records in the model's types."""
    return to_model_types(spark.read.parquet(path))


def month_rows(trips: DataFrame, month: str) -> DataFrame:
    """The rows of one monthly file (a pushed-down filter, or partition pruning on a raw zone)."""
    return trips.where(F.col(MONTH) == F.lit(month))


def months_of(df: DataFrame) -> list[str]:
    """The distinct source months of a table, ascending.

    The result has one entry per monthly file, so it is small whatever the
    size of the table.
    """
    return [r[0] for r in df.select(MONTH).distinct().orderBy(MONTH).collect() if r[0] is not None]


def month_in_name(path: str) -> str | None:
    """The month that a file's or folder's own name holds."""
    found = re.search(MONTH_PATTERN, path.rstrip("/").rsplit("/", 1)[-1])
    return found[0] if found else None


def with_file_month(df: DataFrame, path: str) -> DataFrame:
    """Rows read from ``path``, tagged with the month of their file.

    The month stands in the name of the path, or else in the column ``source_month``, or else in the
    names of the files below the path; it is NULL for a file that names none.
    """
    df = spelt_like(df, [MONTH])
    named = month_in_name(path)
    if named:
        return df.withColumn(MONTH, F.lit(named))
    if MONTH in df.columns:
        return df
    return df.withColumn(MONTH, F.nullif(F.regexp_extract("_metadata.file_name", MONTH_PATTERN, 0), F.lit("")))


def is_drifted(df: DataFrame) -> bool:
    """True when a timestamp is stored as text or a code as a number with a fraction."""
    types = dict(df.dtypes)
    fractions = any(types.get(c, "").startswith(("double", "float", "decimal")) for c in CODE_COLUMNS)
    return fractions or any(types.get(c) == "string" for c in (PICKUP, DROPOFF))


def conformed(df: DataFrame) -> DataFrame:
    """Rows of a monthly file in the model's types; drifted rows that cannot convert are left out."""
    df = spelt_like(df, TRIP_SCHEMA.names)
    return conform_trip_text(df) if is_drifted(df) else to_model_types(df)


def rejected(df: DataFrame) -> DataFrame:
    """Rows of a drifted file that cannot convert, each with the first reason found."""
    df = spelt_like(df, TRIP_SCHEMA.names)
    if not is_drifted(df):
        return df.limit(0).withColumn("reason", F.lit(None).cast("string"))
    return df.withColumn("reason", reject_reason(df)).where(F.col("reason").isNotNull())


def read_month_range(
    spark: SparkSession,
    paths: list[str],
    first: str,
    last: str,
) -> DataFrame:
    """Rows of every file in ``paths`` whose source month lies in [first, last], in the model's types.

    Each file is conformed on its own (drifted text files convert and lose
    their rejected rows); values are otherwise unchanged.  The month is that of
    :func:`with_file_month`; a file named for a month outside the range is never
    opened.  Columns beyond the model's are kept: NULL where a file lacks them, and
    in a type that fits all files.  Raises ``ValueError`` if no file is in the range.
    """
    parts = []
    for path in paths:
        named = month_in_name(path)
        if named and not first <= named <= last:
            continue
        df = with_file_month(spark.read.parquet(path), path)
        parts.append(conformed(df.where(F.col(MONTH).between(first, last))))
    if not parts:
        raise ValueError(f"no file for {first} to {last}")
    return stack_tables(parts)
