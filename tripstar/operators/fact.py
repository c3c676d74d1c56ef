"""Fact rows: every source row and column of a load, plus a gapless tripID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.calendar import hour_number
from tripstar.functions.values import normalized_double
from tripstar.model import DROPOFF, PICKUP, TRIP_ID
from tripstar.operators.numbering import number_in_buckets


def fact_order(df: DataFrame, leading: list[str] | None = None, exclude: list[str] | None = None) -> list[Column]:
    """Total order of a load's rows: pickup, dropoff, then the other columns in table order.

    NULLs sort last and NaN above every number; -0.0 sorts as 0.0; text
    compares by code point.  ``leading`` columns come first (a bulk build
    orders by source month before anything else).
    """
    leading = leading or []
    skip = {PICKUP, DROPOFF, *leading, *(exclude or [])}
    names = leading + [PICKUP, DROPOFF] + [c for c in df.columns if c not in skip]
    order = []
    for name in names:
        dtype = df.schema[name].dataType
        col = normalized_double(name) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.col(name)
        order.append(col.asc_nulls_last())
    return order


def new_fact_rows(
    rows: DataFrame, after: int = 0, leading: list[str] | None = None, exclude: list[str] | None = None
) -> DataFrame:
    """The load's rows, duplicates kept, with tripID = after+1 .. after+N in :func:`fact_order`.

    ``exclude`` names derived columns that play no part in the order.
    """
    return new_fact_rows_counted(rows, after, leading, exclude)[0]


def new_fact_rows_counted(
    rows: DataFrame,
    after: int = 0,
    leading: list[str] | None = None,
    exclude: list[str] | None = None,
    counted: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """:func:`new_fact_rows` and the number of rows.

    ``counted`` may give the same trips from a cheaper plan, to count them by hour of pickup.
    """
    buckets = {**{name: F.col(name) for name in leading or []}, "hour": hour_number(PICKUP)}
    order = fact_order(rows, leading, exclude)
    return number_in_buckets(rows, order, TRIP_ID, after, buckets, rows if counted is None else counted, leading)
