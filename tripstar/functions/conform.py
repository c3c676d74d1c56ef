"""Conversion of a month delivered with drifted types to the model's types.

A drifted file stores both timestamps as text and the three codes as doubles.
Text converts when, after trimming white space, it reads
``YYYY-MM-DD HH:MM:SS`` (or with ``T`` between date and time), optionally
followed by ``.`` and one to six fraction digits, and names a real calendar
date and time.  It is read as wall-clock time.  A code converts when it is
NULL or a whole number.  A row converts only if all five columns convert;
the others are quarantined with the first failing check as their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.values import WHITE_SPACE
from tripstar.model import DROPOFF, PICKUP, TRIP_SCHEMA

TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d)(\.\d{1,6})?$"
CODE_COLUMNS = ["passenger_count", "RatecodeID", "payment_type"]
# Reasons, in the order they are checked.
REASONS = ["bad_pickup", "bad_dropoff", "bad_code"]
# A double code from -_CODE_RANGE to below _CODE_RANGE fits a bigint.
_CODE_RANGE = 2.0**63


def parse_wallclock(text: Column | str) -> Column:
    """Timestamp of a text value, or NULL when it does not convert (or is NULL)."""
    text = F.col(text) if isinstance(text, str) else text
    s = F.btrim(text, F.lit(WHITE_SPACE))

    def part(i: int) -> Column:
        return F.regexp_extract(s, TIMESTAMP_TEXT, i)

    frac = F.regexp_extract(s, TIMESTAMP_TEXT, 7)
    seconds = F.concat(part(6), F.when(frac == "", F.lit("")).otherwise(frac)).cast("decimal(16,6)")
    made = F.try_make_timestamp_ntz(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds,
    )
    return F.when(s.rlike(TIMESTAMP_TEXT), made)


def timestamp_converts(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return text.isNull() | parse_wallclock(text).isNotNull()


def code_converts(code: Column | str) -> Column:
    code = F.col(code) if isinstance(code, str) else code
    whole = (~F.isnan(code)) & (code >= -_CODE_RANGE) & (code < _CODE_RANGE) & (code == F.floor(code))
    return code.isNull() | F.coalesce(whole, F.lit(False))


def reject_reason(df: DataFrame) -> Column:
    """First failing check of a drifted row, NULL when the row converts."""
    types = dict(df.dtypes)

    def time_converts(name: str) -> Column:
        return timestamp_converts(name) if types.get(name) == "string" else F.lit(True)

    codes_ok = F.lit(True)
    for c in (c for c in CODE_COLUMNS if c in types):
        codes_ok = codes_ok & code_converts(c)
    return (
        F.when(~time_converts(PICKUP), F.lit(REASONS[0]))
        .when(~time_converts(DROPOFF), F.lit(REASONS[1]))
        .when(~codes_ok, F.lit(REASONS[2]))
    )


def conform_trip_text(df: DataFrame) -> DataFrame:
    """Rows of a drifted file that convert, in the model's columns and types, then any other columns.

    Use together with :func:`reject_reason` to quarantine the other rows; the
    two partition the input.
    """
    types = dict(df.dtypes)
    conv = df.where(reject_reason(df).isNull())
    exprs = []
    for f in TRIP_SCHEMA.fields:
        if f.name not in types:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name in (PICKUP, DROPOFF):
            src = F.col(f.name)
            exprs.append(
                (parse_wallclock(src) if types[f.name] == "string" else src.cast(f.dataType)).alias(f.name)
            )
        elif f.name in CODE_COLUMNS:
            exprs.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            exprs.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return conv.select(*exprs, *[c for c in df.columns if c not in TRIP_SCHEMA.fieldNames()])
