"""Calendar parts of wall-clock timestamps.

Timestamps are ``timestamp_ntz``: Spark computes their parts without any
session time-zone shift, so a pickup filed at 02:30 on a spring-forward night
stays 02:30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.model import DROPOFF, PICKUP


def calendar_parts(ts: Column | str, prefix: str) -> dict[str, Column]:
    """Year, month (1-12), day of month, hour (0-23) and weekday (1 = Sunday .. 7 = Saturday)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        f"{prefix}_year": F.year(ts),
        f"{prefix}_month": F.month(ts),
        f"{prefix}_day": F.dayofmonth(ts),
        f"{prefix}_hour": F.hour(ts),
        f"{prefix}_weekday": F.dayofweek(ts),
    }


def pickup_date(ts: Column | str = PICKUP) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def wall_micros(start: Column, end: Column) -> Column:
    """Microseconds between two wall-clock timestamps.

    Their difference is an interval, which no time zone touches; timestamp_diff goes through
    the session's zone and loses or gains an hour where clocks change.
    """
    day, hour, minute, second = (F.extract(F.lit(part), end - start) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    minutes = (day.cast("long") * 24 + hour) * 60 + minute
    return minutes * 60_000_000 + (second * 1_000_000).cast("long")


def trip_minutes(pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF) -> Column:
    """Dropoff minus pickup in minutes, exact to the microsecond; NULL if either is NULL."""
    pickup = F.col(pickup) if isinstance(pickup, str) else pickup
    dropoff = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    return wall_micros(pickup, dropoff) / F.lit(60_000_000.0)


def hour_number(ts: str) -> Column:
    """The hours from 1970 to the hour of a wall-clock timestamp, a whole number that rises with it."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)
