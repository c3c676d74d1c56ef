"""Forecast of pickups per zone and hour, from a weekly season.

Most zones have less than one pickup an hour, so a zone's own count for an hour
of the week says little.  The forecast leans it towards what the zone would have
if its pickups followed the week of all zones together, as a few weeks more of
observations would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.model import PICKUP

ZONE = "PULocationID"
#: Weeks to learn from, and weeks that the common season counts for beside them.
WEEKS = 16
COMMON_WEEKS = 16


def _hour_of_week(time: Column) -> Column:
    return (F.dayofweek(time) - 1) * 24 + F.hour(time)


def forecast_zone_hours(trips: DataFrame, zones: DataFrame, first: dt.date, days: int, weeks: int = WEEKS) -> DataFrame:
    """Expected pickups of every zone in each hour of ``days`` days from ``first``.

    Learns from the pickups of the ``weeks`` weeks before ``first``, so pickups dated years away and
    missing ones have no part.  ``zones`` lists the zones in its column PULocationID.  Returns
    PULocationID, hour_start and predicted_trips, 0 for a zone without pickups in those weeks.
    Trips are counted in one pass; all that follows has at most 168 rows a zone.
    """
    day = F.to_date(PICKUP)
    recent = trips.where((day >= F.lit(first - dt.timedelta(weeks=weeks))) & (day < F.lit(first)))
    counts = recent.groupBy(ZONE, _hour_of_week(F.col(PICKUP)).alias("slot")).agg(F.count(F.lit(1)).alias("own"))
    season = counts.groupBy("slot").agg(F.sum("own").alias("common"))
    totals = counts.groupBy(ZONE).agg(F.sum("own").alias("total"))
    share = season.select("slot", (F.col("common") / F.sum("common").over(Window.partitionBy(F.lit(0)))).alias("share"))

    hour = F.lit(first).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    hours = zones.select(ZONE).where(F.col(ZONE).isNotNull()).distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(24 * days - 1))))
    grid = hours.select(ZONE, hour.alias("hour_start")).withColumn("slot", _hour_of_week(F.col("hour_start")))
    own, total, part = (F.coalesce(F.col(c), F.lit(0)) for c in ("own", "total", "share"))
    expected = (own + COMMON_WEEKS / weeks * total * part) / (weeks + COMMON_WEEKS)
    return (
        grid.join(totals, ZONE, "left")
        .join(counts, [ZONE, "slot"], "left")
        .join(F.broadcast(share), "slot", "left")
        .select(ZONE, "hour_start", expected.cast("double").alias("predicted_trips"))
    )
