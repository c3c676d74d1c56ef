"""Trips between the same two zones pooled into shared rides.

Who rides together depends on every trip before: a ride's first trip is the one
that no longer fitted the last ride.  Yet a ride holds four trips at most, so it
takes up at most three trips of the next hour.  Each hour of a pair of zones is
therefore worked out on its own, for each number of trips that the hour before
may have taken up, and which number holds is settled afterwards.  A busy pair of
zones is so spread over as many groups as it has hours.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.model import PICKUP, TRIP_ID

ZONES = ["PULocationID", "DOLocationID"]
SEATS = 4
MINUTES = 5


def _openers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trips that open a ride, given all trips by group and in order, with the trips each would take along.

    Bit k of ``opens`` says whether the trip opens a ride where the first k trips of its group are taken.
    """
    group, taken = None, []
    for batch in batches:
        opens = []
        for own, size in zip(zip(*(batch[c].to_pylist() for c in [*ZONES, "hour"])), batch["n_trips"].to_pylist()):
            if own != group:
                group, taken = own, list(range(SEATS))
            opens.append(sum(1 << k for k, n in enumerate(taken) if not n))
            taken = [n - 1 if n else size - 1 for n in taken]
        batch = batch.append_column("opens", pa.array(opens, pa.int32()))
        yield batch.filter(pa.array([o > 0 for o in opens], pa.bool_()))


def _settle(hours: pa.Table) -> pa.Table:
    """How many trips of the next hour are taken after each hour of one pair of zones."""
    hours = hours.sort_by("hour")
    last, taken, found = None, 0, []
    for hour, reach in zip(hours["hour"].to_pylist(), hours["reach"].to_pylist()):
        taken = reach[taken if last == hour - 1 else 0]
        last = hour
        found.append(taken)
    return hours.drop_columns(["reach"]).append_column("taken", pa.array(found, pa.int32()))


def pool_trips(trips: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """Shared rides of up to four seats, from trips with a tripID.

    The trips between two zones are taken by pickup, then tripID.  A trip joins the ride opened last if it
    starts at most ``minutes`` (below 60) after that ride's first pickup and finds enough seats; otherwise it
    opens a new one.  It needs a seat for each passenger, one if their number is unknown or not positive.
    A trip with more than four passengers rides alone.  Trips without a pickup are left out, and missing
    zones count as a zone of their own.

    Returns first_trip_id, the two zones, started_at, n_trips and seats, one row per ride.
    """
    hour = F.unix_date(F.to_date(PICKUP)) * 24 + F.hour(PICKUP)
    passengers = F.col("passenger_count").cast("long")
    seats = F.when(passengers > 0, passengers).otherwise(F.lit(1).cast("long"))
    known = trips.where(F.col(PICKUP).isNotNull())
    known = known.select(F.col(TRIP_ID).alias("first_trip_id"), *ZONES, F.col(PICKUP).alias("started_at"), seats.alias("own"), hour.alias("own_hour"))
    # The first trips of an hour are seen by the hour before as well, whose last ride may take them up.
    seen_by = F.when(F.minute("started_at") <= minutes, F.array(F.col("own_hour"), F.col("own_hour") - 1)).otherwise(F.array("own_hour"))
    seen = known.withColumn("hour", F.explode(seen_by))

    in_order = Window.partitionBy(*ZONES, "hour").orderBy("started_at", "first_trip_id")
    latest = F.col("started_at") + F.make_dt_interval(mins=F.lit(minutes))
    joins: Column = F.lit(True)
    n_trips, taken_seats, ahead = F.lit(1).cast("long"), F.col("own"), F.lit(0)
    for k in range(1, SEATS):
        following = F.lead(F.struct("started_at", "own", "own_hour"), k).over(in_order)
        joins = joins & F.coalesce((following["started_at"] <= latest) & (taken_seats + following["own"] <= SEATS), F.lit(False))
        n_trips = n_trips + joins.cast("long")
        taken_seats = taken_seats + F.when(joins, following["own"]).otherwise(0)
        ahead = ahead + (joins & (following["own_hour"] > F.col("hour"))).cast("int")
    rides = seen.select("*", n_trips.alias("n_trips"), taken_seats.alias("seats"), ahead.alias("ahead")).where("own_hour = hour")
    rides = rides.drop("own", "own_hour").sortWithinPartitions(*ZONES, "hour", "started_at", "first_trip_id")
    fields = ", ".join(f"{name} {kind}" for name, kind in rides.dtypes)
    rides = rides.mapInArrow(_openers, f"{fields}, opens int")

    def opened(taken: Column) -> Column:
        return F.getbit("opens", taken) == 1

    reach = F.array(*(F.max(F.when(opened(F.lit(k)), F.col("ahead")).otherwise(0)) for k in range(SEATS)))
    late = rides.where("ahead > 0").groupBy(*ZONES, "hour").agg(reach.alias("reach"))
    zone_fields = ", ".join(f"{name} {kind}" for name, kind in rides.dtypes if name in ZONES)
    taken = late.groupBy(*ZONES).applyInArrow(_settle, f"{zone_fields}, hour int, taken int").where("taken > 0")
    taken = taken.select(*(F.col(c).alias(f"__{c}") for c in ZONES), (F.col("hour") + 1).alias("__hour"), "taken")
    same = F.col("hour") == F.col("__hour")
    for c in ZONES:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    settled = rides.join(taken, same, "left").where(opened(F.coalesce("taken", F.lit(0))))
    return settled.select("first_trip_id", *ZONES, "started_at", "n_trips", "seats")
