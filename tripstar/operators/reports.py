"""Analyst reports over trip records.

Each report takes trip records in the model's types and returns a small
aggregate.  Every report groups first on the raw columns, so Spark combines
partial aggregates on each executor before the shuffle: a hot key (such as a
zone holding a tenth of all trips) costs one partial row per task, not a hot
partition.  Labels and ratios are applied to the aggregated rows.

Each report has a DuckDB statement of the same result over a view named
``trip_records``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.calendar import trip_minutes, wall_micros
from tripstar.functions.labels import label
from tripstar.functions.values import normalize_flag
from tripstar.model import DROPOFF, MONEY_COLUMNS, MONTH, PICKUP, PAYMENT_TYPE_LABELS, RATE_CODE_LABELS

DAY_MINUTES = 24 * 60


def _count():
    return F.count(F.lit(1)).cast("bigint")


def positive_distance():
    """trip_distance above 0; NULL and NaN excluded (Spark orders NaN above every number)."""
    d = F.col("trip_distance")
    return d.isNotNull() & ~F.isnan(d) & (d > 0)


def plausible_duration(max_minutes: float = DAY_MINUTES):
    """Both times present and 0 < dropoff - pickup <= max_minutes."""
    m = trip_minutes()
    return F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull() & (m > 0) & (m <= max_minutes)


# --------------------------------------------------------------- by label
def trips_by_payment_month(trips: DataFrame) -> DataFrame:
    """Trips, charged amounts and tips per file month and payment label."""
    per_code = trips.groupBy(MONTH, "payment_type").agg(
        _count().alias("n_trips"), F.sum("total_amount").alias("total_amount"), F.sum("tip_amount").alias("tip_amount")
    )
    return (
        per_code.withColumn("payment_type_name", label("payment_type", PAYMENT_TYPE_LABELS))
        .groupBy(MONTH, "payment_type_name")
        .agg(
            F.sum("n_trips").cast("bigint").alias("n_trips"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("tip_amount").alias("tip_amount"),
        )
    )


TRIPS_BY_PAYMENT_MONTH_SQL = """
SELECT source_month,
       CASE WHEN payment_type IS NULL THEN NULL WHEN payment_type = 1 THEN 'Credit card'
            WHEN payment_type = 2 THEN 'Cash' WHEN payment_type = 3 THEN 'No charge'
            WHEN payment_type = 4 THEN 'Dispute' WHEN payment_type = 5 THEN 'Unknown'
            WHEN payment_type = 6 THEN 'Voided trip' ELSE 'Other' END AS payment_type_name,
       count(*) AS n_trips, sum(total_amount) AS total_amount, sum(tip_amount) AS tip_amount
FROM trip_records GROUP BY 1, 2
"""


def trips_by_rate_code_month(trips: DataFrame) -> DataFrame:
    """Trips and fares per file month and rate label; a NULL rate code is its own group."""
    per_code = trips.groupBy(MONTH, "RatecodeID").agg(_count().alias("n_trips"), F.sum("fare_amount").alias("fare_amount"))
    return (
        per_code.withColumn("rate_code_name", label("RatecodeID", RATE_CODE_LABELS))
        .groupBy(MONTH, "rate_code_name")
        .agg(F.sum("n_trips").cast("bigint").alias("n_trips"), F.sum("fare_amount").alias("fare_amount"))
    )


TRIPS_BY_RATE_CODE_MONTH_SQL = """
SELECT source_month,
       CASE WHEN RatecodeID IS NULL THEN NULL WHEN RatecodeID = 1 THEN 'Standard rate'
            WHEN RatecodeID = 2 THEN 'JFK' WHEN RatecodeID = 3 THEN 'Newark'
            WHEN RatecodeID = 4 THEN 'Nassau or Westchester' WHEN RatecodeID = 5 THEN 'Negotiated fare'
            WHEN RatecodeID = 6 THEN 'Group ride' ELSE 'Other' END AS rate_code_name,
       count(*) AS n_trips, sum(fare_amount) AS fare_amount
FROM trip_records GROUP BY 1, 2
"""


def tip_share_by_payment(trips: DataFrame) -> DataFrame:
    """Tips relative to fares per payment label, over trips with a positive fare."""
    per_code = (
        trips.where(F.col("fare_amount") > 0)
        .groupBy("payment_type")
        .agg(_count().alias("n"), F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares"))
    )
    return (
        per_code.withColumn("payment_type_name", label("payment_type", PAYMENT_TYPE_LABELS))
        .groupBy("payment_type_name")
        .agg(F.sum("n").cast("bigint").alias("n_trips"), (F.sum("tips") / F.sum("fares")).alias("tip_ratio"))
    )


TIP_SHARE_BY_PAYMENT_SQL = """
SELECT CASE WHEN payment_type IS NULL THEN NULL WHEN payment_type = 1 THEN 'Credit card'
            WHEN payment_type = 2 THEN 'Cash' WHEN payment_type = 3 THEN 'No charge'
            WHEN payment_type = 4 THEN 'Dispute' WHEN payment_type = 5 THEN 'Unknown'
            WHEN payment_type = 6 THEN 'Voided trip' ELSE 'Other' END AS payment_type_name,
       count(*) AS n_trips, sum(tip_amount) / sum(fare_amount) AS tip_ratio
FROM trip_records WHERE fare_amount > 0 GROUP BY 1
"""


# ------------------------------------------------------------- calendar
def revenue_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Trips and revenue by pickup weekday (1 = Sunday) and hour: the weekly demand profile."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.dayofweek(PICKUP).alias("pick_weekday"), F.hour(PICKUP).alias("pick_hour"))
        .agg(_count().alias("n_trips"), F.sum("total_amount").alias("total_amount"))
        .withColumn("avg_total", F.col("total_amount") / F.col("n_trips"))
    )


REVENUE_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pick_weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pick_hour,
       count(*) AS n_trips, sum(total_amount) AS total_amount, sum(total_amount) / count(*) AS avg_total
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and revenue per wall-clock pickup date, over all files."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(_count().alias("n_trips"), F.sum("total_amount").alias("total_amount"))
    )


DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips, sum(total_amount) AS total_amount
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""


def running_revenue_by_day(trips: DataFrame) -> DataFrame:
    """Revenue per pickup date within each file, with the running total through the file."""
    daily = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(MONTH, F.to_date(PICKUP).alias("pickup_date"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    w = Window.partitionBy(MONTH).orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w))


RUNNING_REVENUE_BY_DAY_SQL = """
SELECT source_month, pickup_date, revenue,
       sum(revenue) OVER (PARTITION BY source_month ORDER BY pickup_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM (SELECT source_month, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, sum(total_amount) AS revenue
      FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
"""


def weekday_weekend_split(trips: DataFrame) -> DataFrame:
    """Trips and average fare on weekdays versus weekends (Saturday, Sunday), per file month."""
    kind = F.when(F.dayofweek(PICKUP).isin(1, 7), "weekend").otherwise("weekday")
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(MONTH, kind.alias("day_kind"))
        .agg(_count().alias("n_trips"), F.avg("fare_amount").alias("avg_fare"))
    )


WEEKDAY_WEEKEND_SPLIT_SQL = """
SELECT source_month,
       CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
       count(*) AS n_trips, avg(fare_amount) AS avg_fare
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def trip_duration_by_hour(trips: DataFrame) -> DataFrame:
    """Average and longest plausible trip duration (0 < minutes <= 24 h) by pickup hour."""
    return (
        trips.where(plausible_duration())
        .groupBy(F.hour(PICKUP).alias("pick_hour"))
        .agg(
            _count().alias("n_trips"),
            F.avg(trip_minutes()).alias("avg_minutes"),
            F.max(trip_minutes()).alias("max_minutes"),
        )
    )


_DURATION_SQL = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0"

TRIP_DURATION_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pick_hour, count(*) AS n_trips,
       avg({_DURATION_SQL}) AS avg_minutes, max({_DURATION_SQL}) AS max_minutes
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND {_DURATION_SQL} > 0 AND {_DURATION_SQL} <= 1440
GROUP BY 1
"""


# -------------------------------------------------------------- monthly
def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Headline figures per file month: trips, revenue, average distance and passengers, card tip rate."""
    d = F.col("trip_distance")
    card = (F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
    return trips.groupBy(MONTH).agg(
        _count().alias("n_trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg(F.when(~F.isnan(d), d)).alias("avg_distance"),
        F.avg("passenger_count").alias("avg_passengers"),
        (F.sum(F.when(card, F.col("tip_amount"))) / F.sum(F.when(card, F.col("fare_amount")))).alias("card_tip_rate"),
    )


MONTHLY_KPIS_SQL = """
SELECT source_month, count(*) AS n_trips, sum(total_amount) AS revenue,
       avg(CASE WHEN NOT isnan(trip_distance) THEN trip_distance END) AS avg_distance,
       avg(passenger_count) AS avg_passengers,
       sum(CASE WHEN payment_type = 1 AND fare_amount > 0 THEN tip_amount END)
         / sum(CASE WHEN payment_type = 1 AND fare_amount > 0 THEN fare_amount END) AS card_tip_rate
FROM trip_records GROUP BY 1
"""


def amount_totals_by_month(trips: DataFrame) -> DataFrame:
    """Sums of every money column per file month, for reconciliation with statements."""
    return trips.groupBy(MONTH).agg(_count().alias("n_trips"), *[F.sum(c).alias(c) for c in MONEY_COLUMNS])


AMOUNT_TOTALS_BY_MONTH_SQL = (
    "SELECT source_month, count(*) AS n_trips, "
    + ", ".join(f"sum({c}) AS {c}" for c in MONEY_COLUMNS)
    + " FROM trip_records GROUP BY 1"
)


def passenger_count_mix(trips: DataFrame) -> DataFrame:
    """Share of trips by passenger count in each file month; unknown (NULL) counts apart."""
    counts = trips.groupBy(MONTH, "passenger_count").agg(_count().alias("n_trips"))
    total = F.sum("n_trips").over(Window.partitionBy(MONTH))
    return counts.withColumn("share", F.col("n_trips") / total)


PASSENGER_COUNT_MIX_SQL = """
SELECT source_month, passenger_count, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share
FROM trip_records GROUP BY 1, 2
"""


def vendor_month_summary(trips: DataFrame) -> DataFrame:
    """Trips, revenue and average trip minutes per provider and file month."""
    ok = F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP))
    return trips.groupBy(MONTH, "VendorID").agg(
        _count().alias("n_trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg(F.when(ok, trip_minutes())).alias("avg_minutes"),
    )


VENDOR_MONTH_SUMMARY_SQL = f"""
SELECT source_month, VendorID, count(*) AS n_trips, sum(total_amount) AS revenue,
       avg(CASE WHEN tpep_dropoff_datetime >= tpep_pickup_datetime THEN {_DURATION_SQL} END) AS avg_minutes
FROM trip_records GROUP BY 1, 2
"""


def store_forward_share(trips: DataFrame) -> DataFrame:
    """Share of trips per provider held in the vehicle before sending, flag spelling normalised."""
    flag = F.col("store_and_fwd_flag")
    counts = trips.groupBy("VendorID").agg(
        _count().alias("n_trips"),
        F.count(flag).cast("bigint").alias("n_flagged"),
        F.count(F.when(normalize_flag(flag) == "Y", 1)).cast("bigint").alias("n_stored"),
    )
    return counts.withColumn(
        "share", F.when(F.col("n_flagged") > 0, F.col("n_stored") / F.col("n_flagged"))
    )


STORE_FORWARD_SHARE_SQL = """
SELECT VendorID, count(*) AS n_trips, count(store_and_fwd_flag) AS n_flagged,
       count(CASE WHEN upper(trim(store_and_fwd_flag)) = 'Y' THEN 1 END) AS n_stored,
       CASE WHEN count(store_and_fwd_flag) > 0
            THEN count(CASE WHEN upper(trim(store_and_fwd_flag)) = 'Y' THEN 1 END) / count(store_and_fwd_flag) END AS share
FROM trip_records GROUP BY 1
"""


def fare_per_mile_by_rate(trips: DataFrame) -> DataFrame:
    """Fare per mile for each rate code, over trips with a positive distance."""
    return (
        trips.where(F.col("RatecodeID").isNotNull() & positive_distance())
        .groupBy("RatecodeID")
        .agg(_count().alias("n_trips"), (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"))
    )


FARE_PER_MILE_BY_RATE_SQL = """
SELECT RatecodeID, count(*) AS n_trips, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM trip_records
WHERE RatecodeID IS NOT NULL AND trip_distance > 0 AND NOT isnan(trip_distance)
GROUP BY 1
"""


# ---------------------------------------------------------------- zones
def top_pickup_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of each file month, ties to the smaller zone."""
    counts = trips.groupBy(MONTH, "PULocationID").agg(_count().alias("n_trips"))
    w = Window.partitionBy(MONTH).orderBy(F.col("n_trips").desc(), F.col("PULocationID").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(MONTH, "rank", "PULocationID", "n_trips")
    )


TOP_PICKUP_ZONES_SQL = """
SELECT source_month, CAST(rank AS INTEGER) AS rank, PULocationID, n_trips FROM (
  SELECT source_month, PULocationID, count(*) AS n_trips,
         row_number() OVER (PARTITION BY source_month ORDER BY count(*) DESC, PULocationID) AS rank
  FROM trip_records GROUP BY 1, 2) WHERE rank <= 10
"""


def zone_pair_volume(trips: DataFrame) -> DataFrame:
    """Trip count and average charge for every pickup-to-dropoff zone pair, over all months."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        _count().alias("n_trips"), F.avg("total_amount").alias("avg_total")
    )


ZONE_PAIR_VOLUME_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS n_trips, avg(total_amount) AS avg_total
FROM trip_records GROUP BY 1, 2
"""


def peak_hour_per_zone(trips: DataFrame) -> DataFrame:
    """For each pickup zone, the hour with the most pickups (ties to the smaller hour)."""
    counts = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy("PULocationID", F.hour(PICKUP).alias("pick_hour"))
        .agg(_count().alias("n_trips"))
    )
    w = Window.partitionBy("PULocationID")
    ranked = Window.partitionBy("PULocationID").orderBy(F.col("n_trips").desc(), F.col("pick_hour").asc())
    return (
        counts.withColumn("zone_trips", F.sum("n_trips").over(w).cast("bigint"))
        .withColumn("__r", F.row_number().over(ranked))
        .where(F.col("__r") == 1)
        .select("PULocationID", F.col("pick_hour").alias("peak_hour"), "n_trips", "zone_trips")
    )


PEAK_HOUR_PER_ZONE_SQL = """
SELECT PULocationID, peak_hour, n_trips, zone_trips FROM (
  SELECT PULocationID, peak_hour, n_trips, sum(n_trips) OVER (PARTITION BY PULocationID) AS zone_trips,
         row_number() OVER (PARTITION BY PULocationID ORDER BY n_trips DESC, peak_hour) AS r
  FROM (SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS peak_hour, count(*) AS n_trips
        FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)) WHERE r = 1
"""


def payment_mix_by_zone(trips: DataFrame) -> DataFrame:
    """Share of card (1) and cash (2) payments among each pickup zone's trips."""
    return trips.groupBy("PULocationID").agg(
        _count().alias("n_trips"),
        (F.count(F.when(F.col("payment_type") == 1, 1)) / F.count(F.lit(1))).alias("card_share"),
        (F.count(F.when(F.col("payment_type") == 2, 1)) / F.count(F.lit(1))).alias("cash_share"),
    )


PAYMENT_MIX_BY_ZONE_SQL = """
SELECT PULocationID, count(*) AS n_trips,
       count(CASE WHEN payment_type = 1 THEN 1 END) / count(*) AS card_share,
       count(CASE WHEN payment_type = 2 THEN 1 END) / count(*) AS cash_share
FROM trip_records GROUP BY 1
"""


def zone_month_growth(trips: DataFrame) -> DataFrame:
    """Month-over-month change in pickups per zone and file month.

    Months are the file months present in the data, in order.  ``prev_trips``
    is the zone's count in the preceding month of that list: 0 when the zone
    had no pickups then, NULL for the first month.  ``change`` is
    ``n_trips - prev_trips``.

    The month list has one row per monthly file, so it is numbered with a
    global window and broadcast; the zone counts are then compared with a
    per-zone window, without a self-join.
    """
    counts = trips.groupBy("PULocationID", MONTH).agg(_count().alias("n_trips"))
    months = counts.select(MONTH).distinct().withColumn("__m", F.row_number().over(Window.orderBy(MONTH)))
    w = Window.partitionBy("PULocationID").orderBy("__m")
    prev_m = F.lag("__m").over(w)
    prev_n = F.lag("n_trips").over(w)
    prev = (
        F.when(F.col("__m") == 1, F.lit(None).cast("bigint"))
        .when(prev_m == F.col("__m") - 1, prev_n)
        .otherwise(F.lit(0).cast("bigint"))
    )
    return (
        counts.join(F.broadcast(months), MONTH)
        .withColumn("prev_trips", prev)
        .select(
            "PULocationID",
            MONTH,
            "n_trips",
            "prev_trips",
            (F.col("n_trips") - F.col("prev_trips")).alias("change"),
        )
    )


ZONE_MONTH_GROWTH_SQL = """
WITH c AS (SELECT PULocationID, source_month, count(*) AS n_trips FROM trip_records GROUP BY 1, 2),
     m AS (SELECT source_month, lag(source_month) OVER (ORDER BY source_month) AS prev_month
           FROM (SELECT DISTINCT source_month FROM trip_records)),
     p AS (SELECT c.PULocationID, c.source_month, c.n_trips,
                  CASE WHEN m.prev_month IS NULL THEN NULL
                       ELSE coalesce((SELECT n_trips FROM c AS b
                                      WHERE b.PULocationID IS NOT DISTINCT FROM c.PULocationID
                                        AND b.source_month = m.prev_month), 0) END AS prev_trips
           FROM c JOIN m USING (source_month))
SELECT PULocationID, source_month, n_trips, prev_trips, n_trips - prev_trips AS change FROM p
"""


def peak_active_trips(trips: DataFrame) -> DataFrame:
    """For each day the most trips under way at one instant, and the first such instant.

    A trip counts from its pickup up to, not including, its dropoff, if it
    takes more than no time and at most 24 hours.  Pickups and dropoffs are
    added up per instant before a day's instants come together, so a day
    never holds more rows than it has distinct timestamps.
    """
    length = wall_micros(F.col(PICKUP), F.col(DROPOFF))
    last_day = F.to_date(F.col(DROPOFF) - F.expr("INTERVAL '0.000001' SECOND"))
    by_day = trips.where((length > 0) & (length <= 24 * 3_600 * 1_000_000)).select(
        PICKUP, DROPOFF, F.explode(F.sequence(F.to_date(PICKUP), last_day)).alias("day")
    )
    begins = F.greatest(F.col(PICKUP), F.col("day").cast("timestamp_ntz"))
    changes = by_day.select(
        "day",
        F.inline(
            F.array(
                F.struct(begins.alias("at"), F.lit(1).alias("change")),
                F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change")),
            )
        ),
    ).where(F.to_date("at") == F.col("day"))
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    active = changes.groupBy("day", "at").agg(F.sum("change").alias("change")).select(
        "day", "at", F.sum("change").over(so_far).alias("active")
    )
    return active.groupBy("day").agg(
        F.max("active").alias("peak_trips"),
        F.min_by("at", F.struct(-F.col("active"), F.col("at"))).alias("first_peak_at"),
    )


PEAK_ACTIVE_TRIPS_SQL = """
WITH t AS (SELECT tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM trip_records
           WHERE date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 1 AND 86400000000),
     moments AS (SELECT b AS moment FROM t
                 UNION SELECT date_trunc('day', e) FROM t WHERE b < date_trunc('day', e) AND date_trunc('day', e) < e),
     counted AS (SELECT moment, count(*) AS n FROM moments JOIN t ON b <= moment AND moment < e GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, n AS peak_trips, moment AS first_peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""
