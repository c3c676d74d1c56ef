"""Daily trip figures, kept current as months are loaded, with every figure that a later month changed.

Trips are filed late, so a month's file also changes days that were reported before
it came.  Each load aggregates only its own trips and adds them to the stored
figures, which have one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.calendar import pickup_date
from tripstar.model import MONTH, PICKUP
from tripstar.session import work_dir
from tripstar.sources import fs
from tripstar.sources.tables import trip_records
from tripstar.sources.trips import month_rows, months_of

FIGURES = "pickup_date date, n_trips long, total_amount double, trips_before long, revenue_before double"


class DailyFigures:
    """The figures below ``root``: one version per load in ``days``, and the finished loads in ``loads``.

    A version holds every day with its figures after the load and, for the days that the load changed,
    those before it.  A load counts once its row in ``loads`` is written; one that stopped before is
    redone from the last finished version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def finished(self) -> list[str]:
        """The finished loads, in order."""
        if not fs.has_data_files(self.spark, f"{self.root}/loads"):
            return []
        log = self.spark.read.schema(f"position int, {MONTH} string").parquet(f"{self.root}/loads")
        return [row[MONTH] for row in log.orderBy("position").collect()]

    def _version(self, load: str) -> str:
        return f"{self.root}/days/{MONTH}={load}"

    def read(self) -> DataFrame | None:
        """Trips and revenue of every day; ``None`` before the first load."""
        loads = self.finished()
        if not loads:
            return None
        return self.spark.read.schema(FIGURES).parquet(self._version(loads[-1])).select("pickup_date", "n_trips", "total_amount")

    def load(self, trips: DataFrame, month: str) -> bool:
        """Add the trips of a monthly file; ``False`` if the month is loaded already."""
        loads = self.finished()
        if month in loads:
            return False
        added = trips.where(F.col(PICKUP).isNotNull()).groupBy(pickup_date().alias("pickup_date"))
        added = added.agg(F.count(F.lit(1)).alias("more_trips"), F.sum("total_amount").alias("more_revenue"))
        stored = self.read() if loads else self.spark.createDataFrame([], FIGURES).select("pickup_date", "n_trips", "total_amount")
        changed = F.col("more_trips").isNotNull()
        zero = F.lit(0)
        days = stored.join(added, "pickup_date", "full").select(
            "pickup_date",
            (F.coalesce("n_trips", zero) + F.coalesce("more_trips", zero)).alias("n_trips"),
            (F.coalesce("total_amount", zero) + F.coalesce("more_revenue", zero)).alias("total_amount"),
            F.when(changed, F.col("n_trips")).alias("trips_before"),
            F.when(changed, F.col("total_amount")).alias("revenue_before"),
        )
        days.write.mode("overwrite").parquet(self._version(month))
        entry = self.spark.createDataFrame([(len(loads) + 1,)], "position int")
        entry.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/loads/{MONTH}={month}")
        return True

    def restated(self) -> DataFrame:
        """Every figure that a load changed after it had been reported, with the load that did."""
        paths = [self._version(load) for load in self.finished()]
        schema = f"{FIGURES}, {MONTH} string"
        if not paths:
            days = self.spark.createDataFrame([], schema)
        else:
            days = self.spark.read.option("basePath", f"{self.root}/days").schema(schema).parquet(*paths)
        return days.where(F.col("trips_before").isNotNull()).select(
            MONTH,
            "pickup_date",
            "trips_before",
            F.col("n_trips").alias("trips_after"),
            "revenue_before",
            F.col("total_amount").alias("revenue_after"),
        )


def restated_daily_figures(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every month in order into the daily figures; return the figures that a later month changed."""
    trips = trip_records(spark, data_dir)
    daily = DailyFigures(spark, root or work_dir(spark, "daily"))
    for month in months_of(trips):
        daily.load(month_rows(trips, month), month)
    return daily.restated()


RESTATED_DAILY_FIGURES_SQL = """
WITH added AS (SELECT source_month, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n, sum(total_amount) AS amount
               FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2),
     after AS (SELECT *, sum(n) OVER (PARTITION BY pickup_date ORDER BY source_month) AS trips,
                      sum(amount) OVER (PARTITION BY pickup_date ORDER BY source_month) AS revenue FROM added)
SELECT source_month, pickup_date, trips - n AS trips_before, trips AS trips_after,
       revenue - amount AS revenue_before, revenue AS revenue_after
FROM after WHERE trips > n
"""
