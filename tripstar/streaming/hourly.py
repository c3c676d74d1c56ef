"""Hourly pickup counts from the trip stream with a two-day event-time watermark.

Rows with a NULL pickup, or a pickup outside the window from the month
before the file's month to the month after it, are discarded first, so far
outliers never move the watermark.  The watermark for a batch is the latest
pickup of all earlier batches minus the delay; a row counts only if its
pickup is later than that.  Spark's built-in watermark drops late rows by
the end of their window rather than by their own event time, so the rule is
applied per row here: a one-row state table holds the latest pickup, and the
hourly totals are merged into a result table in each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.model import MONTH, PICKUP, TRIP_SCHEMA
from tripstar.operators.quality import in_file_window
from tripstar.streaming.versioned import VersionedTable

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("n_trips", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("max_pickup", T.TimestampNTZType())])


def hour_of(ts: str) -> Column:
    """The full hour of a wall-clock timestamp, built from its parts so that no time zone shifts it."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_batch(spark: SparkSession, root: str, delay_hours: int):
    totals = VersionedTable(spark, f"{root}/hourly", HOURLY_SCHEMA)
    state = VersionedTable(spark, f"{root}/watermark", STATE_SCHEMA)

    def run(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        latest = state.read(before=version).first()
        watermark = None if latest is None else latest["max_pickup"]
        rows = batch
        if watermark is not None:
            text = watermark.strftime("%Y-%m-%d %H:%M:%S.%f")
            cutoff = F.to_timestamp_ntz(F.lit(text)) - F.expr(f"INTERVAL {delay_hours} HOURS")
            rows = batch.where(F.col(PICKUP) > cutoff)
        # File windows begin and end at midnight, so they are applied to whole hours, once these are
        # stored.  Late rows lie before the watermark: those that count also hold the latest pickup.
        hours = (
            rows.groupBy(hour_of(PICKUP).alias("window_start"), MONTH)
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"), F.max(PICKUP).alias("latest"))
            .persist()
        )
        counts = hours.where(in_file_window("window_start"))
        merged = (
            totals.read(before=version)
            .unionByName(counts.drop(MONTH, "latest"))
            .groupBy("window_start")
            .agg(F.sum("n_trips").cast("bigint").alias("n_trips"), F.sum("revenue").alias("revenue"))
        )
        totals.write(merged, version)
        batch_max = counts.agg(F.max("latest").alias("m")).first()["m"]
        hours.unpersist()
        new_max = max([v for v in (watermark, batch_max) if v is not None], default=None)
        state.write(spark.createDataFrame([(new_max,)], STATE_SCHEMA), version)

    return run


def run_hourly_pickups(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, delay_hours: int = 48
) -> DataFrame:
    """Process every file waiting in ``source_dir`` (one batch per file) and return the hourly totals."""
    stream = spark.readStream.schema(TRIP_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(hourly_batch(spark, root, delay_hours))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return VersionedTable(spark, f"{root}/hourly", HOURLY_SCHEMA).read()


# DuckDB statement of the final result when each source month is one batch,
# in ascending order.
HOURLY_PICKUPS_SQL = """
WITH r AS (
  SELECT * FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL
    AND tpep_pickup_datetime >= CAST(source_month || '-01' AS TIMESTAMP) - INTERVAL 1 MONTH
    AND tpep_pickup_datetime < CAST(source_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH),
m AS (SELECT source_month, max(tpep_pickup_datetime) AS mx FROM r GROUP BY 1),
w AS (SELECT source_month,
             max(mx) OVER (ORDER BY source_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 2 DAY AS wm
      FROM m)
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, count(*) AS n_trips, sum(total_amount) AS revenue
FROM r JOIN w USING (source_month)
WHERE wm IS NULL OR tpep_pickup_datetime > wm
GROUP BY 1
"""
