"""Running trip and revenue totals per pickup zone as trip files stream in.

Each micro-batch is summed per zone and added to the last version of a small
result table, which becomes the next version.  The table is the only state: it
has one row per zone, survives restarts, and a replayed batch starts again from the
version before it.  The totals do not depend on batch boundaries or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.model import TRIP_SCHEMA
from tripstar.streaming.versioned import VersionedTable

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("n_trips", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def zone_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue")
    )


def add_batch(table: VersionedTable):
    """A foreachBatch function that adds the trips of a micro-batch to the totals."""

    def run(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        totals = table.read(before=version).unionByName(zone_totals(batch))
        sums = totals.groupBy("PULocationID").agg(F.sum("n_trips").alias("n_trips"), F.sum("revenue").alias("revenue"))
        table.write(sums.coalesce(1), version)

    return run


def run_zone_totals(spark: SparkSession, source_dir: str, root: str, checkpoint: str) -> DataFrame:
    """Process every file waiting in ``source_dir`` and return the totals per zone."""
    table = VersionedTable(spark, f"{root}/zone_totals", ZONE_SCHEMA)
    stream = spark.readStream.schema(TRIP_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(add_batch(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return table.read()


ZONE_RUNNING_TOTALS_SQL = """
SELECT PULocationID, count(*) AS n_trips, sum(total_amount) AS revenue FROM trip_records GROUP BY 1
"""
