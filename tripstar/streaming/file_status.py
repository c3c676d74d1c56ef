"""The latest download status of each monthly file, upserted as attempts stream in.

A streaming aggregation per file name keeps the attempt count, the status of
the latest attempt (``max_by`` on the request time, so arrival order does not
matter), the latest request time and whether any attempt succeeded.  Each
micro-batch merges the changed files into a versioned status table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.streaming.versioned import VersionedTable

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("file_url", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("source_month", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_length", T.LongType()),
    ]
)
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("source_month", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("last_status", T.IntegerType()),
        T.StructField("last_requested_at", T.TimestampNTZType()),
        T.StructField("ever_ok", T.BooleanType()),
    ]
)


def file_status(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("file_name").agg(
        F.max("source_month").alias("source_month"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", "requested_at").alias("last_status"),
        F.max("requested_at").alias("last_requested_at"),
        F.max(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("ever_ok"),
    )


def upsert_batch(table: VersionedTable, key: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        stored = table.read(before=version)
        kept = stored.join(batch.select(key), key, "left_anti")
        table.write(kept.unionByName(batch.select(*table.schema.fieldNames())), version)

    return run


def run_file_status(spark: SparkSession, source_dir: str, root: str, checkpoint: str) -> DataFrame:
    """Process every attempt file waiting in ``source_dir`` and return the status per file."""
    table = VersionedTable(spark, f"{root}/file_status", STATUS_SCHEMA)
    stream = spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source_dir)
    query = (
        file_status(stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch(table, "file_name"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return table.read()


FILE_STATUS_SQL = """
SELECT file_name, max(source_month) AS source_month, count(*) AS attempts,
       arg_max(http_status, requested_at) AS last_status, max(requested_at) AS last_requested_at,
       bool_or(coalesce(http_status = 200, false)) AS ever_ok
FROM file_manifest GROUP BY 1
"""
