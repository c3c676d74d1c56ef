"""Load monthly trip files into the warehouse as they arrive in a folder.

Structured Streaming's file source finds the new files; each batch hands their
paths to :func:`load_deliveries` in the order of arrival.  All files that wait
come in one batch, so a month in several parts is loaded whole.  Progress is
kept twice: the stream's checkpoint records which files were seen, and the
warehouse's load log which months are finished.  A batch that is replayed after
a restart skips finished months and redoes one that stopped part-way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripstar.plans.deliveries import load_deliveries
from tripstar.plans.warehouse import Warehouse


#: What Spark knows of a file; the content is never read here.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
#: Files may arrive in folders of their own.
FILES = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true"}


def load_batch(wh: Warehouse):
    """A foreachBatch function that loads the files of a micro-batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        # One row per file: the batch holds paths, not trips.
        files = batch.orderBy("modificationTime", "path").collect()
        load_deliveries(wh, [file["path"] for file in files])

    return run


def start_month_file_loader(
    spark: SparkSession,
    source_dir: str,
    warehouse_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the loader over ``source_dir``; with ``available_now`` it stops when the folder is drained."""
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).options(**FILES).load(source_dir)
    writer = (
        files.select("path", "modificationTime")
        .writeStream.foreachBatch(load_batch(Warehouse(spark, warehouse_root)))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_month_file_loader(spark: SparkSession, source_dir: str, warehouse_root: str, checkpoint: str) -> Warehouse:
    """Load every file waiting in ``source_dir`` and return the warehouse."""
    query = start_month_file_loader(spark, source_dir, warehouse_root, checkpoint)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return Warehouse(spark, warehouse_root)
