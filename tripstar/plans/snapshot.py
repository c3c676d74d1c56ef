"""A stored copy of a table that is replaced whole, with one current copy at any time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.sources import fs

VERSION_SCHEMA = "version int, copy string"


class Snapshot:
    """Copies below ``root``/copies, and in ``root``/versions the order in which they became current.

    A new copy becomes current once it is completely written, so a run that
    stops before leaves the old one in place.  The copies that this object
    has written itself are removed when a newer one is current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.own: str | None = None

    def current(self) -> tuple[int, str] | None:
        """Version and path of the current copy; ``None`` before the first."""
        versions = f"{self.root}/versions"
        if not fs.has_data_files(self.spark, versions):
            return None
        stored = self.spark.read.schema(VERSION_SCHEMA).parquet(versions)
        last = stored.agg(F.max("version").alias("version"), F.max_by("copy", "version").alias("copy")).first()
        return last["version"], f"{self.root}/copies/{last['copy']}"

    def read(self) -> DataFrame:
        current = self.current()
        if current is None:
            raise ValueError(f"no finished copy in {self.root}")
        return self.spark.read.parquet(current[1])

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows`` as the new current copy."""
        before, name = self.current(), uuid.uuid4().hex
        path = f"{self.root}/copies/{name}"
        rows.write.parquet(path)
        entry = [((before[0] if before else 0) + 1, name)]
        self.spark.createDataFrame(entry, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        if self.own:
            fs.remove(self.spark, self.own)
        self.own = path
