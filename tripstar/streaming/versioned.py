"""A small result table kept as numbered versions, for streaming upserts.

Each micro-batch writes a complete new version next to the previous one and
only then becomes current (the highest version with a ``_SUCCESS`` marker),
so a reader never sees a half-written table and a replayed batch rewrites
its own version.  Used for per-key state that is small by construction (one
row per zone, file or hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripstar.sources import fs

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        out = []
        for name in fs.child_dirs(self.spark, self.root):
            if name.startswith(_PREFIX) and fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[len(_PREFIX) :]))
        return sorted(out)

    def current_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self._versions() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, before: int | None = None) -> DataFrame:
        """The current table (or the last version before ``before``); empty when none exists."""
        version = self.current_version(before)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{_PREFIX}{version}")

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/{_PREFIX}{version}")
