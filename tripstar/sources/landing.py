"""Landing monthly files in the raw zone.

The raw zone is one Parquet dataset partitioned by ``source_month``.  Each
requested month is reported as

* ``missing`` when no download attempt returned HTTP 200,
* ``failed`` when one did but no trip rows of that month exist (a truncated
  or empty file), and
* ``landed`` otherwise; its rows are written in the model's types.

Months are decided and written together as one set-based job, so a missing or
failed month never stops the others.  Writing uses dynamic partition
overwrite: landing a month again replaces its partition, never appends to
it.  Rows of a drifted month that cannot convert go to a quarantine dataset
with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.model import MONTH
from tripstar.sources.trips import conformed, is_drifted, rejected

LANDED, MISSING, FAILED = "landed", "missing", "failed"
OK_STATUS = 200


def requested_months(manifest: DataFrame) -> DataFrame:
    """One row per requested month: its file name and whether any attempt returned 200."""
    return manifest.groupBy(MONTH).agg(
        F.max("file_name").alias("file_name"),
        F.max(F.coalesce(F.col("http_status") == OK_STATUS, F.lit(False))).alias("__ok"),
    )


def month_report(manifest: DataFrame, sources: list[DataFrame]) -> DataFrame:
    """Status and delivered row count of every requested month."""
    counts = None
    for src in sources:
        c = src.groupBy(MONTH).agg(F.count(F.lit(1)).alias("__n"))
        counts = c if counts is None else counts.unionByName(c)
    counts = counts.groupBy(MONTH).agg(F.sum("__n").alias("__n"))
    status = (
        F.when(~F.col("__ok"), F.lit(MISSING))
        .when(F.coalesce(F.col("__n"), F.lit(0)) == 0, F.lit(FAILED))
        .otherwise(F.lit(LANDED))
    )
    return (
        requested_months(manifest)
        .join(counts, MONTH, "left")
        .select(
            MONTH,
            "file_name",
            status.alias("status"),
            F.when(status == LANDED, F.col("__n")).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


def land_months(
    manifest: DataFrame,
    sources: list[DataFrame],
    raw_zone: str,
    quarantine: str,
) -> DataFrame:
    """Write every landed month to ``raw_zone`` and return the month report.

    ``sources`` are the delivered trip tables, each conformed on its own
    (typed files are cast, drifted files converted).  The report has one row
    per requested month and is small (bounded by the manifest).
    """
    report = month_report(manifest, sources)
    landed = F.broadcast(report.where(F.col("status") == LANDED).select(MONTH))
    rows = None
    for src in sources:
        part = conformed(src).join(landed, MONTH, "left_semi")
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(raw_zone)
    )
    for src in sources:
        if is_drifted(src):
            (
                rejected(src)
                .join(landed, MONTH, "left_semi")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(MONTH)
                .parquet(quarantine)
            )
    return report
