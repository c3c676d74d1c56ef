"""Gapless surrogate IDs in a total order, computed on executors.

A global ``row_number()`` over an unpartitioned window runs in one task, and
``monotonically_increasing_id`` leaves gaps.  :func:`number_rows` instead:

1. range-partitions the rows by the requested order, with the row's input
   position as a last tie-breaker so that even a group of identical rows can
   be split across partitions (identical rows are interchangeable, so which
   copy gets which ID does not matter);
2. sorts each partition and records each row's partition and position, then
   writes the result to the shared work folder, so that partition boundaries
   are fixed (the range boundaries come from a sample and would differ on
   recomputation) and a lost executor cannot change them;
3. counts rows per partition (one row per partition, so the running offsets
   are bounded by the partition count, not by the data, and safe to
   broadcast);
4. adds partition offset, in-partition position and the starting offset.

:func:`number_in_buckets` needs no copy of the rows.  It counts the rows of each
bucket of the order (such as the hour of a timestamp that comes first) on the
bucket's columns alone.  The counts fix which buckets share a range and where its
IDs start, before any row is sorted, so the numbered rows can be written to
their table at once.

Every step is a built-in DataFrame operation; no data row passes through
Python or the driver, only one count per partition or bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

import threading
from contextlib import contextmanager

from tripstar.session import work_dir

#: Rows of a bucket that one task sorts, and rows of the ranges that buckets are put together to.
MAX_BUCKET_ROWS = 5_000_000
LEAST_RANGE_ROWS, MAX_RANGE_ROWS = 50_000, 500_000

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
_TIE = "__tie"
_POS = "__pos"
_PART = "__part"
_COUNT = "__n"
_OFFSET = "__offset"

# Staged folders written and rows held inside an open staging_scope,
# innermost scope last, kept per thread (micro-batch functions run on their own threads).
_LOCAL = threading.local()


def _scopes() -> list[tuple[list[str], list[DataFrame]]]:
    if not hasattr(_LOCAL, "scopes"):
        _LOCAL.scopes = []
    return _LOCAL.scopes


@contextmanager
def staging_scope(spark):
    """Delete the staged copies that numberings write inside the block, and let go of held rows, when it ends.

    Use it around work that consumes the numbered rows completely (writes
    them to a table); DataFrames returned from inside the block must not be
    read after it.
    """
    paths: list[str] = []
    held: list[DataFrame] = []
    _scopes().append((paths, held))
    try:
        yield paths
    finally:
        _scopes().pop()
        for df in held:
            df.unpersist()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def hold(df: DataFrame) -> DataFrame:
    """``df``, kept by Spark until the innermost open :func:`staging_scope` ends, or for as long as Spark likes."""
    if _scopes():
        _scopes()[-1][1].append(df)
    return df.persist()


def number_rows(
    df: DataFrame,
    order_by: list[Column],
    id_col: str,
    after: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``id_col`` = after+1 .. after+N, following ``order_by``.

    ``order_by`` must decide the order of any two rows that are not
    identical in every column of ``df``; rows that still tie get consecutive
    IDs in an unspecified order.  ``after`` is the high-water mark of the
    target table (0 when empty).  IDs are ``bigint``.
    """
    return number_rows_counted(df, order_by, id_col, after, partitions)[0]


def number_rows_counted(
    df: DataFrame,
    order_by: list[Column],
    id_col: str,
    after: int = 0,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """:func:`number_rows` and the number of rows it numbers."""
    numbered, counts = _number(df, order_by, id_col, after, partitions, None)
    return numbered, counts.get(None, 0)


def number_within_groups(
    df: DataFrame,
    group_col: str,
    order_by: list[Column],
    id_col: str,
    partitions: int | None = None,
) -> tuple[DataFrame, dict]:
    """IDs 1..N restarting in each value of ``group_col``, and the row count per group.

    One range partitioning serves all groups, so several small numberings
    (such as the four value dimensions of a load) cost one pass.  The
    groups should be few: one offset is kept per group and partition.
    """
    return _number(df, order_by, id_col, 0, partitions, group_col)


def _number(df, order_by, id_col, after, partitions, group_col):
    spark = df.sparkSession
    cols = df.columns
    lead = [F.col(group_col).asc_nulls_last()] if group_col else []
    staged_path = work_dir(spark, "numbering")
    if _scopes():
        _scopes()[-1][0].append(staged_path)
    keys = [*lead, *order_by, F.col(_TIE).asc()]
    tagged = df.withColumn(_TIE, F.monotonically_increasing_id())
    # Without an explicit count, AQE may merge adjacent range partitions to
    # its target size; merged partitions are still contiguous in the order.
    ranged = tagged.repartitionByRange(*keys) if partitions is None else tagged.repartitionByRange(max(1, partitions), *keys)
    (
        ranged
        .sortWithinPartitions(*lead, *order_by, F.col(_TIE).asc())
        .withColumn(_POS, F.monotonically_increasing_id())
        .drop(_TIE)
        .write.parquet(staged_path)
    )
    staged_schema = T.StructType(df.schema.fields + [T.StructField(_POS, T.LongType())])
    staged = spark.read.schema(staged_schema).parquet(staged_path)
    part = F.shiftright(F.col(_POS), _POSITION_BITS)
    keys = [part.alias(_PART)] + ([F.col(group_col)] if group_col else [])
    # One row per range partition (and group): a bounded list, whatever the data size.
    rows = staged.groupBy(*keys).agg(F.min(_POS).alias("__first"), F.count(F.lit(1)).alias(_COUNT)).collect()
    rows.sort(key=lambda r: r[_PART])
    offsets, totals = [], {}
    for row in rows:
        g = row[group_col] if group_col else None
        # Rows of a group within a partition are contiguous; the first one's
        # position is subtracted so the group's numbering starts at its offset.
        first = row["__first"] & ((1 << _POSITION_BITS) - 1)
        offsets.append((row[_PART], g, totals.get(g, 0) - first))
        totals[g] = totals.get(g, 0) + row[_COUNT]
    if not offsets:
        return staged.select(*cols, F.lit(None).cast("bigint").alias(id_col)), {}
    gtype = dict(df.dtypes)[group_col] if group_col else "string"
    offset_df = spark.createDataFrame(offsets, f"__opart bigint, __g {gtype}, {_OFFSET} bigint")
    cond = F.col(_PART) == F.col("__opart")
    if group_col:
        cond = cond & F.col(group_col).eqNullSafe(F.col("__g"))
    numbered = staged.withColumn(_PART, part).join(F.broadcast(offset_df), cond)
    position = F.col(_POS).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    new_id = F.lit(int(after)).cast("bigint") + F.col(_OFFSET) + position + F.lit(1)
    return numbered.select(*cols, new_id.alias(id_col)), totals


def number_in_buckets(
    df: DataFrame,
    order_by: list[Column],
    id_col: str,
    after: int,
    buckets: dict[str, Column],
    counted: DataFrame,
    apart: list[str] | None = None,
) -> tuple[DataFrame, int]:
    """:func:`number_rows_counted` for an order whose first keys fall into few buckets.

    ``buckets`` are columns that rise with the order, NULL last, and have few different values.
    ``counted`` has the same rows as ``df`` as far as these columns go, and is read for the counts; the
    rows of ``df`` are computed once, when the result is used.  ``apart`` names the first buckets that are
    columns of ``df``; no range mixes their values, so rows come out sorted by them, as a table with a folder
    for each value is written.  If one bucket holds more than
    ``MAX_BUCKET_ROWS``, the rows are numbered by :func:`number_rows_counted`, which can split it.
    """
    spark = df.sparkSession
    found = counted.groupBy(*(c.alias(name) for name, c in buckets.items())).agg(F.count(F.lit(1)).alias(_COUNT)).collect()
    found.sort(key=lambda row: [(row[name] is None, row[name]) for name in buckets])
    total = sum(row[_COUNT] for row in found)
    if not total or max(row[_COUNT] for row in found) > MAX_BUCKET_ROWS:
        return number_rows_counted(df, order_by, id_col, after)
    size = min(MAX_RANGE_ROWS, max(LEAST_RANGE_ROWS, total // int(spark.conf.get("spark.sql.shuffle.partitions"))))
    apart = apart or []
    ranges, before, start, part, last = [], 0, 0, 0, found[0]
    for row in found:
        if before - start >= size or any(row[name] != last[name] for name in apart):
            start, part = before, part + 1
        last = row
        ranges.append((*(row[name] for name in buckets), part, start))
        before += row[_COUNT]
    keys = T.StructType([T.StructField(f"__key_{name}", counted.select(c.alias(name)).schema[0].dataType) for name, c in buckets.items()])
    # One row per bucket, whatever the number of rows.
    offsets = F.broadcast(spark.createDataFrame(ranges, keys.add(_PART, T.LongType()).add(_OFFSET, T.LongType())))
    same = [c.eqNullSafe(F.col(f"__key_{name}")) for name, c in buckets.items()]
    position = F.row_number().over(Window.partitionBy(*apart, _PART).orderBy(*order_by))
    new_id = F.lit(int(after)).cast("bigint") + F.col(_OFFSET) + position
    return df.join(offsets, same).select(*df.columns, new_id.alias(id_col)), total


def last_id(df: DataFrame | None, id_col: str) -> int:
    """Largest stored ID, 0 for a missing (``None``) or empty table."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def batch_of(trip_id: Column, first_id: Column, size: int) -> Column:
    """Batch number of a row: (ID - first ID of its load) div size, from 0."""
    if size <= 0:
        raise ValueError("batch size must be positive")
    return F.floor((trip_id - first_id) / F.lit(size)).cast("bigint")
