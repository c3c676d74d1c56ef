"""Counting equal rows where most rows are the only one of their kind.

Spark first counts what each task reads, which keeps a wide row in memory for nearly
every row read, and a task may read many millions.  Here the rows are dealt in parts of
bounded size before they are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task counts at once.
ROWS_PER_TASK = 500_000
_KEY, _DEAL = "__key_hash", "__deal_hash"


def count_copies(rows: DataFrame, keys: list[str], counts: dict[str, Column]) -> DataFrame:
    """``rows.groupBy(keys)`` with the given ``counts``, in parts of about ``ROWS_PER_TASK`` rows.

    Copies are counted twice: first those that come from one input task, so that even a row
    with very many copies reaches the second count as one row per input task.
    """
    parts = max(-(-rows.count() // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    # Both hashes only say where a row goes; rows are compared by all their keys.
    dealt = rows.withColumn(_KEY, F.xxhash64(*keys)).withColumn(_DEAL, F.xxhash64(_KEY, F.spark_partition_id()))
    first = dealt.repartition(parts, _DEAL).groupBy(_DEAL, _KEY, *keys).agg(*(c.alias(name) for name, c in counts.items()))
    return first.repartition(parts, _KEY).groupBy(_KEY, *keys).agg(*(F.sum(name).alias(name) for name in counts)).drop(_KEY)
