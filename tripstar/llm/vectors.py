"""Rows of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors that hold nothing but finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def vectors_of_length(rows: DataFrame, vector: str, length: int, *columns: str) -> DataFrame:
    """Rows with finite vectors of the given length, as doubles, and the given columns."""
    kept = rows.where(finite(F.col(vector)) & (F.size(vector) == length))
    return kept.select(*columns, F.col(vector).cast("array<double>").alias(vector))


def complete_vectors(rows: DataFrame, vector: str, *columns: str) -> tuple[DataFrame, int, int]:
    """Rows with finite vectors of the most common length (the smaller of equally common ones), as doubles.

    Returns the rows with the given ``columns`` and the vector, the vectors' length, and how many there are.
    """
    sized = rows.where(finite(F.col(vector)) & (F.size(vector) > 0)).groupBy(F.size(vector).alias("length")).count()
    sizes = sized.orderBy(F.desc("count"), "length").limit(1).collect()
    length, total = sizes[0] if sizes else (0, 0)
    return vectors_of_length(rows, vector, length, *columns), length, total


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """A column of vectors of equal length, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
