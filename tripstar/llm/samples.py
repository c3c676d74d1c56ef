"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw(seed: int, *columns: str) -> Column:
    """A number from 0 to 1 that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def document_part(parts: int) -> Column:
    """The checksum of doc_id modulo ``parts``, which sets documents aside for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, seed: int = 3) -> DataFrame:
    """About ``size`` documents with a non-null ``label``: doc_id, text and the label.

    The choice depends on a hash of doc_id.  The chosen labels, whose number is
    thus bounded, are sent to the tasks that read the documents.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    chosen = known.where(draw(seed, "doc_id") < size / max(size, known.count()))
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
