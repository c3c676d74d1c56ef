"""Hashes of many documents, sorted into buckets and packed for a shuffle.

One row per hash would cost several times the hash itself.  A task instead
gathers the hashes of many documents and writes one row per bucket, holding the
hashes' lower seven bytes and, in about a byte each, whose they are.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SCHEMA = "bucket int, owners binary, places binary, hashes binary, again binary"

#: Hashes that a task gathers before it writes them.
BATCH = 4_000_000

#: The bits of a hash that come back from :func:`unpack`.
KEPT_BITS = np.uint64((1 << 56) - 1)


def bucket_count(spark: SparkSession) -> int:
    """Two buckets per shuffle partition, so that both grow with the data."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_ascending(values: np.ndarray) -> bytes:
    """Ascending whole numbers as steps; the largest value of the step's type stands for 'and more'."""
    steps = np.diff(values, prepend=-1)
    mean = steps.mean() if len(steps) else 0
    kind = np.uint8 if mean < 100 else np.uint16 if mean < 20_000 else np.uint32
    most = np.iinfo(kind).max
    more = steps // most
    out = np.full(len(steps) + int(more.sum()), most, dtype=kind)
    out[np.arange(len(steps)) + np.cumsum(more)] = steps % most
    return bytes([out.itemsize]) + out.tobytes()


def unpack_ascending(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, dtype=f"u{data[0]}", offset=1)
    return np.cumsum(steps, dtype=np.int64)[steps != np.iinfo(steps.dtype).max] - 1


@dataclass
class Gathered:
    """Hashes with the row of each one's document and its place there, as read back from one packed row."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray
    again_doc_ids: np.ndarray
    again_places: np.ndarray


def pack(
    doc_ids: np.ndarray, counts: np.ndarray, hashes: np.ndarray, again: np.ndarray, leave_out: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Rows of :data:`SCHEMA` for documents with ``counts`` hashes each.

    Hashes marked ``again`` need no comparison any more: only their places are
    written.  Those marked ``leave_out`` are not written at all.
    """
    owners = zlib.compress(np.concatenate([np.diff(doc_ids, prepend=0), counts]).astype(np.int64).tobytes(), 1)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    order = order[~leave_out[order]]
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    low = hashes.view(np.uint8).reshape(-1, 8)[:, :7]
    rows = []
    for b in np.flatnonzero(np.diff(bounds)):
        at = order[bounds[b] : bounds[b + 1]]
        new = at[~again[at]]
        rows.append((b, owners, pack_ascending(new), low[new].tobytes(), pack_ascending(at[again[at]])))
    kinds = [pa.int32(), *[pa.binary()] * 4]
    columns = list(zip(*rows)) or [()] * 5
    names = ["bucket", "owners", "places", "hashes", "again"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def unpack(owners: bytes, places: bytes, hashes: bytes, again: bytes) -> Gathered:
    steps, counts = np.frombuffer(zlib.decompress(owners), dtype=np.int64).reshape(2, -1)
    doc_ids, ends = np.cumsum(steps), np.cumsum(counts)

    def owned(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(ends, values, side="right")
        return doc_ids[row], values - (ends - counts)[row]

    found = np.zeros((len(hashes) // 7, 8), dtype=np.uint8)
    found[:, :7] = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 7)
    return Gathered(found.view(np.uint64).ravel(), *owned(unpack_ascending(places)), *owned(unpack_ascending(again)))
