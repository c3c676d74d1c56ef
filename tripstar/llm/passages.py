"""Remove passages that appeared earlier in the corpus, word by word.

Every window of consecutive words is hashed and the hashes are compared across
all documents.  Windows seen earlier merge into the longest spans they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm import buckets
from tripstar.llm.package import ship
from tripstar.llm.text import as_bytes, covered_by, window_hashes, word_hashes

WINDOW = 20
SPAN = T.StructType().add("start", "integer").add("end", "integer")


def _not_first(hashes: np.ndarray, doc_ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows repeat an earlier one, and which are the first one itself, given by a repeated row."""
    order = np.lexsort((places, doc_ids, hashes))
    h, d, p = hashes[order], doc_ids[order], places[order]
    new = np.concatenate([[True], h[1:] != h[:-1]])[: len(h)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    same = (d == d[first]) & (p == p[first])
    later, copy = np.zeros(len(h), dtype=bool), np.zeros(len(h), dtype=bool)
    later[order] = ~same
    copy[order] = same & ~new
    return later, copy


def repeated_windows(docs: DataFrame, window: int, parts: int) -> DataFrame:
    """Windows that start earlier elsewhere: packed doc_ids and first words, by part of the documents.

    A task first compares the windows it has gathered itself and sends each
    distinct one once.  So a passage of a third of all documents reaches its
    bucket once per batch, not once per document.
    """
    spark = docs.sparkSession
    n_buckets = buckets.bucket_count(spark)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, np.ndarray]] = []
        total = 0

        def written() -> pa.RecordBatch:
            found.sort(key=lambda pair: pair[0])
            ids = np.array([i for i, _ in found], dtype=np.int64)
            counts = np.array([len(h) for _, h in found], dtype=np.int64)
            hashes = np.concatenate([h for _, h in found])
            places = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
            later, copy = _not_first(hashes, np.repeat(ids, counts), places)
            return buckets.pack(ids, counts, hashes, later, copy, n_buckets)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                hashes = window_hashes(word_hashes(as_bytes(text)), window)
                if len(hashes):
                    found.append((doc_id, hashes))
                    total += len(hashes)
                if total >= buckets.BATCH:
                    yield written()
                    found, total = [], 0
        if found:
            yield written()

    def compare(rows: pa.Table) -> pa.Table:
        packed = [rows[c].to_pylist() for c in ("owners", "places", "hashes", "again")]
        found = [buckets.unpack(*row) for row in zip(*packed)]
        doc_ids = np.concatenate([g.doc_ids for g in found])
        places = np.concatenate([g.places for g in found])
        later, _ = _not_first(np.concatenate([g.hashes for g in found]), doc_ids, places)
        doc_ids = np.concatenate([doc_ids[later], *(g.again_doc_ids for g in found)])
        places = np.concatenate([places[later], *(g.again_places for g in found)])
        part = doc_ids % parts
        order = np.lexsort((places, doc_ids, part))
        doc_ids, places, part = doc_ids[order], places[order].astype(np.int32), part[order]
        bounds = np.searchsorted(part, np.arange(parts + 1))
        some = np.flatnonzero(np.diff(bounds))
        slices = [slice(bounds[k], bounds[k + 1]) for k in some]
        runs = [np.unique(doc_ids[s], return_counts=True) for s in slices]
        return pa.table(
            {
                "part": pa.array(some.astype(np.int64)),
                "ids": pa.array([ids.tobytes() for ids, _ in runs], pa.binary()),
                "counts": pa.array([n.astype(np.int32).tobytes() for _, n in runs], pa.binary()),
                "places": pa.array([places[s].tobytes() for s in slices], pa.binary()),
            }
        )

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("binary").alias("text"))
    gathered = texts.mapInArrow(gather, buckets.SCHEMA)
    return gathered.groupBy("bucket").applyInArrow(compare, "part long, ids binary, counts binary, places binary")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that starts earlier in the corpus.

    Earlier means a smaller doc_id or, within one document, an earlier word.
    The columns of ``docs`` stay; ``text`` holds the remaining words joined by
    single spaces.  Added, or replaced, are ``n_words``, ``n_removed`` and
    ``removed``, the longest spans dropped as first word and word after the last.

    Null texts stay null and have no words.  Rows that repeat a doc_id and its
    text are one document.  Where rows with one doc_id differ in their texts, a
    place does not tell which text it is in, so those rows keep all their words,
    as do rows without a doc_id.
    """
    spark = docs.sparkSession
    ship(spark)
    parts = buckets.bucket_count(spark)
    added = ["n_words", "n_removed", "removed"]
    docs = docs.drop(*added)
    part = F.coalesce(F.pmod("doc_id", F.lit(parts)), F.lit(0)).cast("long")
    schema = T.StructType(docs.schema.fields)
    schema.add("n_words", "long").add("n_removed", "long").add("removed", T.ArrayType(SPAN))

    def restore(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        starts: dict[int, list[np.ndarray]] = {}
        for ids, counts, places in zip(*(repeated[c].to_pylist() for c in ("ids", "counts", "places"))):
            ends = np.cumsum(np.frombuffer(counts, dtype=np.int32))
            for doc_id, found in zip(np.frombuffer(ids, dtype=np.int64).tolist(), np.split(np.frombuffer(places, dtype=np.int32), ends[:-1])):
                starts.setdefault(doc_id, []).append(found)
        rows = list(zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()))
        text_of: dict[int, str | None] = {}
        for doc_id, text in rows:
            if text_of.setdefault(doc_id, text) != text:
                starts.pop(doc_id, None)
        out, n_words, n_removed, spans = [], [], [], []
        for doc_id, text in rows:
            words = (text or "").encode().split()
            gone = np.zeros(len(words), dtype=bool)
            if doc_id in starts:
                gone = covered_by(np.concatenate(starts[doc_id]), window, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).tolist()
            out.append(None if text is None else b" ".join(compress(words, (~gone).tolist())).decode())
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            spans.append([{"start": a, "end": b} for a, b in zip(edges[0::2], edges[1::2])])
        kept = texts.drop_columns(["__part"])
        kept = kept.set_column(kept.column_names.index("text"), "text", pa.array(out, pa.string()))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for name, values, kind in (("n_words", n_words, pa.int64()), ("n_removed", n_removed, pa.int64()), ("removed", spans, span)):
            kept = kept.append_column(name, pa.array(values, kind))
        return kept

    repeated = repeated_windows(docs, window, parts)
    return docs.withColumn("__part", part).groupBy("__part").cogroup(repeated.groupBy("part")).applyInArrow(restore, schema)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words it had and lost, and the hash of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
