"""Nearest neighbours by cosine, found with one-bit codes and checked on the vectors themselves.

Vectors are turned by a random rotation, of which only the signs are kept.  The
packed signs and one correction per vector give an unbiased estimate of its inner
product with any query, with a known error.  A query keeps a few bits of each
rotated component, so that the estimate takes nothing but bits that both have and
their number.  Only vectors whose estimate could still reach the best ones are
compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.package import ship

NEIGHBOURS = 5
#: Bits of a code per dimension of the vectors.
BITS_PER_DIMENSION = 4
#: Bits kept of each rotated component of a query.
QUERY_BITS = 4
#: Width of the error bounds in standard errors.
BOUND = 3.5
#: Vectors in a block: at most so many, and at least so many where there are few vectors.
BLOCK_ROWS = 50_000
LEAST_BLOCK_ROWS = 2_000
#: Estimates held in memory at a time, and vectors compared exactly at a time.
_CELLS = 500_000
_PAIRS = 60_000


@lru_cache(maxsize=2)
def rotation(dimension: int) -> np.ndarray:
    """Orthonormal columns that spread a vector over the bits of its code."""
    noise = np.random.default_rng(11).normal(size=(dimension * BITS_PER_DIMENSION, dimension))
    return np.linalg.qr(noise)[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as columns of 64-bit words."""
    packed = np.packbits(bits, axis=1)
    packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
    return np.ascontiguousarray(packed.view(np.uint64).T)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and the inner product of each with its own code."""
    turned = vectors @ rotation(vectors.shape[1]).T
    return _packed(turned > 0), np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])


@dataclass
class Queries:
    """Rotated unit vectors in even steps from their lowest component: lowest + step * level."""

    planes: list[np.ndarray]
    lowest: np.ndarray
    step: np.ndarray
    total: np.ndarray
    rounding: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Queries:
        turned = vectors @ rotation(vectors.shape[1]).T
        lowest = turned.min(axis=1, keepdims=True)
        step = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1e-9) / (2**QUERY_BITS - 1)
        level = np.rint((turned - lowest) / step).astype(np.uint8)
        rounded = lowest + step * level
        planes = [_packed(level >> k & 1) for k in range(QUERY_BITS)]
        return cls(planes, lowest, step, rounded.sum(axis=1, keepdims=True), np.linalg.norm(turned - rounded, axis=1, keepdims=True))

    def estimates(self, some: slice, codes: np.ndarray, own: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of some queries with all coded vectors, and how far off they may be."""
        levels = np.zeros((len(self.step[some]), codes.shape[1]), dtype=np.int32)
        for k, plane in enumerate(self.planes):
            for query_word, word in zip(plane[:, some], codes):
                levels += np.bitwise_count(query_word[:, None] & word).astype(np.int32) << k
        n_set = np.bitwise_count(codes).sum(axis=0, dtype=np.int64)
        with_code = 2 * (self.lowest[some] * n_set + self.step[some] * levels) - self.total[some]
        error = BOUND * (np.sqrt(np.maximum(1 - own**2, 0)) + self.rounding[some]) / own / math.sqrt(width - 1)
        return with_code / (math.sqrt(width) * own), error


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors get equal values wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, neighbour and cosine of the k nearest vectors of one block to each query."""
    codes, own = encode(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    asked = Queries.of(queries / np.linalg.norm(queries, axis=1, keepdims=True))
    found = []
    step = max(1, _CELLS // len(ids))
    for at in range(0, len(queries), step):
        estimate, error = asked.estimates(slice(at, at + step), codes, own, vectors.shape[1] * BITS_PER_DIMENSION)
        estimate[query_ids[at : at + step, None] == ids] = -np.inf
        reach = np.full(len(estimate), -np.inf)
        if len(ids) > k:
            # The true cosines of the k vectors that look nearest show what the others have to reach.
            ahead = np.argpartition(estimate, len(ids) - k, axis=1)[:, len(ids) - k :]
            rows = np.repeat(np.arange(len(estimate)), k)
            true = np.where(ids[ahead] == query_ids[at + rows].reshape(-1, k), -np.inf, _cosines(queries[at + rows], vectors[ahead.ravel()]).reshape(-1, k))
            reach = true.min(axis=1) - 1e-9
        q, v = np.nonzero((estimate + error >= reach[:, None]) & (estimate > -np.inf))
        for part in range(0, len(q), _PAIRS):
            qs, vs = q[part : part + _PAIRS] + at, v[part : part + _PAIRS]
            found.append((qs, ids[vs], _cosines(queries[qs], vectors[vs])))
    q, v, score = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, dtype=np.int64),) * 3
    order = np.lexsort((v, -score, q))
    q, v, score = q[order], v[order], score[order]
    first = np.searchsorted(q, q)
    near = np.arange(len(q)) - first < k
    return query_ids[q[near]], v[near], score[near]


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each of ``queries``, both with vec_id and embedding.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id.  A query never finds its own
    vec_id.  Vectors that are null, zero, not finite or of another length than
    most take no part.  An empty table gives no rows.  Repeated rows of ``vectors``
    count each; of queries that share a vec_id, the one with the smallest vector counts.

    Vectors and queries are dealt into blocks of bounded size, and every block
    of queries meets every block of vectors.
    """
    spark = vectors.sparkSession
    ship(spark)

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("vec_id").isNotNull())
        return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")))

    rows, asked = clean(vectors), clean(queries)
    sizes = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length, total = sizes[0] if sizes else (0, 0)
    rows, asked = (x.where(F.size("embedding") == length) for x in (rows, asked))
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(1, math.ceil(total / min(BLOCK_ROWS, max(LEAST_BLOCK_ROWS, total // (2 * partitions)))))
    n_query_blocks = max(1, math.ceil(asked.count() / BLOCK_ROWS))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in one block of its own kind, repeated for every block of the other."""
        block = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(own_blocks))
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return rows.withColumn(own, block.cast("int")).withColumn(other, every)

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        def arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return rows["vec_id"].to_numpy(), flat.reshape(-1, length)

        if block.num_rows and queries.num_rows:
            found = search_block(*arrays(queries), *arrays(block), k)
        else:
            found = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    blocks = dealt(rows, "block", n_blocks, "query_block", n_query_blocks).groupBy("block", "query_block")
    asked = dealt(asked, "query_block", n_query_blocks, "block", n_blocks).groupBy("block", "query_block")
    near = blocks.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
