"""Whitening of embeddings: uncorrelated components of variance 1, from exact covariances.

No products of two dimensions are summed.  The variance of a sum of two
dimensions is the sum of their variances and twice their covariance, so squares
of single dimensions and of sums of two give every covariance.  Components are
whole numbers, and so are all sums: the result does not depend on how Spark
divides the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.package import ship
from tripstar.llm.vectors import complete_vectors, matrix

COMPONENTS = 32
#: Components of vectors are counted in steps of 1/64, from a million up.
STEPS, OFFSET = 64, 1_000_000
#: Eigenvalues below this share of the largest are rounding errors, not variance.
LEAST_SHARE = 1e-12


def whole(vectors: np.ndarray) -> np.ndarray:
    """The components as whole numbers of steps."""
    return np.floor(STEPS * vectors).astype(np.int64) + OFFSET


def squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares, at (i, i) of dimension i, and at (i, j) of the sum of dimensions i and j > i."""
    if centred.size and int(np.abs(centred).max()) ** 2 * 4 * len(centred) >= 2**63:
        centred = centred.astype(object)
    width = centred.shape[1]
    found = np.zeros((width, width), dtype=object)
    for i in range(width):
        pair = centred[:, i:] + centred[:, i : i + 1]
        pair[:, 0] = centred[:, i]
        found[i, i:] = (pair * pair).sum(axis=0)
    return found


def covariances(n: int, sums: list[int], found: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix of n rows from sums of squares as :func:`squares` gives them, and plain sums."""
    width = len(sums)

    def spread(i: int, j: int) -> int:
        """n times n times the variance."""
        return n * found[i, j] - (sums[i] if i == j else sums[i] + sums[j]) ** 2

    own = [spread(i, i) for i in range(width)]
    out = np.zeros((width, width))
    for i in range(width):
        out[i, i] = own[i] / n**2
        for j in range(i + 1, width):
            out[i, j] = out[j, i] = (spread(i, j) - own[i] - own[j]) / (2 * n**2)
    return out


@dataclass
class Whitening:
    """What :func:`fit` learns: the centre of ``n`` vectors and their components by falling variance.

    ``centre`` is a whole number near each dimension's mean, ``rest`` what the sum of the dimension
    has beyond n times that.  Each column of ``projection`` turns a centred vector into one component
    of variance 1; ``explained`` is the component's share of all variance.  ``identity_error`` is
    the largest difference of the components' covariances from those of uncorrelated ones.
    """

    n: int
    centre: list[int]
    rest: list[int]
    projection: np.ndarray
    explained: list[float]
    identity_error: float


def fit(rows: DataFrame, length: int, n: int, components: int = COMPONENTS) -> Whitening:
    """Learn from the column ``embedding`` of all rows: n > 0 vectors of the given length."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, dtype=object)
        for batch in batches:
            total += whole(matrix(batch["embedding"], length)).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": range(length), "total": [str(x) for x in total]})

    exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    totals = rows.mapInArrow(add_up, "i long, total string").groupBy("i").agg(exact).orderBy("i").collect()
    sums = [int(row["total"]) for row in totals]
    centre = [round(s / n) for s in sums]

    def add_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length), dtype=object)
        for batch in batches:
            total += squares(whole(matrix(batch["embedding"], length)) - centre)
        i, j = np.triu_indices(length)
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int64), "j": j.astype(np.int64), "total": [str(x) for x in total[i, j]]})

    found = rows.mapInArrow(add_squares, "i long, j long, total string").groupBy("i", "j").agg(exact).collect()
    rest = [s - n * c for s, c in zip(sums, centre)]
    covariance = covariances(n, rest, {(row["i"], row["j"]): int(row["total"]) for row in found})
    values, axes = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values)[:components] if values[k] > LEAST_SHARE * values.max()]
    projection = axes[:, order] / np.sqrt(values[order])
    error = projection.T @ covariance @ projection - np.eye(len(order))
    share = (values[order] / np.trace(covariance)).tolist() if order else []
    return Whitening(n, centre, rest, projection, share, float(np.abs(error).max(initial=0.0)))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading components of every vector, decorrelated and of variance 1 over all vectors.

    ``vectors`` has vec_id and embedding; further columns are ignored.  Returns a row per vector
    and component: vec_id, component (from 1, by falling variance), n (vectors learnt from),
    deviation (decimal: the squared distance from the mean, in steps of 1/64, times n squared),
    whitened, explained and identity_error as in :class:`Whitening`.  Vectors that are null, hold
    null or infinite components, or have another length than most take no part; repeated rows count
    each time.  Components without variance are left out, so equal vectors alone, or an empty table,
    give no rows.
    """
    ship(vectors.sparkSession)
    rows, length, n = complete_vectors(vectors, "embedding", "vec_id")
    schema = "vec_id long, squares decimal(38,0), tilt decimal(38,0), parts array<double>"
    found = fit(rows, length, n, components) if n else Whitening(0, [], [], np.zeros((0, 0)), [], 0.0)
    centre, rest, projection = np.array(found.centre), np.array(found.rest, dtype=object), found.projection
    shift = np.array([r / max(n, 1) for r in found.rest])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = whole(matrix(batch["embedding"], length)) - centre
            parts = (centred - shift) @ projection
            exact = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].cast(pa.int64()),
                    pa.array((centred * centred).sum(axis=1)).cast(pa.string()).cast(exact),
                    pa.array([str(x) for x in centred @ rest]).cast(exact),
                    pa.ListArray.from_arrays(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1], parts.ravel()),
                ],
                ["vec_id", "squares", "tilt", "parts"],
            )

    def number(value: int):
        return F.lit(str(value)).cast("decimal(38,0)")

    # The square of n times the centred value less the rest, multiplied out.
    deviation = number(n * n) * F.col("squares") - number(2 * n) * F.col("tilt") + number(sum(r * r for r in found.rest))
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    projected = rows.mapInArrow(project, schema) if n else vectors.sparkSession.createDataFrame([], schema)
    return projected.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("parts").alias("k", "whitened")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("k")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
