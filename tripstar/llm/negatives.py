"""Hard negatives: for an anchor and a vector like it, the likest vectors with another label.

The search goes through an inverted multi-index.  Each half of a vector is
assigned to its nearest codeword of that half, and a pair of codewords is a
cell.  For an anchor, each codeword bounds what its half can add to a score: the
inner product with the codeword, and the anchor's length times the codeword's
radius.  A heap hands out the cells by falling sum of both bounds, until no
further cell can hold a vector that belongs to the result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.package import ship
from tripstar.llm.vectors import complete_vectors, matrix, vectors_of_length
from tripstar.session import ensure_checkpoint_dir

POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these hundredths of the positive's score.
LEAST, MOST = 30, 90
#: Components are counted in steps of 1/256.
STEPS = 256
#: Codewords of each half, and the vectors that they are fitted on.
CODEWORDS = 16
SAMPLE_ROWS = 20_000
#: Vectors, and anchors, that one task holds at a time.
BLOCK_ROWS = 20_000


def whole(vectors: np.ndarray) -> np.ndarray:
    """The components as whole numbers of steps; doubles hold them and their inner products exactly."""
    return np.floor(STEPS * vectors)


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def nearest_codeword(part: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(axis=1) - 2 * part @ words.T, axis=1)


def fit_codebook(part: np.ndarray, size: int = CODEWORDS, rounds: int = 10) -> np.ndarray:
    """The codewords of half-vectors, by k-means from evenly spaced rows."""
    words = part[np.linspace(0, len(part) - 1, min(size, len(part))).astype(int)]
    for _ in range(rounds):
        own = nearest_codeword(part, words)
        words = np.stack([part[own == k].mean(axis=0) if (own == k).any() else words[k] for k in range(len(words))])
    return words


def cells_of(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The cell of each vector: the codeword of its first half, times the number of those of the second, and the second's."""
    first, second = (nearest_codeword(part, book) for part, book in zip(halves(vectors), books))
    return first * len(books[1]) + second


class MultiIndex:
    """The vectors of one block by cell, with the radius of each codeword within the block."""

    def __init__(self, vectors: np.ndarray, cells: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.books = books
        self.radii = []
        for part, book, codes in zip(halves(vectors), books, divmod(cells, len(books[1]))):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, codes, np.linalg.norm(part - book[codes], axis=1))
            self.radii.append(radius)
        self.order = np.argsort(cells, kind="stable")
        self.vectors = vectors[self.order]
        self.starts = np.searchsorted(cells[self.order], np.arange(len(books[0]) * len(books[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """The largest score that a cell can hold, and its vectors, cell by cell with the largest first."""
        bounds, orders = [], []
        for part, book, radius in zip(halves(anchor[None]), self.books, self.radii):
            bound = book @ part[0] + np.linalg.norm(part) * np.maximum(radius, 0)
            bound[radius < 0] = -np.inf  # no vector of this block has the codeword
            orders.append(np.argsort(-bound)[: np.count_nonzero(radius >= 0)])
            bounds.append(bound[orders[-1]])
        (a, b), (order_a, order_b), width = bounds, orders, len(self.books[1])
        waiting = [(-(a[0] + b[0]), 0, 0)]
        while waiting:
            bound, i, j = heapq.heappop(waiting)
            cell = order_a[i] * width + order_b[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, slice(self.starts[cell], self.starts[cell + 1])
            if j + 1 < len(b):
                heapq.heappush(waiting, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(waiting, (-(a[i + 1] + b[0]), i + 1, 0))


def first_in_windows(
    index: MultiIndex, allowed: np.ndarray, ids: np.ndarray, anchor: np.ndarray, windows: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per window of scores, lowest and highest, the rows and scores of its k best vectors.

    ``allowed`` and ``ids`` follow the order of the index.  A window is certified once no cell left
    can hold a score above its k-th best, or within it.
    """
    best = [(np.empty(0, dtype=np.int64), np.empty(0))] * len(windows)
    needed = windows[:, 0].copy()
    cells, scores, waiting, enough = [], [], 0, 16 * k

    def settle() -> None:
        row = np.concatenate([np.arange(cell.start, cell.stop) for cell in cells])
        score = np.concatenate(scores)
        useful = np.flatnonzero(allowed[row] & (score >= needed.min()))
        row, score = row[useful], score[useful]
        for w, high in enumerate(windows[:, 1]):
            within = (score >= needed[w]) & (score <= high)
            r, s = np.concatenate([best[w][0], row[within]]), np.concatenate([best[w][1], score[within]])
            if len(s) > k:
                top = np.flatnonzero(s >= np.partition(s, -k)[-k])
                r, s = r[top], s[top]
            order = np.lexsort((ids[r], -s))[:k]
            best[w] = r[order], s[order]
            if len(order) == k:
                needed[w] = s[order[-1]]

    for bound, cell in index.cells(anchor):
        # Scores are whole numbers, so half a step covers the rounding of the bound.
        if bound + 0.5 < needed.min():
            break
        cells.append(cell)
        scores.append(index.vectors[cell] @ anchor)
        waiting += cell.stop - cell.start
        if waiting >= enough:
            settle()
            cells, scores, waiting, enough = [], [], 0, 4 * enough
    if cells:
        settle()
    return best


def mine(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least: int = LEAST,
    most: int = MOST,
) -> DataFrame:
    """For each anchor and each of its likest vectors of the same label, the likest of other labels.

    Both tables have vec_id, label and embedding; further columns are ignored.  A score is the inner
    product of two vectors in whole steps of 1/256.  An anchor's positives are its ``positives`` best
    vectors of the same label; the negatives of each are the ``negatives`` best vectors of other labels
    with ``least`` to ``most`` hundredths of the positive's score.  Higher scores come first, ties by
    smaller vec_id, and there may be fewer.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null, an infinite component, or a vector of another length than most take no part.
    No vector is its own anchor's positive.  Of anchors with the same vec_id, one counts; a repeated
    row among the vectors counts each time.  An empty table gives no rows.  All vectors are searched; only
    the codewords come from a sample.
    """
    spark = vectors.sparkSession
    ship(spark)
    ensure_checkpoint_dir(spark)
    rows, length, total = complete_vectors(vectors.dropna(subset=["vec_id", "label"]), "embedding", "vec_id", "label")
    asked = vectors_of_length(anchors.dropna(subset=["vec_id", "label"]), "embedding", length, "vec_id", "label")
    asked = asked.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select(F.col("vec_id").alias("anchor_id"), "row.*")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not total:
        return spark.createDataFrame([], result)
    sample = rows.orderBy(F.xxhash64("embedding", "vec_id")).limit(SAMPLE_ROWS).select("embedding").toArrow()
    books = tuple(fit_codebook(part) for part in halves(whole(matrix(sample["embedding"], length))))

    @F.arrow_udf("int")
    def cell(embedding: pa.Array) -> pa.Array:
        return pa.array(cells_of(whole(matrix(embedding, length)), books), pa.int32())

    # Blocks hold neighbouring cells, and a large cell takes several: rows are dealt by where they
    # would stand if all were ordered by cell.
    rows = rows.withColumn("cell", cell("embedding"))
    sizes = np.zeros(CODEWORDS**2, dtype=np.int64)
    for own, size in rows.groupBy("cell").count().collect():
        sizes[own] = size
    before, size = (F.get(F.lit(x.tolist()), F.col("cell")) for x in (np.cumsum(sizes) - sizes, sizes))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block_rows = min(BLOCK_ROWS, max(BLOCK_ROWS // 10, total // partitions))
    blocks = math.ceil(total / block_rows)
    block = F.floor((before + F.pmod(F.xxhash64("vec_id", "embedding"), size)) / block_rows)
    anchor_blocks = max(1, math.ceil(asked.count() / BLOCK_ROWS))

    def copies(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(of - 1).cast("long")))

    def search(same_label: bool, k: int):
        def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
            found = {"anchor_id": [], "positive_score": [], "vec_id": [], "score": []}
            if block.num_rows and anchors.num_rows:
                index = MultiIndex(whole(matrix(block["embedding"], length)), block["cell"].to_numpy(), books)
                ids, labels = (block[c].to_numpy()[index.order] for c in ("vec_id", "label"))
                asked = whole(matrix(anchors["embedding"], length))
                for anchor, own, label, scores in zip(asked, *(anchors[c].to_pylist() for c in ("anchor_id", "label", "scores"))):
                    # Whole numbers compare exactly: 30 p <= 100 s <= 90 p.
                    windows = [(-(-least * p // 100), most * p // 100) for p in scores] or [(-np.inf, np.inf)]
                    allowed = (labels == label) & (ids != own) if same_label else labels != label
                    best = first_in_windows(index, allowed, ids, anchor, np.array(windows, dtype=float), k)
                    for score, (r, s) in zip(scores or [None], best):
                        found["anchor_id"] += [own] * len(r)
                        found["positive_score"] += [score] * len(r)
                        found["vec_id"] += ids[r].tolist()
                        found["score"] += s.astype(np.int64).tolist()
            return pa.table({c: pa.array(v, pa.int64()) for c, v in found.items()})

        return run

    def best_of_all(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The best of every block, and of those the best."""
        anchor_block = F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks))
        own = rows.withColumn("block", block).withColumn("anchor_block", copies(anchor_blocks))
        other = asked.withColumn("block", copies(blocks)).withColumn("anchor_block", anchor_block)
        keys = ["block", "anchor_block"]
        found = own.groupBy(keys).cogroup(other.groupBy(keys)).applyInArrow(search(same_label, k), "anchor_id long, positive_score long, vec_id long, score long")
        first = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)

    likest = best_of_all(asked.withColumn("scores", F.array().cast("array<long>")), True, positives)
    likest = likest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    scores = likest.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
    hard = best_of_all(asked.join(scores, "anchor_id"), False, negatives)
    hard = hard.select("anchor_id", "positive_score", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return likest.join(hard, ["anchor_id", "positive_score"]).select(*(part.split()[0] for part in result.split(", ")))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, where every seventh label is moved on by one.

    The moved labels stand for the mistakes that real labels have.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.withColumn("label", label)
    return mine(rows, rows.where(F.col("vec_id") % 100 == 0))
