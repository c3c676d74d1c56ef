"""Document quality learnt from trusted good documents and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.measures import LINE_FEATURES, measure
from tripstar.llm.package import ship
from tripstar.llm.samples import document_part, draw, labelled_sample
from tripstar.llm.text import as_bytes

TRAINING_DOCS = 10_000
HIDDEN = 16
STEPS = 1_500
#: Steps for the ranking that only serves to estimate the share of good documents.
PRIOR_STEPS = 500


@dataclass
class QualityModel:
    """A network with one hidden layer over the standardised measures of a document."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def logits(self, measures: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((measures - self.mean) / self.scale @ w1 + b1) @ w2 + b2


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> QualityModel:
    """Minimise the non-negative unbiased risk of positive and unlabelled measures.

    The risk of calling good documents poor is estimated on the positives.  The
    risk of calling poor ones good is that of all unlabelled documents less the
    part due to good ones, a share of ``prior``.  That difference cannot be
    negative; where the model makes it so, it has learnt single documents by
    heart, and the step is reversed.
    """
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    rng = np.random.default_rng(2)
    layers = [
        rng.normal(0, 0.3, (len(mean), HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1),
    ]
    model = QualityModel(mean, scale, layers)
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    x = (np.concatenate([positive, unlabelled]) - mean) / scale
    n = len(positive)
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ layers[0] + layers[1])
        p = 1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -35, 35)))
        as_poor = -np.log(1 - p + 1e-12)
        slope = np.zeros(len(x))
        if as_poor[n:].mean() - prior * as_poor[:n].mean() >= 0:
            slope[:n] = -prior * (1 - p[:n]) / n - prior * p[:n] / n
            slope[n:] = p[n:] / (len(x) - n)
        else:
            slope[:n] = prior * p[:n] / n
            slope[n:] = -p[n:] / (len(x) - n)
        inner = np.outer(slope, layers[2]) * (1 - hidden**2)
        gradients = [x.T @ inner, inner.sum(axis=0), hidden.T @ slope, np.array([slope.sum()])]
        for k, gradient in enumerate(gradients):
            gradient = gradient + 1e-4 * layers[k]
            first[k] = 0.9 * first[k] + 0.1 * gradient
            second[k] = 0.999 * second[k] + 0.001 * gradient**2
            layers[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def share_above(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among unlabelled ones, from the scores of both.

    Above any limit, unlabelled documents are at least as frequent as the good ones among them.  So the
    share of unlabelled documents above it, by that of good ones, bounds the share sought, and comes
    closest where few poor documents score as high.  The limit chosen has the least such ratio, with an
    allowance for chance where few documents lie above it.
    """
    limits = np.sort(positive)
    good = np.arange(len(limits), 0, -1) / len(limits)
    found = 1 - np.searchsorted(np.sort(unlabelled), limits) / len(unlabelled)
    chance = np.sqrt(np.log(40) / 2 / len(positive)) + np.sqrt(np.log(40) / 2 / len(unlabelled))
    best = np.argmin((found + chance) / good)
    return float(min(1.0, found[best] / good[best]))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among unlabelled ones; one half of both ranks the other."""
    ranking = fit(positive[::2], unlabelled[::2], 0.5, PRIOR_STEPS)
    return share_above(ranking.logits(positive[1::2]), ranking.logits(unlabelled[1::2]))


def _measured(docs: DataFrame) -> np.ndarray:
    """The measures of a bounded number of documents."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(as_bytes(t)).document().tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "measures"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = rows.mapInArrow(extract, "doc_id long, measures binary").toPandas()
    rows = rows.sort_values(["doc_id", "measures"])
    return np.frombuffer(b"".join(rows["measures"]), dtype=np.float64).reshape(len(rows), len(LINE_FEATURES) + 1)


def train(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCS) -> QualityModel:
    """Learn from about ``size`` documents labelled good and as many drawn from all of ``docs``.

    Labels of poor documents take no part: the share of good documents, which the risk needs, is
    estimated from the same two samples.  With fewer than two good documents there is nothing to learn
    from, and the model gives every text with a word 0.5.
    """
    ship(docs.sparkSession)
    positive = _measured(labelled_sample(docs, labels.where("quality = 1"), "quality", size))
    if len(positive) < 2:
        width = len(LINE_FEATURES) + 1
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    everything = docs.where(F.col("text").isNotNull())
    unlabelled = _measured(everything.where(draw(9, "doc_id") < size / max(size, everything.count())))
    order = np.random.default_rng(6)
    positive, unlabelled = order.permutation(positive), order.permutation(unlabelled)
    return fit(positive, unlabelled, estimate_prior(positive, unlabelled))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better) to ``docs``; null and empty texts get 0."""
    ship(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [measure(as_bytes(t)) for t in texts.to_pylist()]
        if not found:
            return pa.array([], pa.float64())
        logits = model.logits(np.stack([m.document() for m in found]))
        words = np.array([m.n_words for m in found])
        return pa.array(np.where(words > 0, 1 / (1 + np.exp(-np.clip(logits, -35, 35))), 0.0))

    return docs.withColumn("score", score(F.col("text").cast("binary")))


def scored_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; labels of a quarter of them, held out, take no part in training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = document_part(4) == 2
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = score_quality(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
