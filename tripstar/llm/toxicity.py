"""Toxicity scores by logistic regression over hashed word n-grams, trained with FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.package import ship
from tripstar.llm.samples import document_part, labelled_sample
from tripstar.llm.text import PUNCTUATION, as_bytes, mix, window_hashes, word_hashes

#: Hashed features: 2 to this power, the first being the intercept.
BITS = 22
#: A word's first bytes, so many of them, stand for its inflected forms.
STEM_BYTES = (4, 5, 6, 7, 8)
TRAINING_DOCS = 15_000
PASSES = 5


def features(text: bytes | None) -> np.ndarray:
    """Hashed words, word stems, pairs of neighbours and pairs one word apart, in lower case, with repeats."""
    data = as_bytes(text)
    words = word_hashes(data, fold_case=True, separators=PUNCTUATION)
    stems = [
        mix(word_hashes(data, fold_case=True, separators=PUNCTUATION, prefix=n) + np.uint64(n)) for n in STEM_BYTES
    ]
    apart = mix(words[:-2] * np.uint64(3) + words[2:] * np.uint64(5))
    found = np.concatenate([words, *stems, window_hashes(words, 2), apart])
    return (found >> np.uint64(64 - BITS)).astype(np.uint32)


@dataclass
class Ftrl:
    """Follow-the-regularised-leader with a learning rate and a sparse weight for each feature."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.5

    def __post_init__(self) -> None:
        self.z = np.zeros(1 << BITS)
        self.n = np.zeros(1 << BITS)

    def weights(self, index: np.ndarray) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        shrunk = np.sign(z) * self.l1 - z
        rate = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where((np.abs(z) > self.l1) | (index == 0), np.where(index == 0, -z, shrunk) / rate, 0.0)

    def learn(self, index: np.ndarray, label: int) -> None:
        w = self.weights(index)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[index]
        self.z[index] += error - (np.sqrt(n + error**2) - np.sqrt(n)) / self.alpha * w
        self.n[index] = n + error**2


def train(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCS, min_docs: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight other than 0, in ascending order, and their weights.

    About ``size`` documents whose ``toxic`` label is known are turned into
    features where they lie; one task then learns from this bounded sample.
    Features found in fewer than ``min_docs`` of them can be left out; by
    default, L1 alone decides which features get a weight.
    """
    ship(docs.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(t)).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array(found, pa.binary())], ["doc_id", "toxic", "features"]
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(b[c].to_pylist() for c in ("doc_id", "toxic", "features")))]
        rows.sort()
        indexes = [np.frombuffer(found, dtype=np.uint32) for _, _, found in rows]
        docs_with = np.bincount(np.concatenate([np.zeros(1, np.uint32), *indexes]), minlength=1 << BITS)
        docs_with[0] = 0
        indexes = [np.append(index[docs_with[index] >= min_docs], np.uint32(0)) for index in indexes]
        order = np.random.default_rng(1)
        model = Ftrl()
        for _ in range(PASSES):
            for k in order.permutation(len(rows)):
                model.learn(indexes[k], rows[k][1])
        seen = np.flatnonzero(model.n)
        weights = model.weights(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen[weights != 0].astype(np.int32)), pa.array(weights[weights != 0])], ["feature", "weight"]
        )

    sample = labelled_sample(docs, labels, "toxic", size).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), F.col("text").cast("binary").alias("text")
    )
    extracted = sample.mapInArrow(extract, "doc_id long, toxic int, features binary")
    model = extracted.repartition(1).mapInArrow(learn, "feature int, weight double").toPandas()
    return model["feature"].to_numpy(np.uint32), model["weight"].to_numpy(np.float64)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``; null and empty texts get the score of a text without features."""
    ship(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        index, weights = shared.value
        dense = np.zeros(1 << BITS, dtype=np.float32)
        dense[index] = weights
        out = np.full(len(texts), dense[0], dtype=np.float64)
        for k, text in enumerate(texts.to_pylist()):
            found = features(text)
            weighty = np.unique(found[(dense[found] != 0) & (found > 0)])
            out[k] += dense[weighty].sum(dtype=np.float64)
        return pa.array(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return docs.withColumn("score", score(F.col("text").cast("binary")))


def scored_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them, held out, take no part in training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = document_part(5) == 0
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = score_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
