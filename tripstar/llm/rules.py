"""Quality rules: label each line as content or boilerplate and keep documents that are mostly content.

The labels come from a linear-chain conditional random field, which weighs a
line's own features against the labels of its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.lines import MIN_CHARS, MIN_DOCS, line_key
from tripstar.llm.measures import LINE_FEATURES, Measures, measure
from tripstar.llm.package import ship
from tripstar.llm.samples import labelled_sample
from tripstar.llm.text import as_bytes

CONTENT, BOILERPLATE = 0, 1
TRAINING_DOCS = 4_000
#: Lines that one training sequence holds; longer documents give several, each beginning with the last line before it.
SEQUENCE = 32
#: Words are hashed to 2 to this power features.
WORD_BITS = 14
MIN_CONTENT = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def word_features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.uint16)


@dataclass
class LineLabeller:
    """Scores of the two labels for each line feature, of boilerplate for each word, and of each label after another."""

    weights: np.ndarray
    transitions: np.ndarray
    words: np.ndarray

    def label(self, text: Measures) -> np.ndarray:
        """The label of each line that has a word."""
        scores = text.lines @ self.weights
        of_words = self.words[word_features(text.words)]
        if len(scores):
            first = np.cumsum(text.line_words) - text.line_words
            scores[:, BOILERPLATE] += np.add.reduceat(of_words, first) / np.sqrt(text.line_words)
        return self.decode(scores)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest sequence of labels for the scores of each line, by Viterbi's algorithm."""
        if not len(scores):
            return np.empty(0, dtype=np.int8)
        (cc, cb), (bc, bb) = self.transitions.tolist()
        content, boilerplate = scores[0].tolist()
        came_from = []
        for c, b in scores[1:].tolist():
            stay_c, from_b, from_c, stay_b = content + cc, boilerplate + bc, content + cb, boilerplate + bb
            came_from.append((stay_c < from_b, stay_b >= from_c))
            content, boilerplate = c + max(stay_c, from_b), b + max(stay_b, from_c)
        label = int(boilerplate > content)
        labels = [label]
        for step in reversed(came_from):
            label = int(step[label])
            labels.append(label)
        return np.array(labels[::-1], dtype=np.int8)


def fit(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, words: np.ndarray, steps: int = 200
) -> LineLabeller:
    """Maximise the penalised likelihood of labelled sequences, padded to one length.

    ``features`` has a row of features per sequence and line, ``labels`` and
    ``counts`` one value each: the line's label and its number of words, 0 for
    padding.  ``words`` are the features of all words, line after line.
    """
    n, length, width = features.shape
    features = features.reshape(-1, width)
    weights, transitions, of_words = np.zeros((width, 2)), np.zeros((2, 2)), np.zeros(1 << WORD_BITS)
    present = (counts > 0).astype(float)
    filled, per_line = counts > 0, counts[counts > 0]
    first, scale, words = np.cumsum(per_line) - per_line, 1 / np.sqrt(per_line), words.astype(np.intp)
    truth = np.eye(2)[labels] * present[..., None]
    pairs = present[:, 1:] * present[:, :-1]
    seen = features.T @ truth.reshape(-1, 2)
    followed = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    squares = [np.zeros_like(weights), np.zeros_like(transitions), np.zeros_like(of_words)]
    for _ in range(steps):
        scores = (features @ weights).reshape(n, length, 2) * present[..., None]
        if len(words):
            scores[filled, BOILERPLATE] += np.add.reduceat(of_words[words], first) * scale
        forward, backward = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            before = forward[:, t - 1]
            moved = np.logaddexp(before[:, :1] + transitions[0], before[:, 1:] + transitions[1]) + scores[:, t]
            forward[:, t] = np.where(present[:, t, None] > 0, moved, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            after = scores[:, t + 1] + backward[:, t + 1]
            moved = np.logaddexp(transitions[:, 0] + after[:, :1], transitions[:, 1] + after[:, 1:])
            backward[:, t] = np.where(present[:, t + 1, None] > 0, moved, 0)
        total = np.logaddexp(*forward[:, -1].T)
        single = np.exp(forward + backward - total[:, None, None]) * present[..., None]
        joint = np.exp(
            forward[:, :-1, :, None] + transitions + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        )
        missed = np.repeat((truth - single)[filled, BOILERPLATE] * scale, per_line)
        gradients = (
            (seen - features.T @ single.reshape(-1, 2)) / n - 0.002 * weights,
            (followed - (joint * pairs[..., None, None]).sum(axis=(0, 1))) / n - 0.002 * transitions,
            np.bincount(words, missed, len(of_words)) / n - 0.002 * of_words,
        )
        for value, gradient, square in zip((weights, transitions, of_words), gradients, squares):
            square += gradient**2
            value += 0.5 * gradient / np.sqrt(square + 1e-12)
    return LineLabeller(weights, transitions, of_words)


def _line_keys(text: str) -> Column:
    """A hash of each line, 0 for short ones."""

    def hashed(line: Column) -> Column:
        return F.when(F.length(line) < MIN_CHARS, 0).otherwise(F.xxhash64(line_key(line)))

    return F.transform(F.split(text, "\n"), hashed)


def recurring_lines(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Those ``keys`` of lines that ``MIN_DOCS`` or more unlike documents hold.

    Copies of a document share all their lines, boilerplate or not.  They also
    share their least and greatest key, by which documents are told apart here.
    A key counts if more than half of the documents that hold it are unlike.
    Lines are counted before they meet ``keys``, so a very frequent one is
    combined within each task and not gathered in one.
    """
    lines = docs.select(_line_keys("text").alias("keys")).select(
        F.xxhash64(F.array_min("keys"), F.array_max("keys")).alias("like"), F.explode("keys").alias("key")
    )
    held = lines.where("key != 0").groupBy("key", "like").agg(F.count("*").alias("n"))
    unlike = held.groupBy("key").agg(F.count("*").alias("unlike"), F.sum("n").alias("n"))
    recurring = unlike.where((F.col("unlike") >= MIN_DOCS) & (2 * F.col("unlike") > F.col("n"))).select("key")
    return recurring.join(keys, "key", "left_semi")


def train(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCS) -> LineLabeller:
    """Fit the labels of lines on about ``size`` documents whose ``quality`` is known.

    In a good document, the lines that unlike documents share anywhere in
    ``docs`` are boilerplate, such as footers and notices, and the rest is
    content.  All lines of a poor document count as boilerplate.
    """
    ship(docs.sparkSession)
    sample = labelled_sample(docs, labels, "quality", size).select(
        F.col("text").cast("binary").alias("text"), F.col("quality").cast("int").alias("quality"), _line_keys("text").alias("keys")
    ).persist()
    keys = sample.select(F.explode("keys").alias("key")).where("key != 0").distinct()
    # No more than the lines of the sample.
    recurring = recurring_lines(docs, keys).toPandas()["key"].to_numpy(np.int64)

    def sequences(batches):
        for batch in batches:
            rows = []
            for text, quality, keys in zip(*(batch[c].to_pylist() for c in ("text", "quality", "keys"))):
                m = measure(as_bytes(text))
                again = np.isin(np.array(keys, dtype=np.int64)[m.line_numbers], recurring)
                truth = np.where(again | (quality == 0), BOILERPLATE, CONTENT).astype(np.int8)
                ends = np.cumsum(m.line_words)
                for k in range(0, max(1, len(truth) - 1) if len(truth) else 0, SEQUENCE - 1):
                    part = slice(k, k + SEQUENCE)
                    words = word_features(m.words[ends[k] - m.line_words[k] : ends[part][-1]])
                    found = m.lines[part].astype(np.float32), truth[part], m.line_words[part].astype(np.int32), words
                    rows.append([x.tobytes() for x in found])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*rows)], ["lines", "truth", "counts", "words"])

    rows = sample.mapInArrow(sequences, "lines binary, truth binary, counts binary, words binary").toPandas()
    sample.unpersist()
    width = len(LINE_FEATURES)
    features = np.zeros((max(1, len(rows)), SEQUENCE, width))
    targets, counts = np.zeros((2, *features.shape[:2]), dtype=int)
    for k, (lines, truth, n_words) in enumerate(zip(rows["lines"], rows["truth"], rows["counts"])):
        n = len(truth)
        features[k, :n] = np.frombuffer(lines, dtype=np.float32).reshape(-1, width)
        targets[k, :n], counts[k, :n] = np.frombuffer(truth, dtype=np.int8), np.frombuffer(n_words, dtype=np.int32)
    words = np.frombuffer(b"".join(rows["words"]), dtype=np.uint16)
    return fit(features, targets, counts, words)


def apply_rules(docs: DataFrame, labeller: LineLabeller, min_content: float = MIN_CONTENT) -> DataFrame:
    """Add the measures of each text, its share of content, its boilerplate lines and the verdict ``kept``.

    ``boilerplate`` has the numbers, from 0, of the lines marked as such.

    ``base_failed`` marks texts of under 50 words or with more than half of
    their words in repeated passages.  ``kept`` is false for those, and for texts
    with less than ``min_content`` of their words in content lines.  Null and
    empty texts have no words and are not kept.  Columns of ``docs`` with the
    names of added ones are replaced.
    """
    ship(docs.sparkSession)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = ["content_share", "boilerplate"]

    @F.arrow_udf(", ".join(f"{name} long" for name in names) + ", content_share double, boilerplate array<int>")
    def judge(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            m = measure(as_bytes(text))
            said = labeller.label(m)
            content = m.line_words[said == CONTENT].sum() / max(1, m.n_words)
            found.append((*(getattr(m, name) for name in names), float(content), m.line_numbers[said == BOILERPLATE]))
        columns = list(zip(*found)) or [()] * (len(names) + 2)
        kinds = [pa.int64()] * len(names) + [pa.float64(), pa.list_(pa.int32())]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*names, *verdicts])

    judged = docs.withColumn("__judged", judge(F.col("text").cast("binary")))
    judged = judged.withColumns({name: F.col(f"__judged.{name}") for name in [*names, *verdicts]}).drop("__judged")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= min_content)
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labeller = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return apply_rules(docs, labeller).drop("text")
