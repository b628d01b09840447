"""Text quality by a factorisation machine.

A text becomes hashed word buckets plus structure statistics.  The model adds a
weight for each feature and an interaction for each pair of features; the pair
weights are inner products of short factor vectors, so all of them are summed
in linear time: half of (sum of v x) squared minus the sum of (v x) squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.texts import (as_array, fold, hash_strings, labelled_sample, slices,
                                 split_words, sum_by_text)

WORD_BUCKETS = 2048
STATISTICS = 10
FACTORS = 8
TRAINING_ROWS = 8000
ROWS_AT_ONCE = 512
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2
GOOD_SCORE = 0.7

# One bit for each kind of byte; bytes from 128 up belong to letters here.
_UPPER, _DIGIT, _MARK = 1, 2, 4
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[33:127] = _MARK
_KINDS[ord("a"):ord("z") + 1] = 0
_KINDS[ord("A"):ord("Z") + 1] = _UPPER
_KINDS[ord("0"):ord("9") + 1] = _DIGIT


@dataclass
class QualityModel:
    """A fitted machine: statistics are standardised, then all features are used."""

    center: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, words: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        x = self.inputs(words, statistics)
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))

    def inputs(self, words: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.center) / self.scale, -4, 4)
        return np.hstack([words, standard.astype(np.float32)])

    def margin(self, x: np.ndarray) -> np.ndarray:
        crossed = x @ self.factors
        own = (x * x) @ (self.factors * self.factors).sum(axis=1)
        return self.bias + x @ self.weights + 0.5 * ((crossed * crossed).sum(axis=1) - own)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word features, structure statistics) of the texts, some rows at a time."""
    words = split_words(texts, lower=False)
    vocabulary = words.vocabulary
    data = np.frombuffer("".join(vocabulary.to_pylist()).encode(), dtype=np.uint8)
    lengths = pc.binary_length(vocabulary).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    kinds = _KINDS[data]
    per_word = [lengths.astype(np.float64)]
    for kind in (_UPPER, _DIGIT, _MARK):
        seen = np.concatenate([[0], np.cumsum(kinds == kind)])
        per_word.append((seen[ends[1:]] - seen[ends[:-1]]).astype(np.float64))
    per_word += [per_word[3] >= 2, per_word[3] == lengths]
    count = words.counts
    some = np.maximum(count, 1)
    sums = [sum_by_text(np.asarray(values)[words.codes], words.offsets) for values in per_word]
    size = np.maximum(sums[0], 1)
    lines = pc.fill_null(pc.count_substring(texts, "\n"), 0).to_numpy(zero_copy_only=False) + 1
    buckets = (hash_strings(pc.ascii_lower(vocabulary)) % WORD_BUCKETS).astype(np.int64)[words.codes]
    for start in range(0, len(texts), ROWS_AT_ONCE):
        rows = slice(start, min(start + ROWS_AT_ONCE, len(texts)))
        n = rows.stop - rows.start
        first, last = words.offsets[rows.start], words.offsets[rows.stop]
        row = np.repeat(np.arange(n), count[rows])
        seen = np.bincount(row * WORD_BUCKETS + buckets[first:last],
                           minlength=n * WORD_BUCKETS).reshape(n, WORD_BUCKETS)
        present = (seen > 0).astype(np.float32)
        distinct = present.sum(axis=1)
        statistics = np.column_stack([
            np.log1p(count[rows]), sums[0][rows] / some[rows], sums[1][rows] / size[rows],
            sums[2][rows] / size[rows], sums[3][rows] / size[rows], sums[4][rows] / some[rows],
            sums[5][rows] / some[rows], np.log(some[rows] / lines[rows]),
            (distinct + 1) / (np.minimum(count[rows], WORD_BUCKETS) + 1),
            (seen.max(axis=1) + 1) / (count[rows] + 1)])
        yield _unit(present), statistics


def _unit(present: np.ndarray) -> np.ndarray:
    """Rows of zeros and ones, each scaled to length one."""
    return present / np.sqrt(np.maximum(present.sum(axis=1), 1))[:, None]


def fit(buckets: np.ndarray, statistics: np.ndarray, labels: np.ndarray, epochs: int = 15,
        rate: float = 0.01, decay: float = 1e-5, seed: int = 7) -> QualityModel:
    """Fit by stochastic gradient steps on the logistic loss.

    ``buckets`` has one bit for each word bucket, eight to a byte, and is unpacked for
    the rows of one step at a time.

    With no rows, or a single label, the model gives every text that label's
    share (one half without rows).
    """
    random = np.random.default_rng(seed)
    width = WORD_BUCKETS + STATISTICS
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(statistics.mean(axis=0) if len(labels) else np.zeros(statistics.shape[1]),
                         statistics.std(axis=0) + 1e-6 if len(labels) else np.ones(statistics.shape[1]),
                         float(np.log(share / (1 - share))), np.zeros(width, np.float32),
                         np.zeros((width, FACTORS), np.float32))
    if len(np.unique(labels)) < 2:
        return model
    model.factors = random.normal(0, 0.02, (width, FACTORS)).astype(np.float32)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.factors)]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // 128)):
            words = _unit(np.unpackbits(buckets[chosen], axis=1).astype(np.float32))
            x, step = model.inputs(words, statistics[chosen]), step + 1
            error = 1 / (1 + np.exp(-np.clip(model.margin(x), -30, 30))) - labels[chosen]
            error = (error / len(chosen)).astype(np.float32)
            pairs = x.T @ (error[:, None] * (x @ model.factors))
            pairs -= model.factors * ((x * x).T @ error)[:, None]
            model.bias -= rate * float(error.sum())
            for value, gradient, (mean, square) in zip(
                    (model.weights, model.factors), (x.T @ error, pairs), moments):
                gradient = gradient + decay * value
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient * gradient - square)
                corrected = np.sqrt(square / (1 - 0.999 ** step)) + 1e-8
                value -= rate * mean / (1 - 0.9 ** step) / corrected
    return model


def train(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` labelled texts outside the held-out fold."""
    sample = labelled_sample(labels, "quality",
                             fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD, max_rows)

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row = 0
            for words, statistics in features(as_array(part.column("text"))):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").slice(row, len(words)), part.column("label").slice(row, len(words)),
                     pa.array([r.tobytes() for r in np.packbits(words > 0, axis=1)], pa.binary()),
                     pa.array([r.tobytes() for r in statistics], pa.binary())],
                    ["doc_id", "label", "buckets", "statistics"])
                row += len(words)

    # The sample is bounded by max_rows, so it may be sent to every task.
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInArrow(featurise, "doc_id long, label int, buckets binary, statistics binary").toArrow())
    order = np.argsort(rows.column("doc_id").to_numpy(), kind="stable")[:max_rows]
    buckets = np.frombuffer(b"".join(rows.column("buckets").to_pylist()), dtype=np.uint8)
    statistics = np.frombuffer(b"".join(rows.column("statistics").to_pylist()), dtype=np.float64)
    return fit(buckets.reshape(-1, WORD_BUCKETS // 8)[order], statistics.reshape(-1, STATISTICS)[order],
               rows.column("label").to_numpy()[order].astype(np.float32))


def quality_score(model: QualityModel) -> Callable[[str], Column]:
    """A column function: the quality of a text, from 0 (bad) to 1 (good).

    A null or empty text is scored like any other, by its statistics alone.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([texts], ["text"])])
        found = [model.scores(*x) for part in parts for x in features(part.column("text"))]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document: (doc_id, held_out, score, predicted)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    held_out = F.coalesce(fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD, F.lit(False))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
