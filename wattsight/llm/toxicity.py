"""Toxic passages: the stretches of a text whose words speak most for toxicity.

Every word has a log-odds score from labelled texts, smoothed by a Dirichlet prior
under which it is neutral.  One pass over a text finds all of its
maximal-scoring segments.  How high segments score by chance in clean texts of a
given length follows an extreme-value law, which turns segment scores into
surprise that can be added up and compared across texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.texts import fold, hash_strings, labelled_sample, slices, split_words

WORD_BUCKETS = 1 << 18
# Each word starts from so many occurrences, shared out as all words are between toxic
# and clean texts, so that a few chance occurrences are no evidence.
PRIOR_COUNT = 10.0
# Words lean towards "clean" by this much, so that a chance run of neutral words
# does not add up.
DRIFT = 0.5
TRAINING_ROWS = 20_000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0
TOXIC_SCORE = 0.5
_EDGE_MARKS = " .,;:!?\"'()[]|*%$#&-"


@dataclass
class ToxicityModel:
    """Word scores, the chance law of segment scores, and a logistic scale."""

    scores: np.ndarray
    rate: float = 1.0
    size: float = 0.1
    slope: float = 0.0
    bias: float = 0.0

    def surprise(self, segments: list[float], words: int) -> float:
        """How unlikely a clean text of so many words has these segments (0: usual).

        A segment of score s is met by chance about size * words * exp(-rate * s)
        times; each segment that is rarer than once adds minus the log of that.
        """
        usual = np.log(self.size * max(words, 1))
        return float(sum(max(0.0, self.rate * s - usual) for s in segments))

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + self.slope * np.log1p(surprise), -30, 30)))


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, buckets): each word's hash bucket, without marks at its ends."""
    words = split_words(texts)
    bare = pa.array([w.strip(_EDGE_MARKS) for w in words.vocabulary.to_pylist()], pa.string())
    return words.offsets, (hash_strings(bare) % WORD_BUCKETS).astype(np.int64)[words.codes]


def maximal_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments as (score, start, end), in linear time.

    Each is a stretch that no extension or cut makes higher, and none overlap.  Runs
    of words with scores of the same sign are taken in one step.
    """
    positive = scores > 0
    if not positive.any():
        return []
    edges = np.flatnonzero(np.diff(positive)) + 1
    starts = np.concatenate([[0], edges])
    ends = np.concatenate([edges, [len(scores)]])
    sums = np.add.reduceat(scores, starts)
    # Candidates: (start, end, total before, total after), none within another.
    total, found = 0.0, []
    for start, end, gain in zip(starts.tolist(), ends.tolist(), sums.tolist()):
        if gain <= 0:
            total += gain
            continue
        low, high = total, total + gain
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((start, end, low, high, j))
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        total += gain
    return [(high - low, start, end) for start, end, low, high, _ in found]


def _fit_scale(surprise: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic curve, by Newton steps with a slight ridge."""
    x = np.column_stack([np.log1p(surprise), np.ones(len(surprise))])
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 0.01])
        weights -= np.linalg.solve(curve, x.T @ (p - labels) + np.array([0.1, 0.01]) * weights)
    return float(weights[0]), float(weights[1])


def fit(texts: list[tuple[np.ndarray, int]]) -> ToxicityModel:
    """Fit to (word buckets, label) pairs.

    Without texts of both labels no word is evidence, and all texts score the same.
    """
    labels = np.array([label for _, label in texts], dtype=np.float64)
    model = ToxicityModel(np.zeros(WORD_BUCKETS, dtype=np.float32))
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return model

    def counted(chosen: Iterable[int]) -> np.ndarray:
        total = np.zeros(WORD_BUCKETS)
        for i in chosen:
            np.add.at(total, texts[i][0], 1.0)
        return total

    def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        share = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
        odds = (toxic + PRIOR_COUNT * share) / (clean + PRIOR_COUNT * (1 - share))
        return (np.log(odds) - np.log(share / (1 - share)) - DRIFT).astype(np.float32)

    # Calibrate each half of the texts on words learnt from the other half: a text's
    # own words would make its segments look too good.
    halves = [np.arange(part, len(texts), 2) for part in (0, 1)]
    counts = [[counted(i for i in half if labels[i] == label) for label in (1, 0)] for half in halves]
    segments: list[list[float]] = [[]] * len(texts)
    for half, (toxic, clean) in zip(halves, reversed(counts)):
        scores = word_scores(toxic, clean)
        for i in half:
            segments[i] = [s for s, _, _ in maximal_segments(scores[texts[i][0]])]
    sizes = np.array([max(len(buckets), 1) for buckets, _ in texts])
    # In clean texts the number of segments above s falls as size * exp(-rate * s).
    usual = np.sort(np.concatenate([segments[i] or [0.0] for i in np.flatnonzero(labels == 0)]))
    floor = usual[int(0.5 * len(usual))]
    beyond = usual[usual > floor]
    model.rate = float(1 / max((beyond - floor).mean(), 1e-3)) if len(beyond) else 1.0
    model.size = float(max(len(beyond), 1) / sizes[labels == 0].sum() * np.exp(min(model.rate * floor, 50)))
    surprise = np.array([model.surprise(s, n) for s, n in zip(segments, sizes)])
    model.slope, model.bias = _fit_scale(surprise, labels)
    model.scores = word_scores(counts[0][0] + counts[1][0], counts[0][1] + counts[1][1])
    return model


def train(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled texts outside the held-out fold."""
    sample = labelled_sample(labels, "toxic", fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD, max_rows)

    def bucketed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            offsets, buckets = word_buckets(part.column("text"))
            small = buckets.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"),
                 pa.array([small[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                ["doc_id", "label", "words"])

    # The sample is bounded by max_rows, so it may be sent to every task.
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInArrow(bucketed, "doc_id long, label int, words binary").toPandas())
    rows = rows.sort_values(["doc_id", "words"], kind="stable").iloc[:max_rows]
    return fit([(np.frombuffer(w, dtype=np.int32), int(label)) for w, label in zip(rows["words"], rows["label"])])


def toxicity(model: ToxicityModel) -> Callable[[str], Column]:
    """A column function: struct(score, passages) of a text.

    ``score`` runs from 0 to 1; ``passages`` has the significant segments as word
    positions (start, end exclusive) with their surprise.  An empty or null text has no
    passages and the score of one without evidence.
    """
    @F.arrow_udf("struct<score: double, passages: array<struct<start: int, end: int, surprise: double>>>")
    def find(texts: pa.Array) -> pa.Array:
        scores, passages = [], []
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            offsets, buckets = word_buckets(part.column("text"))
            values = model.scores[buckets]
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                segments = maximal_segments(values[a:b]) if b > a else []
                rated = [(start, end, model.surprise([s], b - a)) for s, start, end in segments]
                kept = [{"start": s, "end": e, "surprise": v} for s, e, v in rated if v > 0]
                passages.append(kept)
                scores.append(sum(k["surprise"] for k in kept))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("surprise", pa.float64())]))
        return pa.StructArray.from_arrays(
            [pa.array(model.probability(np.array(scores, dtype=np.float64))), pa.array(passages, kind)],
            ["score", "passages"])

    return find


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document: (doc_id, held_out, score, predicted, passages)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    held_out = F.coalesce(fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD, F.lit(False))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(model)("text").alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_SCORE).cast("int")
                         .alias("predicted"), "t.passages")
