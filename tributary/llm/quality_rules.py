"""Keep or reject documents by counted rules and a calibrated quality probability.

The probability comes from a logistic regression over hashed word and character
n-grams, trained on rows labelled good (1) or bad (0).  Part of the labelled rows
is held back from training and calibrates the scores into probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.corpus import read_documents, text_bytes, window_hashes, word_hashes
from tributary.llm.ngrams import BUCKET_BITS, labelled_sample, mean_weight
from tributary.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
# At most about this many labelled texts train and calibrate the model.
LABELLED_LIMIT = 4000
# Training goes through the texts in parts of this many, to keep the driver's memory low.
PART_TEXTS = 200

_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


class QualityModel(NamedTuple):
    """Weight per n-gram bucket, and the line that turns a score into log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, text: bytes, words: np.ndarray) -> float:
        odds = self.slope * mean_weight(text, words, self.weights) + self.offset
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def train(sample: list, epochs: int = 60, step: float = 3.0, decay: float = 1e-6) -> QualityModel:
    """Fit the regression by gradient descent with per-weight step sizes.

    ``sample`` comes from ``labelled_sample``.  Every fourth row calibrates.
    Without rows of both labels nothing can be learned: each text then gets 0.5.
    """
    size = 1 << BUCKET_BITS
    fitted, held = [r for i, r in enumerate(sample) if i % 4], sample[::4]
    if len({r[1] for r in fitted}) < 2 or len({r[1] for r in held}) < 2:
        return QualityModel(np.zeros(size, np.float32), 0.0, 0.0)
    weights, mean, spread = np.zeros(size), np.zeros(size), np.zeros(size)
    for epoch in range(1, epochs + 1):
        slope = decay * weights
        for start in range(0, len(fitted), PART_TEXTS):
            rows, buckets, shares, labels = _flattened(fitted[start : start + PART_TEXTS])
            odds = np.bincount(rows, weights[buckets] * shares, len(labels))
            error = (1 / (1 + np.exp(-odds)) - labels) / len(fitted)
            slope += np.bincount(buckets, error[rows] * shares, size)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= step * (mean / (1 - 0.9**epoch)) / (np.sqrt(spread / (1 - 0.99**epoch)) + 1e-8)
    rows, buckets, shares, labels = _flattened(held)
    scores = np.bincount(rows, weights[buckets] * shares, len(labels))
    return QualityModel(weights.astype(np.float32), *calibration(scores, labels))


def _flattened(sample: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(sample), dtype=np.int32), [len(r[2]) for r in sample])
    shares = np.concatenate([(r[3] / r[3].sum()).astype(np.float32) for r in sample])
    return rows, np.concatenate([r[2] for r in sample]), shares, np.array([r[1] for r in sample], float)


def calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into log-odds (Platt scaling).

    Targets are pulled slightly away from 0 and 1, so separable scores still
    give a finite slope.
    """
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = scores.std() or 1.0
    x = np.stack([scores / scale, np.ones(len(scores))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-6 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, x @ (p - target)), -2, 2)
    return float(line[0] / scale), float(line[1])


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """Words that stand in a run of ``window`` words found twice or more in the text."""
    if len(hashes) < window:
        return 0
    _, which, times = np.unique(window_hashes(hashes, window), return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(hashes), bool)
    for i in range(window):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def measures(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with the counts and the quality probability of each whole text.

    A null text counts as empty.  Columns of ``documents`` named like a measure
    are replaced.  The text itself is kept.
    """
    schema = T.StructType.fromDDL(MEASURES)
    names = schema.fieldNames()
    kept = [f for f in documents.schema if f.name not in names]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            rows = []
            for text in batch.column("_bytes").to_pylist():
                words = word_hashes(text)
                lines = [line for line in text.split(b"\n") if line.strip()]
                rows.append(
                    (
                        len(words),
                        len(text.translate(None, _SPACE + _CONTINUATION)),
                        len(text) - len(text.translate(None, _SYMBOLS)),
                        len(lines) - len(set(lines)),
                        repeated_words(words),
                        shared.value.probability(text, words),
                    )
                )
            columns = [pa.array(c) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5 + [pa.array([], pa.float64())]
            yield pa.record_batch([batch.column(f.name) for f in kept] + columns, [f.name for f in kept] + names)

    rows = documents.select(*(F.col(f"`{f.name}`") for f in kept), text_bytes().alias("_bytes"))
    return rows.mapInArrow(measure, T.StructType(kept + schema.fields))


def with_verdicts(documents: DataFrame, labels: DataFrame, limit: int = LABELLED_LIMIT) -> DataFrame:
    """``documents`` with their measures, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words stand in repeated
    runs of three.  ``kept``: not failed, and a quality probability of at least 0.5.
    """
    model = train(labelled_sample(documents, labels, "quality", limit))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measures(documents, model)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY))
    )


def without_low_quality(documents: DataFrame, labels: DataFrame, limit: int = LABELLED_LIMIT) -> DataFrame:
    """The rows of ``documents`` whose verdict is to keep them."""
    whole = documents.select("doc_id", "text", F.struct("*").alias("document"))
    return with_verdicts(whole, labels, limit).where("kept").select("document.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, rule outcome and verdict for every document."""
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"])
    return with_verdicts(read_documents(spark, tables_dir, "doc_id", "text"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )
