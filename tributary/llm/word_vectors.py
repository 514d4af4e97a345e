"""A text classifier of learned n-gram vectors.

Each hashed word or character n-gram has a vector; a document is the mean of its
vectors, and a softmax over a linear layer gives the labels' probabilities.  Both
are learned by stochastic gradient descent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.corpus import read_documents, text_bytes, word_hashes
from tributary.llm.ngrams import BUCKET_BITS, labelled_sample, mean_weight
from tributary.tables import read_table

DIMENSIONS = 8
EPOCHS = 5
STEP = 20.0
OUTPUT_STEP = 0.02
# At most about this many labelled texts are learned from.
LABELLED_LIMIT = 4000


class WordVectors(NamedTuple):
    """A vector per n-gram bucket and one weight column per label (0 and 1)."""

    vectors: np.ndarray
    output: np.ndarray

    def margins(self) -> np.ndarray:
        """Per bucket, how much it speaks for label 1 over label 0.

        The output layer is linear, so the mean of these is the difference of the
        softmax's two inputs for the mean vector.
        """
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)


def train(sample: list, seed: int = 7) -> WordVectors:
    """Learn from ``labelled_sample`` rows, one document a step, with a falling step size.

    Without any rows every text scores 0.5.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2))
    shares = [(counts / counts.sum()) for _, _, _, counts in sample]
    steps, done = EPOCHS * len(sample), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(sample)):
            _, label, buckets, _ = sample[i]
            step = STEP * (1 - done / steps)
            done += 1
            mean = shares[i] @ vectors[buckets]
            inputs = mean @ output
            error = np.exp(inputs - inputs.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= OUTPUT_STEP * step * np.outer(mean, error)
            vectors[buckets] -= step * shares[i][:, None] * back
    return WordVectors(vectors, output)


def scored(documents: DataFrame, model: WordVectors) -> DataFrame:
    """``doc_id, score`` for every row: the probability of label 1 for the whole text.

    A null text counts as empty; an empty text has the end-of-text mark alone.
    """
    margins = documents.sparkSession.sparkContext.broadcast(model.margins())

    def score(batches):
        for batch in batches:
            odds = [mean_weight(text, word_hashes(text), margins.value) for text in batch.column("text").to_pylist()]
            chance = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(chance)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_bytes().alias("text")).mapInArrow(score, f"doc_id {kind}, score double")


def held_out(doc_id: str = "doc_id"):
    """True for the third of the ids that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from two thirds of the labels."""
    documents = read_documents(spark, tables_dir, "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where(~held_out())
    model = train(labelled_sample(documents, labels, "quality", LABELLED_LIMIT))
    return scored(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
