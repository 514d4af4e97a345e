"""Hashed word and character n-grams, the features of both text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.corpus import PIECE_BYTES, mixed, text_bytes, word_hashes

BUCKET_BITS = 18

_END_OF_TEXT = 1
_SAME_WORD_TWICE = 2


def text_buckets(text: bytes, words: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket numbers of every n-gram in the whole text, piece by piece.

    Single words, pairs of neighbouring words (a word followed by itself counts
    as one shared feature, whichever word it is), runs of three and four bytes,
    and one end-of-text mark, so that an empty text has a feature too.
    ``words`` are the text's word hashes.
    """
    pairs = words[:-1] * np.uint64(3) + words[1:]
    pairs[words[:-1] == words[1:]] = _SAME_WORD_TWICE
    for hashes in (words, pairs, np.array([_END_OF_TEXT], np.uint64)):
        yield (mixed(hashes) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
    letters = np.frombuffer(text, np.uint8)
    for start in range(0, len(letters), PIECE_BYTES):
        piece = letters[start : start + PIECE_BYTES + 3].astype(np.uint32)
        threes = piece[:-2] | piece[1:-1] << np.uint32(8) | piece[2:] << np.uint32(16)
        threes, fours = threes[:PIECE_BYTES], threes[:-1] | piece[3:] << np.uint32(24)
        for codes, spread in ((threes, 0x9E3779B1), (fours, 0x85EBCA77)):
            yield (codes * np.uint32(spread) >> np.uint32(32 - BUCKET_BITS)).view(np.int32)


def mean_weight(text: bytes, words: np.ndarray, weights: np.ndarray) -> float:
    """The mean weight of the text's n-grams."""
    total, count = 0.0, 0
    for buckets in text_buckets(text, words):
        total += float(weights.take(buckets).sum(dtype=np.float64))
        count += len(buckets)
    return total / count


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> list:
    """About ``limit`` labelled texts as counts per bucket, chosen by a hash of doc_id.

    Rows without an id or a label are left out; an id labelled more than once
    takes its smallest label.  Returns ``(doc_id, label, buckets, counts)``
    tuples, each at most as large as the number of buckets.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"))
    )
    share = limit / max(known.count(), limit)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = (
        documents.select("doc_id", text_bytes().alias("text"))
        .join(chosen, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )

    def count(batches):
        for batch in batches:
            found = [
                np.unique(np.concatenate(list(text_buckets(text, word_hashes(text)))), return_counts=True)
                for text in batch.column("text").to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "label": batch.column("label"),
                    "buckets": pa.array([b.astype(np.int32).tobytes() for b, _ in found], pa.binary()),
                    "counts": pa.array([c.astype(np.int32).tobytes() for _, c in found], pa.binary()),
                }
            )

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, label int, buckets binary, counts binary"
    # One partition after the other, so that the driver's JVM never holds all rows, into two growing arrays.
    known, buckets, counts = [], bytearray(), bytearray()
    for row in texts.mapInArrow(count, schema).toLocalIterator():
        known.append((row.doc_id, row.label, len(buckets) // 4, (len(buckets) + len(row.buckets)) // 4))
        buckets += row.buckets
        counts += row.counts
    every, times = np.frombuffer(buckets, np.int32), np.frombuffer(counts, np.int32)
    return [(doc_id, label, every[a:b], times[a:b]) for doc_id, label, a, b in sorted(known)]
