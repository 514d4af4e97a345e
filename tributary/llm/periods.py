"""Stretches of text that repeat with a fixed period, such as a line pasted over and over.

For each text, all places where the same words follow are classes of suffixes.
Classes are united in the order of how many words they share, most first, and
each class keeps its places in order.  Two places that become neighbours in a
class, and lie no further apart than the words they share, are the start of a
run and its second repetition.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.llm.corpus import read_documents
from tributary.session import ship_package

MIN_WORDS = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed binary"


def window_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """For window sizes 1, 2, 4, ...: the rank of the window at each place; windows past the end rank lower.

    Ends with the size at which all windows differ, whose ranks order the suffixes.
    """
    ranks = [codes]
    size = 1
    while ranks[-1].max() < len(codes) - 1:
        later = np.zeros(len(codes), np.int64)
        later[: len(codes) - size] = ranks[-1][size:] + 1
        ranks.append(np.unique(ranks[-1] * (len(codes) + 1) + later, return_inverse=True)[1])
        size *= 2
    return ranks


def shared_words(ranks: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words are the same from each pair of places on."""
    shared = np.zeros(len(one), np.int64)
    last = len(ranks[0]) - 1
    for step in range(len(ranks) - 1, -1, -1):
        a, b = one + shared, other + shared
        inside = np.maximum(a, b) <= last
        same = inside & (ranks[step][np.minimum(a, last)] == ranks[step][np.minimum(b, last)])
        shared += same << step
    return shared


def new_neighbours(large: list[int], small: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs of one place from each list that are next to each other in both lists together."""
    for i, place in enumerate(small):
        at = bisect_left(large, place)
        if at and (i == 0 or small[i - 1] < large[at - 1]):
            yield large[at - 1], place
        if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
            yield place, large[at]


def united(large: list[int], small: list[int]) -> list[int]:
    """Both ordered lists as one."""
    if len(small) * 16 < len(large):
        for place in small:
            insort(large, place)
    else:
        large.extend(small)
        large.sort()
    return large


def find_runs(words: list, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run among the words, by start, then period.

    A run is a stretch of at least ``min_words`` words in which words ``period``
    apart are the same, at least two periods long, and not part of a longer
    stretch with that period; ``period`` is the smallest that fits.
    """
    if len(words) < min_words or len(set(words)) == len(words):
        return []
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    ranks = window_ranks(codes)
    order = np.argsort(ranks[-1])
    shared = shared_words(ranks, order[:-1], order[1:])
    # The second repetition shares at least half of the run with the first.
    links = np.flatnonzero(shared >= (min_words + 1) // 2)
    links = links[np.argsort(-shared[links], kind="stable")]
    root = {i: i for link in links.tolist() for i in (link, link + 1)}
    places = {i: [int(order[i])] for i in root}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    found = []
    for link, length in zip(links.tolist(), shared[links].tolist()):
        one, other = find(link), find(link + 1)
        if len(places[one]) < len(places[other]):
            one, other = other, one
        small = places.pop(other)
        for first, second in new_neighbours(places[one], small):
            period = second - first
            starts_here = first == 0 or words[first - 1] != words[second - 1]
            if period <= length and starts_here and period + length >= min_words:
                found.append((first, period + length, period))
        places[one] = united(places[one], small)
        root[other] = one
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: of each run, its first period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else words


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, texts = [], []
        for text in batch.column(1):
            words = (text.as_py() or b"").split()
            found = find_runs(words)
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            texts.append(b" ".join(collapsed(words, found)))
        columns = [batch.column(0), pa.array(runs, pa.list_(_RUN)), pa.array(texts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["document", "runs", "collapsed"])


def with_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the text column, with ``runs`` and ``collapsed``.

    Words are split at ASCII white space and numbered from 0.  ``runs`` is an
    array of ``start, length, period`` in words; ``collapsed`` is the text with
    only the first period of each run, its words joined by single spaces.  A null
    or empty text has no runs and an empty ``collapsed``.  Input columns named
    ``runs`` or ``collapsed`` are replaced.
    """
    ship_package(documents.sparkSession)
    others = [c for c in documents.columns if c not in (text, "runs", "collapsed")]
    kept = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.struct(F.lit(None).cast("string").alias("none"))
    rows = documents.select(kept.alias("document"), F.col(f"`{text}`").cast("binary").alias("text"))
    schema = StructType([rows.schema["document"], *StructType.fromDDL(_FOUND).fields])
    found = rows.mapInArrow(_read, schema)
    return found.select(*([F.col("document.*")] if others else []), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def _lines(runs: Column) -> Column:
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")


def run_report(documents: DataFrame) -> DataFrame:
    """For each document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the smaller
    period; ``exponent_milli`` is how often it repeats, in thousandths.
    """
    longest = F.reduce(
        "runs",
        F.lit(None).cast("struct<start:long,length:long,period:long>"),
        lambda best, run: F.when(best.isNull() | (run["length"] > best["length"]), run).otherwise(best),
    )
    rows = with_runs(documents.select("doc_id", "text")).withColumn("longest", longest)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(_lines(F.col("runs")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeated_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs of every document."""
    return run_report(read_documents(spark, tables_dir, "doc_id", "text"))
