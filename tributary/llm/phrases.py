"""Phrases of two or three words that stand together more often than their parts would by chance.

A sample of the documents proposes which words and phrases are frequent.  One
pass over all documents then counts exactly all words and every phrase whose two
overlapping parts were proposed: the proposed phrases, and those just beyond them.
Where that shows a frequent part that the sample had missed, another pass counts
the phrases it makes possible, until none is missing.

Proposals are kept as marks in a bit table of fixed size, the same for any amount
of text.  Two phrases that share a bit cost some needless counting, never a wrong count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.corpus import PIECE_BYTES, gathered, mixed, pieces, read_documents, runs, span_hashes, written
from tributary.session import ship_package

MIN_COUNT = 10
TOP = 2000
SAMPLE = 1 / 8
TABLE_BITS = 25
BATCH_ROWS = 50_000

_BORDER = re.compile(rb"[.,;:!?\n-\r]")
_BORDERS = np.zeros(256, bool)
_BORDERS[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_BORDERS
_IN_WORD[[0x20, 0x09]] = False

# What is counted: all words of a language, one word, or a phrase of two or three words.
# ``first`` and ``last`` are the keys of a phrase's parts without its last and its first word.
_COUNTS = "words byte, first long, last long, name string, n long"
_ARROW = pa.schema([("words", pa.int8()), ("first", pa.int64()), ("last", pa.int64()), ("name", pa.string()), ("n", pa.int64())])


def pair_keys(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A key for each pair of words, from the keys of both."""
    return first ^ ((last << np.uint64(1)) | (last >> np.uint64(63)))


def pair_key() -> Column:
    """The same key from the columns ``first`` and ``last``."""
    turned = F.shiftleft("last", 1).bitwiseOR(F.shiftrightunsigned("last", 63))
    return F.col("first").bitwiseXOR(turned)


class Marks:
    """A set of keys as one bit each in a table of fixed size; may hold keys that were never added."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: DataFrame, bits: int = TABLE_BITS) -> Marks:
        """Marks of the column ``key``; at most ``2 ** (bits - 6)`` words of the table come to the driver."""
        place = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
        rows = keys.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
        found = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        table = np.zeros(1 << (bits - 6), np.int64)
        table[found["at"].to_numpy()] = found["bits"].to_numpy()
        return cls(table.view(np.uint64))

    def has(self, keys: np.ndarray) -> np.ndarray:
        words = self.table[(keys >> np.uint64(6)) & np.uint64(len(self.table) - 1)]
        return (words >> (keys & np.uint64(63))) & np.uint64(1) == 1

    def __or__(self, other: Marks) -> Marks:
        return Marks(self.table | other.table)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Marks) and np.array_equal(self.table, other.table)


def _counted(words: int, first: np.ndarray, last: np.ndarray, names: list[str] | None = None) -> pa.RecordBatch:
    _, at, n = np.unique(mixed(first) + last, return_index=True, return_counts=True)
    name = pa.nulls(len(at), pa.string()) if names is None else pa.array([names[i] for i in at], pa.string())
    columns = [np.full(len(at), words, np.int8), first[at].view(np.int64), last[at].view(np.int64), name, n]
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=_ARROW)


def count_phrases(text: bytes, lang: str, wanted: Marks | None, known: Marks | None) -> Iterator[pa.RecordBatch]:
    """Counts within one text: phrases whose parts are both ``wanted`` and not both ``known``.

    Without ``known``, words are counted too; without ``wanted``, every word and pair is.
    """
    letters = np.frombuffer(text.lower(), np.uint8)
    starts, ends = runs(_IN_WORD[letters])
    if not len(starts):
        return
    letters_of = np.frombuffer(lang.encode(), np.uint8)
    of_lang = ~mixed(span_hashes(letters_of, np.array([0]), np.array([len(letters_of)])))
    keys = mixed(span_hashes(letters, starts, ends) + of_lang)
    if known is None:
        unique, at, n = np.unique(keys, return_index=True, return_counts=True)
        lower = letters.tobytes()
        names = [lower[i:j].decode() for i, j in zip(starts[at].tolist(), ends[at].tolist())]
        columns = [pa.array(np.full(len(at), 1, np.int8)), pa.array(unique.view(np.int64)), pa.array(np.repeat(of_lang, len(at)).view(np.int64)), pa.array(names, pa.string()), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, schema=_ARROW)
        total = [pa.array([x], t) for x, t in zip([0, int(of_lang.view(np.int64)[0]), 0, lang, len(keys)], _ARROW.types)]
        yield pa.RecordBatch.from_arrays(total, schema=_ARROW)

    def chosen(parts: np.ndarray) -> np.ndarray:
        if wanted is None:
            return np.ones(len(parts) - 1, bool)
        inside = wanted.has(parts)
        both = inside[1:] & inside[:-1]
        if known is not None:
            before = known.has(parts)
            both &= ~(before[1:] & before[:-1])
        return both

    piece = np.searchsorted(np.flatnonzero(_BORDERS[letters]), starts)
    together = piece[1:] == piece[:-1]
    pairs = together & chosen(keys)
    yield _counted(2, keys[:-1][pairs], keys[1:][pairs])
    if wanted is not None and len(keys) > 2:
        parts = pair_keys(keys[:-1], keys[1:])
        triples = together[1:] & together[:-1] & chosen(parts)
        yield _counted(3, parts[:-1][triples], parts[1:][triples])


def _counts(documents: DataFrame, wanted: Marks | None = None, known: Marks | None = None) -> DataFrame:
    """``words, first, last, name, n`` over all documents (``lang``, ``text`` as bytes)."""
    marks = documents.sparkSession.sparkContext.broadcast((wanted, known))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, known = marks.value
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                texts = batch.column(1).filter(pa.compute.equal(langs, lang))
                parts = (part for text in texts for part in pieces(text.as_py(), border=_BORDER))
                for some in gathered(parts, PIECE_BYTES):
                    for counts in count_phrases(b"\n".join(some), lang, wanted, known):
                        # In small batches, as Spark holds each of them outside its heap.
                        yield from (counts.slice(at, BATCH_ROWS) for at in range(0, counts.num_rows, BATCH_ROWS))

    rows = documents.mapInArrow(read, _COUNTS)
    return rows.groupBy("words", "first", "last", "name").agg(F.sum("n").alias("n"))


def _keys(counts: DataFrame) -> DataFrame:
    """Keys of the words and pairs."""
    return counts.where(F.col("words").isin(1, 2)).select(F.when(F.col("words") == 1, F.col("first")).otherwise(pair_key()).alias("key"))


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, sample: float = SAMPLE) -> DataFrame:
    """Exact counts of all words and phrases of up to three words found ``min_count`` times or more.

    ``documents`` has ``lang`` and ``text``; a null language is ``und``.  Columns
    as in ``_COUNTS``, with one more row for all words of each language.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    proposed = _counts(texts.sample(fraction=sample, seed=1)).where(F.col("n") >= max(2, int(min_count * sample)))
    wanted, known = Marks.of(_keys(proposed)), None
    found = None
    while True:
        more = written(_counts(texts, wanted, known).where((F.col("n") >= min_count) | (F.col("words") == 0)), "phrases")
        found = more if found is None else found.unionAll(more)
        reached = wanted | Marks.of(_keys(more))
        if reached == wanted:
            return found
        wanted, known = reached, wanted


def _score(n: str, left: str, right: str) -> Column:
    """How often the phrase stands, squared, by what its parts have, in millionths, rounded down."""
    n, left, right = (f"cast({c} as decimal(18, 0))" for c in (n, left, right))
    return F.expr(f"cast(1000000 as decimal(7, 0)) * ({n} * {n}) div ({left} * {right})")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    Texts are cut at ``. , ; : ! ?`` and line ends, A-Z lower-cased, and split at
    spaces and tabs.  A phrase (``a`` times) is cut where its two parts (``l`` and
    ``r`` times) make its score ``a * a / (l * r)`` lowest.  A phrase that in half
    its places or more is part of the same longer phrase is left out.  No text, or
    no phrase found ``min_count`` times, gives no rows.
    """
    counts = frequent_phrases(documents, min_count)
    size = F.col("words")
    languages = counts.where(size == 0).groupBy("first", F.col("name").alias("lang")).agg(F.sum("n").alias("n"))
    words = counts.where(size == 1).select(F.col("first").alias("key"), F.col("last").alias("language"), "name", "n")
    one, other = words.alias("one"), words.alias("other")
    pairs = (
        counts.where(size == 2)
        .select("first", "last", F.col("n").alias("a"))
        .join(one, F.col("first") == F.col("one.key"))
        .join(other, F.col("last") == F.col("other.key"))
        .select(
            pair_key().alias("key"),
            "one.language",
            F.concat_ws(" ", "one.name", "other.name").alias("phrase"),
            "a",
            F.col("one.n").alias("l"),
            F.col("other.n").alias("r"),
            F.col("other.name").alias("end"),
        )
    )
    pairs = written(pairs, "word_pairs")
    triples = counts.where(size == 3).select("first", "last", F.col("n").alias("a"))
    longer = triples.select(F.explode(F.array("first", "last")).alias("key"), F.col("a").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    two = (
        pairs.join(longer, "key", "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a")))
        .select("language", "phrase", "a", F.struct(_score("a", "l", "r").alias("score"), F.lit(1).alias("cut"), "l", "r").alias("best"))
    )
    begin, end = pairs.alias("begin"), pairs.alias("end")
    three = triples.withColumnRenamed("a", "n").join(begin, F.col("first") == F.col("begin.key")).join(end, F.col("last") == F.col("end.key"))
    cuts = F.least(
        F.struct(_score("n", "begin.l", "end.a").alias("score"), F.lit(1).alias("cut"), F.col("begin.l").alias("l"), F.col("end.a").alias("r")),
        F.struct(_score("n", "begin.a", "end.r").alias("score"), F.lit(2).alias("cut"), F.col("begin.a").alias("l"), F.col("end.r").alias("r")),
    )
    three = three.select("begin.language", F.concat_ws(" ", "begin.phrase", "end.end").alias("phrase"), F.col("n").alias("a"), cuts.alias("best"))
    best_first = Window.partitionBy("language").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = two.unionAll(three).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(languages), F.col("language") == F.col("first")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases whose words belong together most, for each language of the documents."""
    return collocations(read_documents(spark, tables_dir, "lang", "text"))
