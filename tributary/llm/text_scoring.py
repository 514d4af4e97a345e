"""Score whole texts by how likely they are, given the training texts.

Two models are used: plain word counts with add-one smoothing, and context-tree
weighting over the bytes of the text, across the borders of words.  Both are tables that
grow with the training texts.  A text is scored from what its block of documents
needs of these tables, which is looked up once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import context_tree
from tributary.llm.corpus import gathered, read_documents, runs, span_hashes, text_bytes, word_marks, written

# Documents that share one look-up hold about this many bytes.
BLOCK_BYTES = 16 << 20
# Contexts are made for so many bytes at a time, and so many different keys are counted before they are handed on.
SLICE_BYTES = 2 << 20
HELD_KEYS = 2 << 20
# About so many contexts are weighed in one task.
TREE_CONTEXTS = 100_000

# A byte that no UTF-8 text has closes each text.
END = b"\xff"
# Keys of words have the highest bit, those of contexts don't; the end of a text is a word of its own.
WORD = np.uint64(1 << 63)
END_KEY = WORD


class Block:
    """Some texts, lower-cased and joined, with the keys of their words and contexts."""

    def __init__(self, texts: list[bytes]):
        self.letters = np.frombuffer(END.join([*texts, b""]).lower(), np.uint8)
        self.starts = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The key of each word, and the text that it stands in."""
        starts, ends = runs(word_marks(self.letters) & (self.letters != END[0]))
        return span_hashes(self.letters, starts, ends) | WORD, np.searchsorted(self.starts, starts, side="right") - 1

    def contexts(self) -> Iterator[tuple[int, np.ndarray]]:
        """The keys of the bytes with their contexts, in slices, each with the place where it begins."""
        for begin in range(0, len(self.letters), SLICE_BYTES):
            before = max(0, begin - context_tree.DEPTH)
            inside = slice(*np.searchsorted(self.starts, [before, begin + SLICE_BYTES]))
            part = self.letters[before : begin + SLICE_BYTES]
            yield begin, context_tree.contexts(part, self.starts[inside] - before)[begin - before :]


def looked_up(items: DataFrame, keys: Callable, values: DataFrame, use: Callable, schema: str) -> DataFrame:
    """``use(items, values)`` for each ``block`` of items, with the values of the keys that the block needs.

    ``keys`` gives the different keys of a block's items; each crosses the
    network once per block, however many items of the block share it.
    """

    def wanted(table: pa.Table) -> pa.Table:
        found = keys(table).view(np.int64)
        return pa.table({"block": pa.repeat(table["block"][0], len(found)), "key": pa.array(found)})

    needed = items.groupBy("block").applyInArrow(wanted, "block long, key long").join(values, "key")
    return items.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(use, schema)


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key, in order, with the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key, in order, with how often it occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.diff(first, append=len(keys))


def key_counts(documents: DataFrame) -> DataFrame:
    """``key, count`` for each different word and context, and the end of text.

    ``documents`` has ``text`` as bytes and a boolean ``training``; what only stands
    in other texts counts 0.
    """

    def count(batches):
        held = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for batch in batches:
            texts, training = batch.column("text").to_pylist(), np.array(batch.column("training").to_pylist(), bool)
            for learned in (True, False):
                for some in gathered(text for text, t in zip(texts, training) if t == learned):
                    block = Block(some)
                    held.append((np.array([END_KEY]), np.array([len(some) * learned])))
                    for keys in (block.words()[0], *(found for _, found in block.contexts())):
                        keys, times = _different(keys)
                        held.append((keys, times * learned))
                    held = [_added(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > HELD_KEYS:
                        yield rows(*held.pop())
        yield from (rows(*some) for some in held)

    def rows(keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"key": pa.array(keys.view(np.int64)), "count": pa.array(times.astype(np.int64))})

    found = documents.select("text", "training").mapInArrow(count, "key long, count long")
    return found.groupBy("key").agg(F.sum("count").alias("count"))


def code_lengths(counts: DataFrame) -> DataFrame:
    """``key, value``: the bits that coding a byte takes after its context, for contexts with their counts."""
    parts = max(1, counts.count() // TREE_CONTEXTS)
    near = F.shiftrightunsigned("key", 8 * (context_tree.DEPTH - 1))
    trees = counts.withColumn("part", F.pmod(F.xxhash64(near), F.lit(parts)))

    def sorted_contexts(table: pa.Table) -> tuple[np.ndarray, list]:
        keys, times = table["key"].to_numpy().view(np.uint64), table["count"].to_numpy().astype(float)
        order = np.argsort(keys)
        return keys[order], context_tree.levels(keys[order], times[order])

    def summarise(table: pa.Table) -> pa.Table:
        level = sorted_contexts(table)[1][-1]
        up, where = np.unique(context_tree.parents(level.nodes), return_inverse=True)
        sums = [np.bincount(where, x, len(up)) for x in (level.total, level.ones, level.weighted)]
        return pa.table([pa.array(up.view(np.int64)), *map(pa.array, sums)], ["node", "total", "ones", "weighted"])

    # At most 65,536 rows, whatever the texts: one byte of context and the bits so far of the next.
    tops = (
        trees.groupBy("part").applyInArrow(summarise, "node long, total double, ones double, weighted double")
        .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("total", "ones", "weighted")))
        .orderBy("node").toPandas()
    )
    above = counts.sparkSession.sparkContext.broadcast(
        context_tree.top(tops["node"].to_numpy().view(np.uint64), *(tops[c].to_numpy(float) for c in ("total", "ones", "weighted")))
    )

    def measure(table: pa.Table) -> pa.Table:
        keys, levels = sorted_contexts(table)
        return pa.table({"key": pa.array(keys.view(np.int64)), "value": pa.array(context_tree.code_lengths(keys, levels, above.value))})

    return trees.groupBy("part").applyInArrow(measure, "key long, value double")


def scored(documents: DataFrame, training: str) -> DataFrame:
    """``doc_id, held_out`` and the scores of each row's whole text.

    The rows where the boolean column ``training`` is true are learned from.
    ``base_score`` and ``score`` are logarithms to base 10 of the text's probability
    under the word counts and under the context tree; ``bits_per_byte`` is the
    latter as code length over the bytes of the text and its end.
    Letters A to Z count as lower case.  A null or empty text is its end alone.
    """
    texts = documents.select("doc_id", F.col(training).alias("training"), text_bytes().alias("text"))
    counts = written(key_counts(texts), "text_keys")
    words, contexts = counts.where(F.col("key") < 0), counts.where(F.col("key") >= 0)
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    values = written(code_lengths(contexts).union(words.select("key", F.col("count").cast("double"))), "text_key_values")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, size // BLOCK_BYTES)
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition("block")

    def needed_keys(table: pa.Table) -> np.ndarray:
        block = Block(table["text"].to_pylist())
        found = [np.array([END_KEY]), _different(block.words()[0])[0]]
        for _, keys in block.contexts():
            found = [_different(np.concatenate([*found, keys]))[0]]
        return found[0]

    def score(table: pa.Table, needed: pa.Table) -> pa.Table:
        keys, values = needed["key"].to_numpy().view(np.uint64), needed["value"].to_numpy()
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        block, n = Block(table["text"].to_pylist()), table.num_rows
        found, rows = block.words()
        # The end of each text is a token of its own.
        times = values[np.searchsorted(keys, np.concatenate([found, np.full(n, END_KEY)]))]
        rows = np.concatenate([rows, np.arange(n)])
        code = np.zeros(n)
        for begin, found in block.contexts():
            inside = slice(np.searchsorted(block.starts, begin, side="right") - 1, np.searchsorted(block.starts, begin + len(found)))
            cuts = np.maximum(block.starts[inside] - begin, 0)
            code[inside] += np.add.reduceat(values[np.searchsorted(keys, found)], cuts)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": pa.array(~np.array(table["training"].to_pylist(), bool)),
                "n_tokens": pa.array(np.bincount(rows, minlength=n)),
                "n_known": pa.array(np.bincount(rows, times > 0, n).astype(np.int64)),
                "train_tokens": pa.repeat(pa.scalar(tokens, pa.int64()), n),
                "base_score": pa.array(np.bincount(rows, np.log10(times + 1) - math.log10(tokens + distinct + 1), n)),
                "score": pa.array(-code * math.log10(2)),
                "bits_per_byte": pa.array(code / np.diff(block.starts, append=len(block.letters))),
            }
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, bits_per_byte double"
    )
    return looked_up(blocked, needed_keys, values, score, schema)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them."""
    documents = read_documents(spark, tables_dir, "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return scored(documents.withColumn("training", ~held_out), "training")
