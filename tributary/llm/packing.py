"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and a rest.  Rests are
placed by the sum-of-squares rule: into the open sequence, or a new one, that
makes the sum of squared counts of open sequences per remaining gap smallest.  The
counts then stay even, so that a fitting gap is nearly always at hand.  The
smallest rests come last and close the tightest gaps.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.corpus import read_documents, written

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
TOKENIZER = "byte_bpe_50k.json"
# About so many pieces are packed together in one task.
GROUP_PIECES = 100_000
# This share of a group's rests, the smallest, fills gaps instead of keeping them even.
FILLING_SHARE = 0.5

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer texts are encoded in parts of about this length, cut where a word ends before a single space.
PART_CHARACTERS = 1 << 20
_WORD_END = re.compile(r"\S(?= \S)")
_MERGING_SPACE = re.compile(r"\s (?:\s|$)")


class Encoder(dict):
    """Token ids of whole texts, as unsigned 32-bit little-endian bytes.

    Built from the file of a byte-level BPE tokenizer and gives the ids that its
    own library gives.  The ids of words with a space before them are remembered:
    tokens never reach over the start of such a space.
    """

    LIMIT = 400_000

    def __init__(self, tokenizer_json: bytes):
        super().__init__()
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        tokenizer = json.loads(tokenizer_json)
        special = {t["content"]: array("I", [t["id"]]).tobytes() for t in tokenizer["added_tokens"]}
        ranks = {
            bytes(map(byte_of.get, token)): number
            for token, number in tokenizer["model"]["vocab"].items()
            if token not in special
        }
        self._ids = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        # A text that holds a special token is cut there; no special token, no match.
        self._special = special
        self._cut = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})" if special else r"(?!)")

    def _encode(self, text: str) -> bytes:
        return array("I", self._ids(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        ids = self[word] = self._encode(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(self._special[part] if i % 2 else self._plain_ids(part) for i, part in enumerate(self._cut.split(text)))

    def _plain_ids(self, text: str) -> bytes:
        parts, start = [], 0
        while len(text) - start > PART_CHARACTERS:
            cut = _WORD_END.search(text, start + PART_CHARACTERS)
            if cut is None:
                break
            parts.append(self._part(text[start : cut.end()]))
            start = cut.end()
        return b"".join([*parts, self._part(text[start:])])

    def _part(self, text: str) -> bytes:
        if _MERGING_SPACE.search(text):
            return self._encode(text)
        first, *words = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> Encoder:
    return Encoder(tokenizer_json)


def cut_documents(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for the pieces of each document.

    A document's ids end with the end token.  If they don't fit in one sequence,
    all pieces but the first fill one each.  ``ids`` are unsigned 32-bit
    little-endian numbers; ``start`` counts the document's ids before the piece.
    A null or empty text is the end token alone.
    """
    with open(tokenizer_path, "rb") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [END_TOKEN]).tobytes()

    def cut(batches):
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            which, pieces, starts, ids = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                tokens = encoder.ids(text or "") + end
                first = len(tokens) // 4 % size or size
                edges = [0, *range(first, len(tokens) // 4, size), len(tokens) // 4]
                which += [i] * (len(edges) - 1)
                pieces += range(len(edges) - 1)
                starts += edges[:-1]
                ids += [tokens[4 * a : 4 * b] for a, b in zip(edges, edges[1:])]
                if len(ids) >= 2000:
                    yield rows(batch, which, pieces, starts, ids)
                    which, pieces, starts, ids = [], [], [], []
            yield rows(batch, which, pieces, starts, ids)

    def rows(batch, which, pieces, starts, ids):
        return pa.record_batch(
            {
                "doc_id": batch.column("doc_id").take(pa.array(which, pa.int64())),
                "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary()),
            }
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, none over ``size``."""
    order = np.argsort(-lengths, kind="stable")
    filling = lengths[order[int(len(order) * (1 - FILLING_SHARE))]] if len(order) else 0
    count = np.zeros(size + 1, np.int64)  # open sequences by remaining gap
    holders: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        there = count[length:]  # by the gap left after placing the item
        if length <= filling:
            left = int((there > 0).argmax())
            found = there[left] > 0
        else:
            after = 2 * count[: size + 1 - length] + 1
            after[0] = 0
            change = np.where(there > 0, after - 2 * there + 1, np.iinfo(np.int64).max)
            left = int(change.argmin())
            found = there[left] > 0 and change[left] <= after[-1]
        if found:
            number = holders[left + length].pop()
            count[left + length] -= 1
        else:
            left, number = size - length, opened
            opened += 1
        sequence[item], offset[item] = number, size - left - length
        if left:
            holders[left].append(number)
            count[left] += 1
    return sequence, offset


def place(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; a sequence holds at most ``size`` tokens without gaps.

    Pieces are dealt by where they stand, equal ones too, into groups that are packed on their own; only the last
    few sequences of a group stay partly empty.  ``pieces`` is read twice.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([c for c in rows.columns if c != "_group"], ignore_index=True)
        sequence, offset = pack(rows["length"].to_numpy(np.int64), size)
        return rows.drop(columns="_group").assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(packed, f"{kinds}, sequence_id long, offset long")


def packed_sequences(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = cut_documents(documents, tokenizer_path)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place(written(summed, "pieces"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed with the tokenizer that lies in the folder ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packed_sequences(read_documents(spark, tables_dir, "doc_id", "text"), tokenizer)
