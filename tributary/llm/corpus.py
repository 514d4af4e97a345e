"""What the operators share: reading documents, words as bytes, and written intermediate tables."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import output_dir
from tributary.tables import read_table
PIECE_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, with only the columns named."""
    return read_table(spark, tables_dir, "documents", columns or None)


def text_bytes(column: str = "text"):
    """A text column as UTF-8 bytes, null as the empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"").cast("binary"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no recomputation of what lies before.
    """
    path = output_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply and xor-shift finaliser)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def pieces(text: bytes, size: int = PIECE_BYTES, border: re.Pattern[bytes] = _SPACE) -> Iterator[bytes]:
    """The text in pieces of about ``size`` bytes, cut only at a ``border``: by default, white space."""
    start = 0
    while len(text) - start > size:
        space = border.search(text, start + size)
        if space is None:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:] if start else text


def gathered(texts: Iterable[bytes], size: int = 4 * PIECE_BYTES) -> Iterator[list[bytes]]:
    """The texts in lists of about ``size`` bytes each."""
    held, length = [], 0
    for text in texts:
        held.append(text)
        length += len(text) + 1
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = np.uint64(0x5851F42D4C957F2D)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (base, inverse))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of the text, in order; words are split at ASCII white space.

    A word's hash is a polynomial of its bytes, taken as a difference of running
    sums, so no word becomes a Python object.
    """
    return np.concatenate([_word_hashes(piece) for piece in pieces(text)])


def _word_hashes(text: bytes) -> np.ndarray:
    letters = np.frombuffer(text, np.uint8)
    return span_hashes(letters, *runs(word_marks(letters)))


def word_marks(letters: np.ndarray) -> np.ndarray:
    """True for the bytes that belong to words."""
    return _IN_WORD[letters]


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def span_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, the same wherever the span stands; spans are in order."""
    hashes = [np.empty(0, np.uint64)]
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = int(np.searchsorted(starts, base + PIECE_BYTES))
        hashes.append(_span_hashes(letters[base : ends[stop - 1]], starts[at:stop] - base, ends[at:stop] - base))
        at = stop
    return np.concatenate(hashes)


def _span_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverses = _powers(max(2 * PIECE_BYTES, 1 << len(letters).bit_length()))
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters + np.uint64(1)) * powers[: len(letters)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; shorter texts give one for the whole."""
    size = min(size, len(words))
    if size == 0:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mixed(total + words[i : len(words) - size + 1 + i])
    return total
