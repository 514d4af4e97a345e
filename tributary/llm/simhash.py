"""Near-copies by SimHash: 64-bit fingerprints that differ in few bits.

Every pair of fingerprints within the radius is found exactly.  The bits are cut
into two more blocks than the radius, so two such fingerprints agree in at least
two whole blocks; fingerprints that share a pair of blocks are laid out in tiles,
and tiles are compared in full with exclusive-or and bit counts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.corpus import read_documents, text_bytes, written

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE = 1024

_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text.

    ASCII letters are lower-cased and the words between white space taken in runs
    of ``shingle_words``; a shorter text is one run.  A bit is set if it is set in
    over half of the runs' hashes.  A text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64, len(words) - size + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[start : start + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and the fingerprint of each row's text as a signed long."""

    def compute(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "bits": pa.array(found.view(np.int64))})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), text_bytes().alias("text"))
    return texts.mapInArrow(compute, f"doc_id {id_type}, text_key long, bits long")


def _block_keys(radius: int) -> list:
    """A column for each pair of blocks: its number and the fingerprint's bits there."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, (one, two) in enumerate(combinations(masks, 2)):
        mask = int(np.array([one | two], np.uint64).view(np.int64)[0])
        keys.append(F.struct(F.lit(number).alias("blocks"), F.col("bits").bitwiseAND(F.lit(mask)).alias("shared")))
    return keys


def tiles(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Fingerprints that agree in a pair of blocks, in tiles of at most ``TILE``, ordered by set bits.

    The rows are dealt out by range, not by key, so a key that most fingerprints
    share is spread over many tasks.  A key met once gives no tile, unless it
    stands at the edge of a task and may go on in the next.
    """
    rows = (
        fingerprints.select("bits").distinct()
        .select("bits", F.bit_count("bits").alias("ones"), F.explode(F.array(*_block_keys(radius))).alias("key"))
        .select("key.blocks", "key.shared", "ones", "bits")
    )
    order = ["blocks", "shared", "ones", "bits"]

    def cut(batches):
        held = None
        first = True
        for batch in batches:
            table = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in order])
            held = table if held is None else np.concatenate([held, table], axis=1)
            new = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
            if len(new):
                yield from _tile_rows(held[:, : new[-1]], keep_first=first)
                first, held = False, held[:, new[-1] :]
            elif held.shape[1] >= 64 * TILE:
                yield from _tile_rows(held, keep_first=True)
                first, held = True, None
        if held is not None and held.shape[1]:
            yield from _tile_rows(held, keep_first=True)

    schema = "blocks int, shared long, fewest int, most int, tile long, bits binary"
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, schema)


def _tile_rows(table: np.ndarray, keep_first: bool):
    """One record batch of tiles from whole runs of equal keys."""
    starts = np.concatenate([[0], np.flatnonzero((table[:2, 1:] != table[:2, :-1]).any(axis=0)) + 1])
    ends = np.append(starts[1:], table.shape[1])
    wanted = ends - starts > 1
    wanted[0] |= keep_first
    rows = []
    for start, end in zip(starts[wanted], ends[wanted]):
        for at in range(start, end, TILE):
            part = table[:, at : min(at + TILE, end)]
            rows.append((part[0, 0], part[1, 0], part[2, 0], part[2, -1], part[3, 0], part[3].tobytes()))
    if rows:
        kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        names = ["blocks", "shared", "fewest", "most", "tile", "bits"]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def joined(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join what lies within the radius between two tiles, as few as needed.

    Each group of fingerprints that reach each other through links between the
    tiles is returned as links to one member.
    """
    near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
    near &= left[:, None] != right[None, :]
    links = []
    open_rows = near.any(axis=1)
    while open_rows.any():
        hub = int(open_rows.argmax())
        rows, reached = np.array([hub]), np.zeros(len(right), bool)
        while len(rows):
            open_rows[rows] = False
            links += [(left[hub], left[r]) for r in rows if r != hub]
            fresh = near[rows].any(axis=0) & ~reached
            reached |= fresh
            links += [(left[hub], r) for r in right[fresh]]
            rows = np.flatnonzero(near[:, fresh].any(axis=1) & open_rows)
    return links


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``radius`` bits apart."""
    laid = written(tiles(fingerprints, radius), "fingerprint_tiles")
    other = laid.select("blocks", "shared", *(F.col(c).alias(f"other_{c}") for c in ("fewest", "most", "tile", "bits")))
    pairs = laid.join(other, ["blocks", "shared"]).where(
        (F.struct("fewest", "tile") <= F.struct("other_fewest", "other_tile"))
        & (F.col("other_fewest") - F.col("most") <= radius)
    )

    def compare(batches):
        for batch in batches:
            links = []
            for left, right in zip(batch.column("bits").to_pylist(), batch.column("other_bits").to_pylist()):
                links += joined(np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64), radius)
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"a": pa.array(ends[:, 0]), "b": pa.array(ends[:, 1])})

    return pairs.select("bits", "other_bits").mapInArrow(compare, "a long, b long")


def near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id, text_key, group_key`` for every row of ``documents``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id that can be reached over links (null
    if no row there has an id).  Null texts count as empty, and texts without
    words are linked to each other.  Repeated rows each get a row.  ``text_key`` is a
    hash of the text, and ``group_key`` is the same for all rows that are linked.
    """
    marked = written(with_fingerprints(documents, shingle_words), "fingerprints")
    groups = connected_components(near_links(marked, radius)).withColumnRenamed("node", "bits")
    least = marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    rooted = least.join(groups, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    of_root = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = rooted.join(of_root, "root").select("bits", "component_id", "root")
    return marked.join(found, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "text_key", F.col("root").alias("group_key")
    )


def without_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``documents`` with one text left of each group of near-copies, that of the smallest doc_id.

    An id may stand on several texts: each is judged by its own group.  Rows
    without an id are left only if no row of their group has one; rows equal in
    every column count as one.
    """
    groups = near_copies(documents, shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = groups.groupBy("group_key").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.text_key")
    rows = documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"), F.struct("*").alias("document"))
    chosen = kept.withColumnRenamed("text_key", "kept_key")
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("kept_key"))
    return rows.join(chosen, same, "left_semi").select("document.*").dropDuplicates()


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-copies for every document."""
    return near_copies(read_documents(spark, tables_dir, "doc_id", "text")).select("doc_id", "fingerprint", "component_id")
