"""Cut documents into shards of nearly equal bytes, with equal texts kept together.

Groups of equal texts are ordered by a hash of the text and cut into contiguous
shards.  The smallest capacity that suffices is found by binary search; a capacity
is tested by filling one shard after the other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.corpus import read_documents, written

SHARDS = 8
# A range of group keys is split into up to 2**CELL_BITS cells when a cut falls into it.
CELL_BITS = 13
# Rows of a shard are numbered in at least this many parts, each of at most about PART_ROWS.
PARTS = 64
PART_ROWS = 1_000_000


class _Cells:
    """Total sizes of ranges of group keys, looked at more closely where asked.

    Only totals come to the driver: at most 2**CELL_BITS for the first look and for
    each cell that is split.
    """

    def __init__(self, groups: DataFrame):
        self._groups = groups
        found = self._totals(groups, 64 - CELL_BITS)
        self.low, self.high, self.sizes = found
        self.shift = np.full(len(self.low), 64 - CELL_BITS)

    @staticmethod
    def _totals(groups: DataFrame, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell = F.shiftright("key", shift) if shift else F.col("key")
        rows = (
            groups.groupBy(cell.alias("cell"))
            .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size"))
            .orderBy("low")
            .collect()
        )
        return tuple(np.array([r[name] for r in rows], np.int64) for name in ("low", "high", "size"))

    def divisible(self, at: int) -> bool:
        return self.low[at] < self.high[at]

    def split(self, cells: list[int]) -> None:
        """Replace the cells by finer ones; cells of the same width are read together."""
        parts = [(np.delete(a, cells)) for a in (self.low, self.high, self.sizes, self.shift)]
        for shift in np.unique(self.shift[cells]):
            ranges = [F.col("key").between(int(self.low[c]), int(self.high[c])) for c in cells if self.shift[c] == shift]
            wanted = ranges[0]
            for one in ranges[1:]:
                wanted |= one
            finer = max(0, int(shift) - CELL_BITS)
            found = self._totals(self._groups.where(wanted), finer)
            parts = [np.concatenate(pair) for pair in zip(parts, (*found, np.full(len(found[0]), finer)))]
        order = np.argsort(parts[0])
        self.low, self.high, self.sizes, self.shift = (a[order] for a in parts)


def _fill(sizes: np.ndarray, shards: int, capacity: int) -> tuple[list[int], bool]:
    """The first cell of each further shard when shards are filled one by one, and whether all cells fit."""
    ends = np.cumsum(sizes)
    cuts, filled = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, filled + capacity, side="right"))
        if at == len(sizes):
            return cuts, True
        cuts.append(at)
        filled = int(ends[at - 1]) if at else 0
    return cuts, False


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Keys at which to cut ordered groups into at most ``shards`` runs whose largest total is least.

    ``groups`` has a long ``key`` and a positive ``size``; rows of equal key are
    never parted.  Cells of keys are split only where a shard would end in them.
    """
    cells = _Cells(groups)
    if not len(cells.sizes):
        return []
    total = int(cells.sizes.sum())
    low, high = -(-total // shards), total
    while low < high:
        capacity = (low + high) // 2
        while True:
            cuts, fits = _fill(cells.sizes, shards, capacity)
            coarse = [c for c in dict.fromkeys(cuts) if cells.divisible(c)]
            if fits or not coarse:
                break
            cells.split(coarse)
        low, high = (low, capacity) if fits else (capacity + 1, high)
    cuts, fits = _fill(cells.sizes, shards, high)
    return [int(cells.low[c]) for c in cuts]


def with_slots(rows: DataFrame, shard: str, order: str, row: str) -> DataFrame:
    """``rows`` with ``slot``, numbers from 0 without gaps in each shard.

    Rows are numbered within parts that a hash of ``row``, different for each of
    them, deals out, so no task sorts a whole shard or all rows of one id.
    """
    parts = max(PARTS, rows.count() // PART_ROWS)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(row), F.lit(parts)))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(shard, "_part").agg(F.count("*").alias("_rows"))
    starts = counts.select(shard, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(order, row))
    return (
        rows.withColumn("_within", within)
        .join(starts, [shard, "_part"])
        .withColumn("slot", F.col("_start") + F.col("_within") - 1)
        .drop("_part", "_within", "_start")
    )


def shard_of(key: Column, cuts: list[int]) -> Column:
    """The number of cuts at or below the key."""
    number = F.lit(0)
    for cut in cuts:
        number = number + (key >= cut).cast("int")
    return number


def sharded(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row.

    The size is the text's UTF-8 bytes plus one, so empty and null texts count too.
    The largest shard is as small as whole groups of equal texts in hash order
    allow; a group larger than an even share makes its shard that large.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "document_sizes",
    )
    cuts = minimax_cuts(rows.select("key", "size"), shards)
    return with_slots(rows.withColumn("shard", shard_of(F.col("key"), cuts)).drop("key"), "shard", "doc_id", "row").drop("row")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, out of eight of nearly equal bytes."""
    return sharded(read_documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
