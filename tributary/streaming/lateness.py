"""Windowed counts on a stream, dropping or admitting late rows.

Spark's watermark trails the greatest event time seen by a delay and moves
between micro-batches.  A window's state is kept until the watermark passes
its end; rows for a window already past the watermark are dropped.

* ``count_dropping_late``: zero delay, append mode - one final count per
  window, emitted when the watermark passes its end.
* ``count_allowing_late``: a lateness delay, update mode - every change to a
  window's count is emitted, so a late row yields a new cumulative result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _counts(df: DataFrame, ts: str, size: str, keys: list[str], delay: str) -> DataFrame:
    watermarked = df.withWatermark(ts, delay)
    grouped = watermarked.groupBy(F.window(F.col(ts), size).alias("_w"), *keys).agg(F.count(F.lit(1)).alias("n"))
    return grouped.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, "n")


def count_dropping_late(df: DataFrame, ts: str, size: str, keys: list[str] | None = None) -> DataFrame:
    """Counts per window with no allowed lateness; run in append mode."""
    return _counts(df, ts, size, keys or [], "0 seconds")


def count_allowing_late(df: DataFrame, ts: str, size: str, lateness: str, keys: list[str] | None = None) -> DataFrame:
    """Counts per window admitting rows up to ``lateness`` late; run in update mode."""
    return _counts(df, ts, size, keys or [], lateness)


def top_k_per_window(counts: DataFrame, k: int, ascending: bool = False, item: str = "item") -> DataFrame:
    """Per window, the ``k`` items by count as one sorted list (works on streams).

    ``counts`` has window_start, ``item`` and n.  Each window's candidates are
    sorted by count (then item) and cut to ``k``; ascending keeps the fewest.
    """
    sign = 1 if ascending else -1
    ranked = counts.groupBy("window_start").agg(
        F.sort_array(F.collect_list(F.struct((F.col("n") * sign).alias("_o"), F.col(item).alias("item"), "n"))).alias("_c")
    )
    return ranked.select("window_start", F.slice(F.transform("_c", lambda s: F.struct(s["item"], s["n"])), 1, k).alias("top"))
