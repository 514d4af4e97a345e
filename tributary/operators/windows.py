"""Event time and windows: tumbling, sliding and session windows.

Windows are epoch-aligned and half-open, ``[start, end)``.  These functions
take batch or streaming input; on a stream, add a watermark first (see
``tributary.streaming``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, expr: Column, name: str = "event_time") -> DataFrame:
    """Take event time from the payload as a timestamp column."""
    return df.withColumn(name, expr.cast("timestamp"))


def assign_windows(df: DataFrame, ts: str, size: str) -> DataFrame:
    """Tag every row with its fixed window, without aggregating; a null time gives null windows."""
    # F.window drops rows whose time is null, so those pass through it with a stand-in time.
    timed = df.withColumn("_w", F.window(F.coalesce(F.col(ts), F.timestamp_seconds(F.lit(0))), size))
    bounds = {f"window_{end}": F.when(F.col(ts).isNotNull(), F.col(f"_w.{end}")) for end in ("start", "end")}
    return timed.withColumns(bounds).drop("_w")


def tumbling_agg(df: DataFrame, ts: str, size: str, keys: list[str] | None = None, aggs: list[Column] | None = None) -> DataFrame:
    """Aggregate per fixed window (and key).  Empty windows give no row."""
    aggs = aggs or [F.count(F.lit(1)).alias("n")]
    grouped = df.groupBy(F.window(F.col(ts), size).alias("_w"), *(keys or [])).agg(*aggs)
    rest = [c for c in grouped.columns if c != "_w"]
    return grouped.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest)


def tumbling_count(df: DataFrame, ts: str, size: str) -> DataFrame:
    return tumbling_agg(df, ts, size)


def tumbling_count_by_key(df: DataFrame, keys: list[str], ts: str, size: str) -> DataFrame:
    return tumbling_agg(df, ts, size, keys)


def tumbling_sum_by_key(df: DataFrame, keys: list[str], col: str, ts: str, size: str) -> DataFrame:
    return tumbling_agg(df, ts, size, keys, [F.sum(col).alias("total"), F.count(F.lit(1)).alias("n")])


def sliding_count(df: DataFrame, ts: str, size: str, slide: str, keys: list[str] | None = None) -> DataFrame:
    """Rows per sliding window; each row counts in ``size / slide`` windows."""
    grouped = df.groupBy(F.window(F.col(ts), size, slide).alias("_w"), *(keys or [])).agg(F.count(F.lit(1)).alias("n"))
    rest = [c for c in grouped.columns if c != "_w"]
    return grouped.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest)


def sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: int) -> DataFrame:
    """Sessions per key: a new session starts when the previous event is
    ``gap_seconds`` or more earlier (exactly one gap apart also splits).

    Output: keys, session_start (first event), session_end (last event plus
    the gap), n (events).

    Events that fall in the same gap-wide time bucket are always less than a
    gap apart, so the rows are first reduced to one row per key and bucket, in
    every task before the shuffle.  Sessions are then found over that table,
    whose size per key is bounded by the time span.
    """
    gap_us = int(gap_seconds) * 1_000_000
    us = F.unix_micros(F.col(ts))
    buckets = (
        df.select(*keys, us.alias("_us"))
        .groupBy(*keys, (F.col("_us") - F.pmod("_us", F.lit(gap_us))).alias("_b"))
        .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    in_order = Window.partitionBy(*keys).orderBy("_b")
    near = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) < gap_us, F.lit(False))
    session = F.max("_start").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    started = buckets.withColumn("_start", F.when(~near, F.col("_first"))).withColumn("_session", session)
    out = started.groupBy(*keys, "_session").agg(F.sum("_n").alias("n"), F.max("_last").alias("_last"))
    return out.select(
        *keys,
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"),
        "n",
    )


def session_count(df: DataFrame, keys: list[str], ts: str, gap_seconds: int) -> DataFrame:
    """Streaming-friendly session counts with Spark's ``session_window``.

    Spark merges events exactly one gap apart, so the gap is passed less one
    microsecond and the microsecond is added back to the end.
    """
    gap = f"{int(gap_seconds) * 1_000_000 - 1} microseconds"
    grouped = df.groupBy(*keys, F.session_window(F.col(ts), gap).alias("_s")).agg(F.count(F.lit(1)).alias("n"))
    return grouped.select(
        *keys,
        F.col("_s.start").alias("session_start"),
        (F.col("_s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "n",
    )


def check_time_skew(df: DataFrame, old: Column, new: Column, max_skew_seconds: int | None = 0, route: str = "route") -> DataFrame:
    """Route rows whose new time moves back from ``old`` by more than the allowed skew.

    ``lag_seconds`` is ``old`` (cut to the second) minus ``new`` in whole
    seconds; ``max_skew_seconds`` is 0 by default (no move back allowed) and
    ``None`` allows any skew.
    """
    lag = F.unix_seconds(F.date_trunc("second", old)) - F.unix_seconds(new)
    ok = F.lit(True) if max_skew_seconds is None else F.col("lag_seconds") <= max_skew_seconds
    return df.withColumn("lag_seconds", lag).withColumn(route, F.when(ok, F.lit("ok")).otherwise(F.lit("too_early")))
