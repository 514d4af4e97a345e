"""Streaming state per key and window: running totals and running histories.

Keys and windows are dealt to a fixed number of buckets, and each bucket has one
state, kept with ``applyInPandasWithState``.  One Python call then serves the many
windows of a bucket, while a busy key is spread over as many buckets as it has windows.
For its new rows a call

* drops those whose window the watermark has closed,
* sorts the others by key, event time and item, and goes on from the stored state,
* emits one row per input row, and
* keeps the state of open windows only, with a timeout at the end of the first of them.

State lives in the checkpoint, so a restarted query continues where it
stopped.  Within a micro-batch rows are ordered by time; across micro-batches
state sees arrival order, so the result equals the batch form when input
arrives in event-time order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StringType, StructField, StructType

from tributary.session import ship_package

MINUTE_MS = 60_000
# Part of a query's state: a checkpoint must be continued with the same number.
BUCKETS = 256

_WINDOW = ["_key", "_end"]


def _per_window(
    df: DataFrame,
    key: str,
    columns: list[str],
    ts: str,
    window_ms: int,
    lateness: str,
    buckets: int,
    kept: tuple[str, DataType],
    added: StructField,
    step: Callable[[pd.DataFrame, pd.DataFrame], tuple[pd.Series, pd.DataFrame]],
) -> DataFrame:
    """Rows of ``key, window_start, columns`` with one column ``added`` by ``step``.

    ``step`` takes the state of the open windows (``_key``, ``_end`` and the column
    ``kept``) and a bucket's new rows in order, and returns the added values and the new state.
    """
    ship_package(df.sparkSession)
    name, kind = kept
    state_columns = [*_WINDOW, name]
    state_schema = StructType([StructField(c, ArrayType(t)) for c, t in zip(state_columns, (StringType(), LongType(), kind))])
    start = StructField("window_start", df.schema[ts].dataType)
    out_schema = StructType([StructField(key, StringType()), start, *(df.schema[c] for c in columns), added])

    def call(bucket, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        closed = state.getCurrentWatermarkMs()
        held = pd.DataFrame(dict(zip(state_columns, state.get)) if state.exists else {c: [] for c in state_columns})
        if not state.hasTimedOut:
            rows = pd.concat(list(batches), ignore_index=True)
            rows = rows[rows["_end"] > closed].sort_values([*_WINDOW, ts, columns[0]], ignore_index=True)
            if len(rows):
                values, held = step(held, rows)
                yield rows.rename(columns={"_key": key}).assign(**{added.name: values})[out_schema.names]
        held = held[held["_end"] > closed]
        if len(held):
            state.update(tuple(held[c].tolist() for c in state_columns))
            state.setTimeoutTimestamp(int(held["_end"].min()))
        elif state.exists:
            state.remove()

    rows = df.select(F.col(key).alias("_key"), *columns, ts)
    rows = rows.withColumn("window_start", F.window(F.col(ts), f"{window_ms} milliseconds")["start"])
    rows = rows.withColumn("_end", F.unix_millis("window_start") + window_ms)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*_WINDOW), F.lit(buckets)).cast("int"))
    if rows.isStreaming:
        rows = rows.withWatermark(ts, lateness)
    return rows.groupBy("_bucket").applyInPandasWithState(call, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout)


def stream_running_total(
    df: DataFrame,
    key: str,
    item: str,
    value: str,
    ts: str,
    window_ms: int = MINUTE_MS,
    lateness: str = "2 minutes",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Emit, for every row, the key's total of ``value`` so far in its window.

    Output: key, window_start, item, value, running_total.  ``lateness``
    (the watermark delay) must be at least one window.
    """

    def step(held: pd.DataFrame, rows: pd.DataFrame) -> tuple[pd.Series, pd.DataFrame]:
        # The stored totals come first, as if they were one more row of their window.
        both = pd.concat([held.rename(columns={"_total": value}), rows[[*_WINDOW, value]]], ignore_index=True)
        totals = both.groupby(_WINDOW, dropna=False)[value].cumsum()
        last = both.assign(_total=totals).drop_duplicates(_WINDOW, keep="last")
        return totals[len(held) :].to_numpy(), last[[*_WINDOW, "_total"]]

    added = StructField("running_total", DoubleType())
    return _per_window(df, key, [item, value], ts, window_ms, lateness, buckets, ("_total", DoubleType()), added, step)


def stream_running_history(
    df: DataFrame,
    key: str,
    item: str,
    ts: str,
    window_ms: int = MINUTE_MS,
    lateness: str = "2 minutes",
    last_n: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Emit, for every row, the key's items so far in its window, itself last.

    Output: key, window_start, item, history.  ``last_n`` keeps only the
    latest ``n`` items in state and output.
    """
    newest = slice(-last_n if last_n else None, None)

    def step(held: pd.DataFrame, rows: pd.DataFrame) -> tuple[pd.Series, pd.DataFrame]:
        items = {}
        for window, value in zip(zip(held["_key"], held["_end"]), held["_item"]):
            items.setdefault(window, []).append(value)
        histories = []
        for window, value in zip(zip(rows["_key"], rows["_end"]), rows[item]):
            items[window] = [*items.get(window, []), value][newest]
            histories.append(items[window])
        kept = [(*window, value) for window, values in items.items() for value in values]
        return pd.Series(histories, index=rows.index), pd.DataFrame(kept, columns=[*_WINDOW, "_item"])

    added = StructField("history", ArrayType(StringType()))
    return _per_window(df, key, [item], ts, window_ms, lateness, buckets, ("_item", StringType()), added, step)
