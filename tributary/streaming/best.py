"""The best row so far on a stream (a global, accumulating result).

One aggregate row is kept in state; every trigger emits the current best.
On a live stream run it with ``trigger(processingTime=...)`` for timed
updates, in complete mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_so_far(df: DataFrame, cols: list[str], key: list[Column], ts: str | None = None) -> DataFrame:
    """The row whose ``key`` struct is smallest so far (negate a numeric key
    to prefer the greatest), with ``latest_time`` = the greatest ``ts`` seen
    over all rows when ``ts`` is given."""
    aggs = [F.min_by(F.struct(*cols), F.struct(*key)).alias("_b")]
    if ts:
        aggs.append(F.max(ts).alias("latest_time"))
    out = df.agg(*aggs)
    return out.select("_b.*", *(["latest_time"] if ts else []))
