"""Epoch numbers as timestamps, without failing on values out of range.

Spark's ``timestamp_seconds`` and ``timestamp_millis`` raise on values
whose microseconds do not fit a long; one such value would stop a whole
job.  These give a null event time instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.text import col_of

# Largest magnitudes whose microseconds fit a signed 64-bit long.
_MAX_SECONDS = 9_223_372_036_854
_MAX_MILLIS = 9_223_372_036_854_775


def from_epoch_seconds(c) -> Column:
    v = col_of(c)
    return F.when(F.abs(v) <= _MAX_SECONDS, F.timestamp_seconds(v))


def from_epoch_millis(c) -> Column:
    v = col_of(c)
    return F.when(F.abs(v) <= _MAX_MILLIS, F.timestamp_millis(v))
