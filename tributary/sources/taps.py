"""Looking at rows as they pass: counted taps and bounded printing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def tap(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    """Pass rows on unchanged while counting them.

    Returns the DataFrame and an Observation whose ``get`` (after an action)
    holds the row count under ``label``; no extra pass over the data.
    """
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def print_rows(df: DataFrame, n: int = 20) -> None:
    """Print at most ``n`` rows as a final step (never the whole input)."""
    df.show(n, truncate=False)
