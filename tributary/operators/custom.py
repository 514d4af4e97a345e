"""Python logic as Spark operators, for steps built-in expressions cannot say.

Prefer column expressions; these run Python in Arrow batches:

* ``map_with``      - a scalar function, vectorised over a batch (pandas UDF);
* ``expand_with``   - zero or more output rows per input row, with optional
  per-worker set-up (``mapInPandas``);
* ``combine_with``  - a mergeable combine: partial results per task, merged per
  key after the shuffle, so a key's rows never meet in one Python call;
* ``compose``       - chain steps into one reusable step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import ship_package


def map_with(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], return_type: str, name: str | None = None) -> DataFrame:
    """Apply ``fn`` (Series -> Series) to ``col`` in Arrow batches."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name or col, udf(F.col(col)))


def expand_with(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object], pd.DataFrame],
    schema: str,
    setup: Callable[[], object] | None = None,
) -> DataFrame:
    """Zero or more rows per input row: ``fn(batch, resource)`` returns the
    output rows of a batch; ``setup`` builds the resource once per task."""

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup else None
        for pdf in batches:
            out = fn(pdf, resource)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def combine_with(
    df: DataFrame,
    keys: list[str],
    partial: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    partial_schema: str,
    schema: str,
) -> DataFrame:
    """A two-stage combine.

    ``partial`` turns one Arrow batch into partial results (one row per key
    in the batch, with the key columns); ``merge`` turns all partial rows of
    one key into the final row.  Only partial rows are shuffled, so a hot key
    costs one partial row per batch, and the result does not depend on how
    rows are split among tasks.
    """

    ship_package(df.sparkSession)

    def pre(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield partial(pdf)

    partials = df.mapInPandas(pre, partial_schema)
    return partials.groupBy(*keys).applyInPandas(merge, schema)


def compose(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """One step made of several, for ``DataFrame.transform``."""
    return lambda df: reduce(lambda acc, step: acc.transform(step), steps, df)
