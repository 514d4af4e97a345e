"""Co-grouping and lookups against side tables.

Spark chooses the join: it broadcasts a side table whose measured size is
below its threshold and shuffles otherwise, splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cogroup(inputs: dict[str, tuple[DataFrame, str, Column | str]], key: str = "key") -> DataFrame:
    """One row per key found in any input, with one sorted list per input.

    ``inputs`` maps an output list name to ``(df, key column, value)``.  All
    inputs are tagged and unioned, then grouped once; a side without rows for
    a key gives an empty list.  No cross product is formed.
    """
    names = list(inputs)
    parts = []
    for name, (df, key_col, value) in inputs.items():
        v = F.col(value) if isinstance(value, str) else value
        # Own values travel in a struct (kept even when null); other inputs' slots are null structs.
        cols = [F.col(key_col).alias(key)] + [
            (F.struct(v.cast("string").alias("v")) if n == name else F.lit(None).cast("struct<v:string>")).alias(f"_v_{n}")
            for n in names
        ]
        parts.append(df.select(*cols))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    lists = [F.transform(F.sort_array(F.collect_list(f"_v_{n}")), lambda s: s["v"]).alias(n) for n in names]
    return tagged.groupBy(key).agg(*lists)


def scalar_value(side: DataFrame, col: str):
    """The single value of a one-row side table; any other row count is an error."""
    rows = side.select(col).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"side table must have exactly one row, found {'none' if not rows else 'several'}")
    return rows[0][0]


def with_scalar(df: DataFrame, side: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Give every row the one value of a one-row side table as a literal."""
    return df.withColumn(name or col, F.lit(scalar_value(side, col)))


def lookup(
    df: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    values: dict[str, object],
    check_unique: bool = False,
) -> DataFrame:
    """Left-join ``dim`` on ``left_on == right_on`` and fill misses with defaults.

    ``values`` maps each dimension column to its default.  ``dim`` keys must
    be unique, so the row count never changes; ``check_unique`` verifies
    that first (one aggregation over ``dim``) and raises on a repeated key.
    Works on streams too (a stream-static join).
    """
    if check_unique:
        repeated = dim.groupBy(right_on).count().filter(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise ValueError(f"lookup key {right_on} repeats: {repeated[0][0]!r}")
    side = dim.select(F.col(right_on).alias("_lk"), *[F.col(c) for c in values])
    joined = df.join(side, df[left_on] == side["_lk"], "left").drop("_lk")
    for c, default in values.items():
        if default is not None:
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(default)))
    return joined


def filter_by_threshold(
    df: DataFrame,
    limits: DataFrame,
    on: str,
    col: str,
    limit_col: str,
    default: float = 0.0,
    name: str = "limit",
) -> DataFrame:
    """Keep rows with ``col >= limit`` for their ``on`` value; a missing limit is ``default``."""
    joined = lookup(df, limits.withColumnRenamed(limit_col, name), on, on, {name: default})
    return joined.filter(F.col(col) >= F.col(name))
