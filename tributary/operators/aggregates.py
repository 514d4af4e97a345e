"""Aggregations: counts, sums, extremes, latest values, lists, sketches, samples.

All of these run as Spark aggregates with partial (map-side) aggregation, so a
key that holds a large share of the rows is pre-combined in every task before
the shuffle.  Per-key "best row" operators use a row-number limit, which Spark
plans as a partial group limit before the exchange and a final one after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.text import col_of

Order = list[tuple[Column | str, bool]]  # (expression, ascending)


def _sort_exprs(order: Order) -> list[Column]:
    out = []
    for expr, ascending in order:
        c = col_of(expr)
        out.append(c.asc_nulls_first() if ascending else c.desc_nulls_last())
    return out


def count_all(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_by_key(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_value(df: DataFrame, cols: list[str] | None = None, name: str = "n") -> DataFrame:
    """Frequency of each whole element (all columns unless ``cols`` is given)."""
    return df.groupBy(*(cols or df.columns)).agg(F.count(F.lit(1)).alias(name))


def summary_stats(df: DataFrame, col: str, keys: list[str] | None = None) -> DataFrame:
    """Count, sum, mean, minimum and maximum of ``col``.

    Globally, an empty input gives one row with n = 0 and total = 0.0 and
    null mean, minimum and maximum.  Per key, each key with rows gets one row.
    """
    v = F.col(col)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(v).alias("total"),
        F.min(v).alias("min_amount"),
        F.max(v).alias("max_amount"),
    ]
    if keys:
        out = df.groupBy(*keys).agg(*aggs)
    else:
        out = df.agg(*aggs).withColumn("total", F.coalesce(F.col("total"), F.lit(0.0)))
    out = out.withColumn(
        "mean", F.when(F.col("n") > 0, F.col("total") / F.col("n")).cast("double")
    )
    return out.select(*(keys or []), "n", F.col("total").cast("double").alias("total"), "mean", "min_amount", "max_amount")


def sum_by_key(df: DataFrame, keys: list[str], col: str, name: str = "total") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def best_row(df: DataFrame, order: Order, k: int = 1) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a top-k, no full sort)."""
    return df.orderBy(*_sort_exprs(order)).limit(k)


def best_row_by_key(df: DataFrame, keys: list[str], order: Order, k: int = 1, rank: str | None = None) -> DataFrame:
    """Per key, the first ``k`` rows by ``order``.

    Uses ``row_number() <= k``, which Spark turns into a partial group limit
    before the shuffle, so a hot key sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*_sort_exprs(order))
    name = rank or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank else out.drop(name)


def latest(df: DataFrame, ts: str, tiebreak: list[str], keys: list[str] | None = None) -> DataFrame:
    """The row with the greatest ``ts`` (ties to the greatest ``tiebreak``)."""
    order = [(ts, False)] + [(t, False) for t in tiebreak]
    if keys:
        return best_row_by_key(df, keys, order)
    return best_row(df, order)


def group_values(df: DataFrame, keys: list[str], col: str, name: str = "values") -> DataFrame:
    """All values per key, duplicates and nulls kept, in ascending order (nulls first).

    Values are collected inside a struct, which ``collect_list`` keeps even
    when the value is null.  The list is partially aggregated in every task
    before the shuffle; the final list of a key is by definition one row.
    """
    items = F.sort_array(F.collect_list(F.struct(F.col(col).alias("v"))))
    return df.groupBy(*keys).agg(F.transform(items, lambda s: s["v"]).alias(name))


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def distinct_sketch(df: DataFrame, col: str, keys: list[str] | None = None, log_entries: int = 12) -> DataFrame:
    """Estimate distinct values of ``col`` with Spark's theta sketch.

    Each task keeps at most ``2 ** log_entries`` hashes per group, and groups with
    fewer distinct values are counted exactly.  The exact distinct count stands
    beside it for comparison.  Output: keys, approx, exact.
    """
    keys = keys or []
    approx = F.theta_sketch_estimate(F.theta_sketch_agg(col, F.lit(log_entries))).cast("double")
    return df.groupBy(*keys).agg(approx.alias("approx"), F.count_distinct(col).alias("exact")).select(*keys, "approx", "exact")


def approx_quantiles(df: DataFrame, col: str, n: int, accuracy: int = 10000) -> DataFrame:
    """``n`` cut points at fractions ``i / (n - 1)``, the ends exact.

    The interior points come from Spark's quantile summaries with rank error
    at most ``N / accuracy``; minimum and maximum are exact aggregates.
    Output: i, value.
    """
    fracs = [i / (n - 1) for i in range(n)]
    v = F.col(col)
    row = df.agg(
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
        F.percentile_approx(v, fracs, accuracy).alias("_q"),
    )
    points = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                (F.col("_lo") if i == 0 else F.col("_hi") if i == n - 1 else F.col("_q")[i]).alias("value"),
            )
            for i in range(n)
        ]
    )
    return row.select(F.inline(points))


def sample_by_key(df: DataFrame, keys: list[str], n: int, seed: int, row_id: Column) -> DataFrame:
    """Per key, ``min(n, rows)`` rows drawn uniformly without replacement.

    Each row gets a pseudo-random rank from a hash of the seed and a stable
    row identity (``row_id``), so repeated rows are separate candidates and
    the same seed draws the same rows on every run.  The per-key limit is
    applied partially before the shuffle.
    """
    scored = df.withColumn("_draw", F.xxhash64(F.lit(seed), row_id))
    return best_row_by_key(scored, keys, [("_draw", True), (row_id, True)], k=n).drop("_draw")


def file_row_id() -> Column:
    """A stable identity for a row of a Parquet scan: file path and row index."""
    return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run one SQL query; ``{name}`` placeholders bind the given DataFrames."""
    return spark.sql(text, **tables)
