"""Stateless row operators: projections, filters, keys and routing.

Every function here is a narrow transformation, so it keeps whole-stage code
generation, needs no shuffle and works the same on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.functions.text import (
    STRICT_EMAIL,
    col_of,
    java_trim,
    split_drop_trailing,
    split_keep_trailing,
    utf8_text_lenient,
    whole_match,
)


def project(df: DataFrame, **exprs: Column) -> DataFrame:
    """One row in, one row out: add or replace the named columns."""
    return df.withColumns(exprs)


def flat_map(df: DataFrame, array_expr, name: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row to zero or more: one output row per element of ``array_expr``."""
    cols = [F.col(c) for c in (keep if keep is not None else df.columns)]
    return df.select(*cols, F.explode(col_of(array_expr)).alias(name))


def filter_rows(df: DataFrame, cond: Column) -> DataFrame:
    return df.filter(cond)


def require_fields(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null; empty strings stay."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_status(df: DataFrame, col: str, status: str = "ACTIVE") -> DataFrame:
    """Keep rows whose ``col`` equals ``status`` ignoring case, untrimmed."""
    return df.filter(F.upper(F.col(col)) == status.upper())


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows whose whole value of ``col`` matches ``pattern``."""
    return df.filter(whole_match(col, pattern))


def filter_valid_email(df: DataFrame, col: str) -> DataFrame:
    """Keep rows with a non-null, strictly valid e-mail address."""
    return df.filter(F.col(col).isNotNull() & whole_match(col, STRICT_EMAIL))


def with_key(df: DataFrame, expr: Column, name: str = "key") -> DataFrame:
    return df.withColumn(name, expr)


def key_by_membership(df: DataFrame, col: str, members, yes: str, no: str, name: str = "label") -> DataFrame:
    """Label ``yes`` when ``col`` is exactly one of ``members``, else ``no``."""
    return df.withColumn(
        name, F.when(F.col(col).isin(list(members)), F.lit(yes)).otherwise(F.lit(no))
    )


def keys(df: DataFrame, key: str = "key") -> DataFrame:
    return df.select(key)


def values(df: DataFrame, value: str = "value") -> DataFrame:
    return df.select(value)


def swap_pair(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    return df.select(F.col(value).alias(key), F.col(key).alias(value))


def parity(col) -> Column:
    """'even' or 'odd' after cutting the number toward zero.

    The cut integer is even exactly when the remainder of division by 2 is
    below 1 in magnitude; the floating-point remainder is exact, so no cast
    is needed and no value can overflow (every double of magnitude 2^53 or
    more is even).
    """
    remainder = F.abs(col_of(col).cast("double") % 2)
    return F.when(remainder < 1, F.lit("even")).otherwise(F.lit("odd"))


def label_parity(df: DataFrame, col: str, name: str = "parity") -> DataFrame:
    return df.withColumn(name, parity(col))


def route_column(rules: list[tuple[str, Column]], default: str) -> Column:
    """The name of the first rule whose condition holds, else ``default``."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def route(df: DataFrame, rules: list[tuple[str, Column]], default: str, name: str = "route") -> dict[str, DataFrame]:
    """Send each row to the first matching output.

    Returns one filtered DataFrame per route.  The route column is computed
    once; persist the input first if every output is written separately.
    """
    tagged = df.withColumn(name, route_column(rules, default))
    names = [n for n, _ in rules] + [default]
    return {n: tagged.filter(F.col(name) == n) for n in dict.fromkeys(names)}


def bucket_by_range(col, n: int, upper: int = 100) -> Column:
    """Bucket number ``value * n / upper`` in integer arithmetic.

    Values outside ``0 .. upper - 1`` and nulls give -1 (the reject bucket).
    """
    v = col_of(col)
    in_range = v.isNotNull() & (v >= 0) & (v < upper)
    bucket = F.floor(v.cast("long") * n / upper).cast("int")
    return F.when(in_range, bucket).otherwise(F.lit(-1))


def partition_by_range(df: DataFrame, col: str, n: int, upper: int = 100) -> list[DataFrame]:
    """Split rows into ``n`` outputs by integer range of ``col``.

    Output ``i`` holds values with ``value * n / upper == i``.  Values out of
    range raise an error when the data is read.
    """
    v = F.col(col)
    checked = df.withColumn(
        "_bucket",
        F.when((v >= 0) & (v < upper), F.floor(v.cast("long") * n / upper).cast("int")).otherwise(
            F.raise_error(F.concat(F.lit(f"{col} out of range 0..{upper - 1}: "), v.cast("string")))
        ),
    )
    return [checked.filter(F.col("_bucket") == i).drop("_bucket") for i in range(n)]


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Convert rows to ``schema``: rename, cast, and fail on a null required field.

    Fields marked ``nullable=False`` raise an error when a null arrives, which
    is what a record file with required fields does.
    """
    renames = renames or {}
    out = df.select(*[F.col(renames.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
    # Checked in a filter: a check in a column goes when a query doesn't read that column.
    for field in schema.fields:
        if not field.nullable:
            missing = F.raise_error(F.lit(f"required field {field.name} is null")).cast("boolean")
            out = out.filter(F.when(F.col(field.name).isNull(), missing).otherwise(F.lit(True)))
    return out


def split_records(
    lines: DataFrame,
    line_col: str,
    columns: list[str],
    trim_fields: bool = False,
    keep_trailing: bool = False,
    header: str | None = None,
) -> DataFrame:
    """Split comma lines into named fields with a validity flag.

    Adds ``fields`` (the split line), ``is_header`` (line equal to ``header``
    ignoring case), ``n_fields`` and one column per name in ``columns``
    (null unless the field count is exactly right).
    """
    line = F.col(line_col)
    fields = split_keep_trailing(line) if keep_trailing else split_drop_trailing(line)
    if trim_fields:
        fields = F.transform(fields, lambda f: java_trim(f))
    out = with_column_once(lines, "fields", fields).withColumn("n_fields", F.size("fields"))
    out = out.withColumn(
        "is_header",
        F.lower(line) == header.lower() if header is not None else F.lit(False),
    )
    ok = F.col("n_fields") == len(columns)
    for i, name in enumerate(columns):
        out = out.withColumn(name, F.when(ok, F.get(F.col("fields"), i)))
    return out


def header_value(headers_col, name: str) -> Column:
    """UTF-8 text of the last header named exactly ``name``, or null."""
    matches = F.filter(col_of(headers_col), lambda h: h["key"] == name)
    last = F.try_element_at(matches, F.lit(-1))
    return F.when(F.size(matches) > 0, utf8_text_lenient(last["value"]))


def with_header(df: DataFrame, name: str, default: str = "UNKNOWN", headers: str = "headers", alias: str | None = None) -> DataFrame:
    return df.withColumn(alias or name, F.coalesce(header_value(headers, name), F.lit(default)))


def render_lines(df: DataFrame, template: str, cols: list[str], name: str = "line") -> DataFrame:
    """Rows to report lines with a printf template, e.g. ``"%s: %d"``.

    ``format_string`` prints a null as ``null``, with no quoting.
    """
    return df.withColumn(name, F.format_string(template, *[F.col(c) for c in cols]))


def with_arrival_time(df: DataFrame, source: str | None = "timestamp", name: str = "arrival_time") -> DataFrame:
    """Expose the element's own time as data: the message time column when
    given, else the processing time."""
    return df.withColumn(name, F.col(source) if source else F.current_timestamp())


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``name`` = ``expr`` so that ``expr`` is evaluated once per row.

    Catalyst pushes filters below projections by substituting column
    definitions, which repeats an expensive expression (a JSON parse, a
    regex split) inside the filter.  Producing the value from a one-element
    generator stops that: filters on it stay above the generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
