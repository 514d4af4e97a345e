"""Shared fixtures: one local Spark session, the test table folders and a
DuckDB connection with every table registered as a view.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tributary-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tributary-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and keys."""
    return data_dir(request.param)


def duck_views(tables):
    import duckdb

    con = duckdb.connect()
    # A non-UTC session zone: the SQL must not depend on it.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for f in sorted(os.listdir(tables)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    return con


@pytest.fixture(scope="session")
def duck(tables):
    return duck_views(tables)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.17g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def same_value(one, other):
    """Equal, with floats equal up to the order in which their parts were added."""
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-7)
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(same_value, one, other))
    return one == other


def _rounded(v):
    if isinstance(v, float):
        return round(v, 4)
    return tuple(map(_rounded, v)) if isinstance(v, tuple) else v


def normalized_rows(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=lambda row: repr(_rounded(row)))


def assert_same_rows(spark_df, duck_rel_or_rows, columns=None):
    """Order-insensitive comparison of a Spark result with DuckDB's."""
    columns = columns or spark_df.columns
    got = normalized_rows([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    if hasattr(duck_rel_or_rows, "fetchall"):
        names = [d[0] for d in duck_rel_or_rows.description]
        want_rows = [dict(zip(names, r)) for r in duck_rel_or_rows.fetchall()]
    else:
        want_rows = duck_rel_or_rows
    want = normalized_rows(want_rows, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert same_value(g, w), f"first difference:\n spark  {g}\n duckdb {w}"
