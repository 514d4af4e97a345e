"""Operators on small rows built in the test, including edge rows."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tributary.functions.text import (
    java_trim,
    nonword_split,
    split_drop_trailing,
    whitespace_tokens,
    whole_match,
)
from tributary.operators import aggregates as agg
from tributary.operators import joins, rows, windows


def ts(seconds: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 10, 0, 0) + dt.timedelta(seconds=seconds)


# --- string rules ----------------------------------------------------------------------


def test_split_drops_trailing_fields_like_java(spark):
    df = spark.createDataFrame([("a,b,,",), ("",), (",,,",), (",a",), ("a",)], "line string")
    got = [r[0] for r in df.select(split_drop_trailing("line")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a"], ["a"]]


def test_nonword_split_keeps_leading_empty_token(spark):
    df = spark.createDataFrame([("ab, cd!",), ("",), ("--",), (" x",), ("été",)], "line string")
    got = [r[0] for r in df.select(nonword_split("line")).collect()]
    assert got == [["ab", "cd"], [""], [], ["", "x"], ["", "t"]]


def test_java_trim_strips_control_characters(spark):
    df = spark.createDataFrame([(" \tab c\x01 ",)], "s string")
    assert df.select(java_trim("s")).first()[0] == "ab c"


def test_whole_match_rejects_trailing_newline(spark):
    df = spark.createDataFrame([("abc",), ("abc\n",)], "s string")
    assert [r[0] for r in df.select(whole_match("s", "abc")).collect()] == [True, False]


def test_whitespace_tokens(spark):
    df = spark.createDataFrame([("a  b\tc\x0bd ",)], "s string")
    assert df.select(whitespace_tokens("s")).first()[0] == ["a", "b", "c", "d"]


# --- rows ---------------------------------------------------------------------------------


def test_filter_status_active_any_case(spark):
    df = spark.createDataFrame([(1, "ACTIVE"), (2, "INACTIVE"), (3, "ACTIVE"), (4, "active"), (5, " ACTIVE"), (6, None)], "id int, status string")
    assert sorted(r.id for r in rows.filter_status(df, "status").collect()) == [1, 3, 4]


def test_partition_by_range_buckets(spark):
    scores = [(s,) for s in [15, 28, 32, 45, 50, 53, 57, 58, 59, 59, 61, 67, 72, 75, 81, 89, 90, 94, 99, 0]]
    df = spark.createDataFrame(scores, "p int")
    parts = rows.partition_by_range(df, "p", 10)
    assert sorted(r.p for r in parts[5].collect()) == [50, 53, 57, 58, 59, 59]
    bad = spark.createDataFrame([(100,)], "p int")
    with pytest.raises(Exception):
        rows.partition_by_range(bad, "p", 10)[0].collect()


def test_bucket_by_range_rejects_out_of_range(spark):
    df = spark.createDataFrame([(100,), (None,), (-1,), (99,), (0,)], "p int")
    assert [r[0] for r in df.select(rows.bucket_by_range("p", 10)).collect()] == [-1, -1, -1, 9, 0]


def test_routes_are_disjoint_and_complete(spark):
    data = [(i, random.Random(i).choice(["a", "b", None])) for i in range(200)]
    df = spark.createDataFrame(data, "id int, v string")
    routed = rows.route(df, [("is_a", F.col("v") == "a"), ("is_b", F.col("v") == "b")], "other")
    ids = [r.id for part in routed.values() for r in part.collect()]
    assert sorted(ids) == list(range(200))


def test_parity_cuts_toward_zero(spark):
    df = spark.createDataFrame([(-3.7,), (2.9,), (-2.0,), (0.5,), (-0.5,), (7.0,), (1e300,), (-9007199254740993.0,)], "a double")
    got = [r[0] for r in df.select(rows.parity("a")).collect()]
    assert got == ["odd", "even", "even", "even", "even", "odd", "even", "even"]


def test_conform_fails_on_null_required_field(spark):
    from tributary.schemas import CONTACT

    ok = spark.createDataFrame([("1", "A", None, None)], "id string, name string, email string, age int")
    assert rows.conform(ok, CONTACT).count() == 1
    bad = spark.createDataFrame([(None, "A", "a@x.io", 3)], "id string, name string, email string, age int")
    with pytest.raises(Exception):
        rows.conform(bad, CONTACT).collect()


def test_header_value_takes_last_of_name(spark):
    headers = [
        ([("region", b"north"), ("region", b"south")],),
        ([("other", b"x")],),
        ([],),
    ]
    df = spark.createDataFrame(headers, "headers array<struct<key string, value binary>>")
    out = rows.with_header(df, "region")
    assert [r.region for r in out.collect()] == ["south", "UNKNOWN", "UNKNOWN"]


# --- joins ---------------------------------------------------------------------------------


def test_cogroup_lists_both_sides(spark):
    orders = spark.createDataFrame([("w1", "90"), ("w2", "17"), ("w2", "17"), ("w7", None)], "k string, v string")
    crates = spark.createDataFrame([("w2", "oak"), ("w2", ""), ("w4", "tin"), ("w1", "oak")], "k string, v string")
    out = joins.cogroup({"orders": (orders, "k", "v"), "crates": (crates, "k", "v")})
    got = {r.key: (r.orders, r.crates) for r in out.collect()}
    assert got == {"w1": (["90"], ["oak"]), "w2": (["17", "17"], ["", "oak"]), "w4": ([], ["tin"]), "w7": ([None], [])}


def test_with_scalar_requires_one_row(spark):
    df = spark.createDataFrame([(100.0,), (200.0,), (300.0,)], "price double")
    side = spark.createDataFrame([(0.18,)], "rate double")
    out = joins.with_scalar(df, side, "rate").select((F.col("price") + F.col("price") * F.col("rate")).alias("g"))
    assert [round(r.g, 6) for r in out.collect()] == [118.0, 236.0, 354.0]
    with pytest.raises(ValueError):
        joins.with_scalar(df, side.union(side), "rate")
    with pytest.raises(ValueError):
        joins.with_scalar(df, side.limit(0), "rate")


def test_lookup_defaults_and_threshold_equal_passes(spark):
    """Amounts just below, at and above a limit, a kind without one, a null kind, and keys that differ in case."""
    rows = [(f"{kind}{step}", 7.25 + step, kind) for kind in ("m", "M", None) for step in (-0.25, 0.0, 0.25)]
    df = spark.createDataFrame(rows, "key string, v double, kind string")
    limits = spark.createDataFrame([("m", 7.25)], "kind string, least double")
    names = spark.createDataFrame([("m0.0", "found")], "id string, name string")
    kept = joins.filter_by_threshold(df, limits, "kind", "v", "least")
    named = joins.lookup(kept, names, "key", "id", {"name": "none"})
    got = {r.key: (r.name, r["limit"]) for r in named.collect()}
    others = {key: ("none", 0.0) for key, _, kind in rows if kind != "m"}
    assert got == {"m0.0": ("found", 7.25), "m0.25": ("none", 7.25), **others}


def test_small_lookup_side_is_broadcast_at_run_time(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    dim = spark.createDataFrame([(i, f"n{i}") for i in range(10)], "k long, name string")
    found = joins.lookup(big, dim, "k", "k", {"name": "?"})
    assert len(found.collect()) == 1000
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()


# --- aggregates ------------------------------------------------------------------------------


def test_per_key_stats(spark):
    df = spark.createDataFrame([("north", -7.5), ("north", None), ("north", 40.5), ("south", 0.0)], "k string, v double")
    got = {r.k: (r.n, r.total, r.mean, r.min_amount) for r in agg.summary_stats(df, "v", ["k"]).collect()}
    assert got == {"north": (3, 33.0, 11.0, -7.5), "south": (1, 0.0, 0.0, 0.0)}


def test_sums_keep_tiny_and_huge_amounts(spark):
    df = spark.createDataFrame([("tiny", 1e-11)] * 3 + [("huge", 1e30), ("huge", 2.5)], "k string, v double")
    got = {r.k: r.total for r in agg.summary_stats(df, "v", ["k"]).collect()}
    assert got["tiny"] == pytest.approx(3e-11) and got["huge"] == 1e30


def test_global_stats_on_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    r = agg.summary_stats(df, "v").first()
    assert (r.n, r.total, r.mean, r.min_amount, r.max_amount) == (0, 0.0, None, None, None)


def test_best_row_by_key(spark):
    """Ties go to the smaller id, a null loses to any value, and a null key is a key."""
    rows = [("p", 3, 9), ("p", 1, 9), ("p", 2, 8), ("q", 4, None), ("q", 5, -1), (None, 6, 0)]
    best = agg.best_row_by_key(spark.createDataFrame(rows, "k string, id int, v int"), ["k"], [("v", False), ("id", True)])
    assert {r.k: r.id for r in best.collect()} == {"p": 1, "q": 5, None: 6}


def test_latest_overall_and_per_key(spark):
    """Rows out of order; of two at the same time, the one with the greater id."""
    rows = [(i % 3, i, ts([50, 10, 90, 50, 20, 90, 0][i])) for i in range(7)]
    df = spark.createDataFrame(rows, "k int, id int, t timestamp")
    assert agg.latest(df, "t", ["id"]).first().id == 5
    assert {r.k: r.id for r in agg.latest(df, "t", ["id"], keys=["k"]).collect()} == {0: 3, 1: 4, 2: 5}


def test_distinct_and_quantiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 2, 2, 3, 4, 4, 5, 5]], "v double")
    assert sorted(r.v for r in agg.distinct_rows(df).collect()) == [1, 2, 3, 4, 5]
    q = agg.approx_quantiles(df, "v", 5).orderBy("i").collect()
    assert [r.value for r in q] == [1, 2, 3, 4, 5]


def test_distinct_sketch_exact_when_few_and_bounded_when_many(spark):
    few = spark.createDataFrame([("x", i % 40) for i in range(200)] + [("x", None)], "k string, u long")
    r = agg.distinct_sketch(few, "u", ["k"]).first()
    assert (r.approx, r.exact) == (40.0, 40)
    many = spark.range(50_000).select((F.col("id") % 20_000).alias("u"))
    r = agg.distinct_sketch(many, "u").first()
    assert r.exact == 20_000 and abs(r.approx - 20_000) < 2_000


def test_rows_without_a_time_keep_their_place(spark):
    df = spark.sql("SELECT 1 AS id, TIMESTAMP '2025-06-01 10:20:00' AS t UNION ALL SELECT 2, NULL")
    got = {r.id: r.window_start for r in windows.assign_windows(df, "t", "1 hour").collect()}
    assert len(got) == 2 and got[2] is None and got[1].minute == 0


def test_required_field_is_checked_even_if_unread(spark):
    schema = StructType([StructField("id", StringType(), False), StructField("v", DoubleType())])
    df = spark.createDataFrame([("a", 1.0), (None, 2.0)], "id string, v double")
    with pytest.raises(Exception, match="required field id is null"):
        rows.conform(df, schema).select("v").collect()


def test_long_separator_and_quote_runs_take_linear_time(spark):
    from tributary.plans.customers import quoted_fields

    # Lines made up for the test: a million trailing separators, and a million quotes.
    df = spark.range(1).select(F.expr("concat('a', repeat('é', 1000000))").alias("t"), F.expr("repeat('\"', 1000000)").alias("q"))
    began = time.time()
    row = df.select(F.size(nonword_split("t")).alias("n"), F.size(quoted_fields(F.col("q"))).alias("m")).first()
    assert (row.n, row.m) == (1, 1) and time.time() - began < 20


def test_sample_by_key_is_seeded_and_sized(spark):
    df = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1), ("b", 1)], "k string, v int")
    df = df.withColumn("_row", F.monotonically_increasing_id())
    first = agg.sample_by_key(df, ["k"], 5, 7, F.col("_row")).collect()
    again = agg.sample_by_key(df, ["k"], 5, 7, F.col("_row")).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    counts = {}
    for r in first:
        counts[r.k] = counts.get(r.k, 0) + 1
    assert counts == {"a": 5, "b": 2}


# --- ranking ------------------------------------------------------------------------------


def _brute_positions(data, key_of, order_of):
    groups = {}
    for row in data:
        groups.setdefault(key_of(row), []).append(row)
    out = {}
    for rows_ in groups.values():
        for pos, row in enumerate(sorted(rows_, key=order_of), 1):
            out[row[-1]] = pos
    return out


# --- windows -------------------------------------------------------------------------------


def test_tumbling_and_sliding(spark):
    df = spark.createDataFrame([(ts(s),) for s in [5, 25, 70, 105, 125]], "t timestamp")
    counts = [r.n for r in windows.tumbling_count(df, "t", "1 minute").orderBy("window_start").collect()]
    assert counts == [2, 2, 1]
    minutes = spark.createDataFrame([(ts(60 * m),) for m in range(5)], "t timestamp")
    sliding = windows.sliding_count(minutes, "t", "3 minutes", "1 minute").orderBy("window_start").collect()
    assert [r.n for r in sliding] == [1, 2, 3, 3, 3, 2, 1]
    assert sliding[0].window_start == ts(-120)


def test_window_edge_belongs_to_next_window(spark):
    df = spark.createDataFrame([(ts(0),), (ts(60),)], "t timestamp")
    out = windows.assign_windows(df, "t", "1 minute").collect()
    assert [r.window_start for r in out] == [ts(0), ts(60)]


@pytest.mark.parametrize("impl", ["sessions", "session_count"])
def test_sessions_split_at_exactly_one_gap(spark, impl):
    df = spark.createDataFrame([("u", ts(s)) for s in [0, 10, 20, 30, 70, 85]] + [("v", ts(0)), ("v", ts(30))], "u string, t timestamp")
    fn = getattr(windows, impl)
    got = sorted((r.u, r.session_start, r.session_end, r.n) for r in fn(df, ["u"], "t", 30).collect())
    assert got == [
        ("u", ts(0), ts(60), 4),
        ("u", ts(70), ts(115), 2),
        ("v", ts(0), ts(30), 1),
        ("v", ts(30), ts(60), 1),
    ]


def test_sessions_match_brute_force(spark):
    rnd = random.Random(11)
    data = [("hot" if rnd.random() < 0.5 else f"u{rnd.randint(0, 5)}", rnd.randint(0, 40000)) for _ in range(4000)]
    data += data[:50]
    df = spark.createDataFrame([(u, ts(s)) for u, s in data], "u string, t timestamp")
    got = sorted((r.u, r.session_start, r.session_end, r.n) for r in windows.sessions(df, ["u"], "t", 1800).collect())
    want = []
    by_user = {}
    for u, s in data:
        by_user.setdefault(u, []).append(s)
    for u, times in by_user.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for s in times[1:]:
            if s - last >= 1800:
                want.append((u, ts(start), ts(last + 1800), n))
                start, n = s, 0
            last = s
            n += 1
        want.append((u, ts(start), ts(last + 1800), n))
    assert got == sorted(want)


def test_lengths_count_code_points(spark):
    df = spark.createDataFrame([("😀a",), ("é",)], "s string")
    assert [r[0] for r in df.select(F.length("s")).collect()] == [2, 1]


def test_split_survives_long_separator_runs(spark):
    import time

    line = "-" * 5000 + "a" + "," * 5000 + "b" + "-" * 3000
    df = spark.createDataFrame([(line,)], "s string")
    t0 = time.time()
    out = df.select(nonword_split("s").alias("w"), split_drop_trailing("s").alias("c")).first()
    assert out.w == ["", "a", "b"]
    assert len(out.c) == 5001 and out.c[-1] == "b" + "-" * 3000
    assert time.time() - t0 < 30


def test_lists_keep_nulls(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", None), ("a", 1.0), ("b", None)], "k string, v double")
    got = {r.k: r["values"] for r in agg.group_values(df, ["k"], "v").collect()}
    assert got == {"a": [None, 1.0, 2.0], "b": [None]}
    left = spark.createDataFrame([("a", None), ("a", "x")], "k string, v string")
    right = spark.createDataFrame([("b", "y")], "k string, v string")
    out = {r.key: (r.l, r.r) for r in joins.cogroup({"l": (left, "k", "v"), "r": (right, "k", "v")}).collect()}
    assert out == {"a": ([None, "x"], []), "b": ([], ["y"])}


def test_lookup_unique_check_and_skew_modes(spark):
    import pytest

    dim = spark.createDataFrame([("a", "x"), ("a", "y")], "id string, name string")
    facts = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        joins.lookup(facts, dim, "k", "id", {"name": "?"}, check_unique=True)
    times = spark.createDataFrame([(ts(10), ts(4)), (ts(10), ts(12))], "m timestamp, e timestamp")
    zero = [r.route for r in windows.check_time_skew(times, F.col("m"), F.col("e")).collect()]
    assert zero == ["too_early", "ok"]
    year = [r.route for r in windows.check_time_skew(times, F.col("m"), F.col("e"), 365 * 86400).collect()]
    assert year == ["ok", "ok"]
    assert [r.route for r in windows.check_time_skew(times, F.col("m"), F.col("e"), None).collect()] == ["ok", "ok"]


def test_out_of_range_epochs_give_null_times(spark):
    from tributary.functions.time import from_epoch_millis, from_epoch_seconds

    df = spark.createDataFrame([(1717200000,), (1700000000000000,), (-9223372036854775807,)], "s long")
    flags = df.select(from_epoch_seconds("s").isNull().alias("s_null"), from_epoch_millis("s").isNull().alias("ms_null"))
    assert [tuple(r) for r in flags.collect()] == [(False, False), (True, False), (True, True)]
    assert df.select(from_epoch_seconds("s")).first()[0] == dt.datetime(2024, 6, 1)
