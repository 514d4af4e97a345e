"""Properties over generated inputs: routes, batch and sample sizes, and a
combine that does not depend on partitioning."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators import aggregates as agg
from tributary.operators.custom import combine_with
from tributary.plans.customers import route_customers

FIELD = st.sampled_from(["", " ", "1", "Ann", "a@b.io", "INACTIVE", "inactive", "ACTIVE", "x,y"])
LINE = st.lists(FIELD, min_size=0, max_size=8).map(",".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=40))
def test_routes_are_disjoint_and_complete(spark, lines):
    rows = [("f", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    routed = route_customers(df).select("line_no", "route").collect()
    assert sorted(r.line_no for r in routed) == [i + 1 for i, line in enumerate(lines) if line.lower() != "customer_id,first_name,last_name,email,country,status"]
    assert all(r.route in ("valid", "invalid", "inactive") for r in routed)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sampled_from("abcd"), min_size=1, max_size=60), st.integers(1, 6))
def test_sample_sizes_hold(spark, keys, n):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v int")
    out = agg.sample_by_key(df, ["k"], n, 3, F.col("v")).collect()
    for k in set(keys):
        assert sum(1 for r in out if r.k == k) == min(n, keys.count(k))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.text(max_size=8)), min_size=1, max_size=50), st.integers(1, 5))
def test_combine_does_not_depend_on_partitioning(spark, msgs, parts):
    df = spark.createDataFrame(msgs, "user string, text string")

    def partial(pdf):
        return pdf.assign(chars=pdf["text"].str.len()).groupby("user", as_index=False)["chars"].sum()

    def merge(pdf):
        return pd.DataFrame({"user": [pdf["user"].iloc[0]], "chars": [int(pdf["chars"].sum())]})

    one = combine_with(df.repartition(1), ["user"], partial, merge, "user string, chars long", "user string, chars long")
    many = combine_with(df.repartition(parts), ["user"], partial, merge, "user string, chars long", "user string, chars long")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    assert dict(map(tuple, one.collect())) == {u: sum(len(t) for uu, t in msgs if uu == u) for u in {u for u, _ in msgs}}
