"""Late rows on a stream: dropped with zero lateness, admitted with lateness."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tributary.streaming.lateness import count_allowing_late, count_dropping_late, top_k_per_window
from tributary.streaming.runner import read_result, start

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _feed_and_run(spark, build, mode, keys=None):
    """Three micro-batches: seconds 10 and 20; a marker at 60; a late row at 40."""
    work = tempfile.mkdtemp(prefix="late-")
    src, out, ckpt = (os.path.join(work, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    for i, secs in enumerate([[10, 20], [60], [40]]):
        rows = [(T0 + dt.timedelta(seconds=s),) for s in secs]
        spark.createDataFrame(rows, "t timestamp").coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
        stream = spark.readStream.schema("t timestamp").option("recursiveFileLookup", "true").parquet(src)
        q = start(build(stream), out, ckpt, mode)
        q.awaitTermination()
        assert q.exception() is None
    return read_result(spark, out, mode, keys)


def test_zero_lateness_drops_the_late_row(spark):
    got = _feed_and_run(spark, lambda s: count_dropping_late(s, "t", "1 minute"), "append")
    first = [r.n for r in got.collect() if r.window_start == T0]
    assert first == [2]


def test_lateness_admits_the_late_row(spark):
    got = _feed_and_run(spark, lambda s: count_allowing_late(s, "t", "1 minute", "1 minute"), "update", ["window_start"])
    first = [r.n for r in got.collect() if r.window_start == T0]
    assert first == [3]


def test_top_k_per_window_ascending(spark):
    words = ["apple"] * 4 + ["banana"] * 5 + ["orange"] * 3 + ["kiwi"] * 6
    df = spark.createDataFrame([(T0, w) for w in words], "t timestamp, item string")
    counts = df.groupBy(F.window("t", "15 seconds")["start"].alias("window_start"), "item").agg(F.count("*").alias("n"))
    top = top_k_per_window(counts, 3, ascending=True).first().top
    assert [(t["item"], t["n"]) for t in top] == [("orange", 3), ("apple", 4), ("banana", 5)]


def test_decode_error_modes(spark):
    from tributary.functions.messages import parse_ledger_messages

    # Made-up topic messages for the test: one valid payload, one truncated.
    good = b'{"id":"x","fromAccount":"A","toAccount":null,"amount":"12.50","timestamp":"2025-06-01 12:00:01","type":"FEE"}'
    cut = '{"id":"é'.encode()[:-1]
    rows = [
        ("t", 0, 0, T0, None, good, [("region", b"east")]),
        ("t", 0, 1, T0, None, b'{"id":', [("region", b"\xff")]),
        ("t", 0, 2, T0, None, cut, []),
    ]
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary, headers array<struct<key:string,value:binary>>"
    df = spark.createDataFrame(rows, schema)
    routed = {r.offset: r for r in parse_ledger_messages(df).collect()}
    assert routed[0].error is None and routed[0].amount == 12.5 and routed[0].event_time.hour == 12
    assert routed[1].error == "not a JSON object" and routed[1].amount is None
    assert routed[2].error == "not a JSON object"
    assert (routed[0].region, routed[1].region, routed[2].region) == ("east", "\ufffd", "UNKNOWN")
    assert "error" not in parse_ledger_messages(df, "null").columns
    import pytest

    with pytest.raises(Exception):
        parse_ledger_messages(df, "fail").collect()


def test_payload_rules(spark):
    from tributary.functions.messages import parse_ledger_messages

    # Made-up payloads for the test, one per rule.
    bodies = {
        0: '{"id":"a","fromAccount":"A","toAccount":"","amount":"10","timestamp":"2025-06-01 12:30:00","type":"WITHDRAWAL"}',
        1: '{"id":"b","fromAccount":"A","amount":5,"timestamp":"2025-06-01 00:00:00","type":"FEE","memo":"x"}',
        2: '{"id":"c","fromAccount":"A","amount":5,"timestamp":"2025-06-01T00:00:00Z","type":"FEE"}',
        3: '{"id":"d","fromAccount":"A","amount":5,"timestamp":"2025-06-01 00:00:00","type":"fee"}',
        4: '{"id":"e","fromAccount":"A","amount":"1e3","timestamp":"2025-06-01 00:00:00","type":"FEE"}',
        5: '{"id":"f","toAccount":"B","amount":1e3,"timestamp":"2025-06-01 00:00:00","type":"DEPOSIT"}',
    }
    rows = [("t", 0, k, T0, None, v.encode(), []) for k, v in bodies.items()]
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary, headers array<struct<key:string,value:binary>>"
    out = {r.offset: r for r in parse_ledger_messages(spark.createDataFrame(rows, schema)).collect()}
    assert out[0].error is None and out[0].amount == 10.0 and out[0].to_account == "" and out[0].event_time.hour == 12
    assert out[1].error == "unknown field"
    assert out[2].error == "bad timestamp"
    assert out[3].error == "bad type"
    assert out[4].error == "bad amount"
    assert out[5].error is None and out[5].amount == 1000.0 and out[5].from_account is None
