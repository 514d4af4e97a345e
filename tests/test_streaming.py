"""Streaming jobs fed several files, stopped and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tributary.functions.messages import parse_ledger_messages
from tributary.plans import account_streams, accounts, messages
from tributary.schemas import MESSAGE
from tributary.streaming.runner import SEEN, emitted_windows, latest_rows, read_batches, read_result, start, start_windows
from tributary.streaming.stateful import BUCKETS, stream_running_history, stream_running_total


def _staged(spark, df, order_col, parts):
    """Write ``df`` as ``parts`` stage folders in ``order_col`` order."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"stage{p}"))
    return folder


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.001")


def _stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(os.path.join(folder, "input"))


def _feed(folder, stage):
    os.makedirs(os.path.join(folder, "input"), exist_ok=True)
    os.rename(os.path.join(folder, f"stage{stage}"), os.path.join(folder, "input", f"stage{stage}"))


def test_running_total_survives_restart(spark, sf):
    txns = spark.read.parquet(os.path.join(sf, "account_txns.parquet"))
    folder = _staged(spark, txns, "timestamp", 3)
    work = tempfile.mkdtemp(prefix="stream-run-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def build():
        s = _stream_of(spark, folder, txns.schema).withColumn("event_time", F.timestamp_millis("timestamp"))
        return stream_running_total(s, "accountId", "transactionId", "amount", "event_time")

    for stage in (1, 2, 3):
        _feed(folder, stage)
        q = start(build(), out, ckpt, "append")
        q.awaitTermination()
        assert q.exception() is None
    got = read_result(spark, out)
    want = accounts.running_total_per_window_job(spark, sf)
    assert_same_rows(got, [r.asDict() for r in want.collect()])


def test_running_history_survives_restart(spark, sf):
    txns = spark.read.parquet(os.path.join(sf, "account_txns.parquet"))
    folder = _staged(spark, txns, "timestamp", 2)
    work = tempfile.mkdtemp(prefix="stream-run-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def build():
        s = _stream_of(spark, folder, txns.schema).withColumn("event_time", F.timestamp_millis("timestamp"))
        return stream_running_history(s, "accountId", "transactionId", "event_time")

    for stage in (1, 2):
        _feed(folder, stage)
        q = start(build(), out, ckpt, "append")
        q.awaitTermination()
    got = read_result(spark, out)
    want = accounts.running_history_per_window_job(spark, sf)
    assert_same_rows(got, [r.asDict() for r in want.collect()])


@pytest.mark.parametrize(
    "job, batch",
    [
        (messages.ledger_counts_per_window_job, lambda m: messages.counts_per_window(parse_ledger_messages(m))),
        (messages.ledger_type_counts_per_window_job, lambda m: messages.counts_per_window(parse_ledger_messages(m), ["type"])),
        (messages.account_outflow_per_window_job, lambda m: messages.outflow_per_window(parse_ledger_messages(m))),
        (messages.region_counts_per_window_job, messages.region_counts),
        (messages.ledger_counts_with_lateness_job, lambda m: messages.counts_with_lateness(parse_ledger_messages(m))),
    ],
)
def test_windows_count_late_messages_once_over_restarts(spark, sf, job, batch):
    msgs = spark.read.parquet(os.path.join(sf, "ledger_messages.parquet"))
    folder = _staged(spark, msgs, "timestamp", 3)
    work = tempfile.mkdtemp(prefix="stream-run-")
    # The newest messages come first, and the last run has nothing new.
    for stage in (3, 1, 2, None):
        if stage:
            _feed(folder, stage)
        got = job(spark, sf, source=_stream_of(spark, folder, msgs.schema), folder=work)
    want = [r.asDict() for r in batch(msgs).collect()]
    assert_same_rows(got, want)
    # Given out are all windows that have ended by the newest message, with their latest totals.
    newest = parse_ledger_messages(msgs).where("error IS NULL").agg(F.max("message_time")).first()[0]
    ended = [r.asDict() for r in batch(msgs).where(F.col("window_end") <= F.lit(newest)).collect()]
    keys = [c for c in ("window_start", "type", "from_account", "region") if c in got.columns]
    assert_same_rows(latest_rows(emitted_windows(spark, work), keys), ended)


def test_windows_are_given_out_once_they_have_ended(spark):
    """A query that keeps running: messages at seconds 3 and 9, then 16, then 40, then a late one at 5."""
    start_time = dt.datetime(2025, 6, 1, 12, 0, 0)
    source, work = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="live-run-")
    stream = spark.readStream.schema(MESSAGE).option("recursiveFileLookup", "true").parquet(source)
    totals = messages.region_counts(stream, [F.max("message_time").alias(SEEN)])
    query = start_windows(totals, ["window_start", "window_end", "region"], work, {"processingTime": "0 seconds"})
    try:
        seen = []
        for number, seconds in enumerate([[3, 9], [16], [40], [5]]):
            rows = [("t", 0, 10 * number + i, start_time + dt.timedelta(seconds=s), None, b"", []) for i, s in enumerate(seconds)]
            spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(os.path.join(source, f"part{number}"))
            query.processAllAvailable()
            seen.append(sorted(((r.window_start - start_time).seconds, r.n) for r in emitted_windows(spark, work).collect()))
    finally:
        query.stop()
    assert seen == [[], [(0, 2)], [(0, 2), (15, 1)], [(0, 2), (0, 3), (15, 1)]]


def test_lateness_is_judged_by_arrival(spark):
    """Made-up messages for the window 12:00 to 12:01, arriving around its end and a minute later."""
    end = dt.datetime(2025, 6, 1, 12, 1, 0)
    body = b'{"id":"x","toAccount":"A","amount":1,"timestamp":"2025-06-01 12:00:30","type":"DEPOSIT"}'
    arrivals = [-30.0, -0.000001, 0.0, 59.999999, 60.0, 4000.0]
    rows = [("t", 0, i, end + dt.timedelta(seconds=s), None, body, []) for i, s in enumerate(arrivals)]
    row = messages.counts_with_lateness(parse_ledger_messages(spark.createDataFrame(rows, MESSAGE))).first()
    assert (row.window_end, row.n_on_time, row.n_late, row.n_too_late, row.n) == (end, 2, 2, 2, 4)


def test_ingest_adds_each_message_once(spark, sf):
    """Batches of one file, a stop after the first two, and a run from the start into the same table."""
    msgs = spark.read.parquet(os.path.join(sf, "ledger_messages.parquet"))
    folder, work = _staged(spark, msgs, "offset", 3), tempfile.mkdtemp(prefix="ingest-")
    table = f"ingested_{uuid.uuid4().hex}"

    def run(name):
        stream = spark.readStream.schema(msgs.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1)
        source = stream.parquet(os.path.join(folder, "input"))
        return messages.ledger_topic_ingest_job(spark, sf, source=source, table=table, folder=os.path.join(work, name))

    _feed(folder, 3)
    _feed(folder, 1)
    run("first")
    _feed(folder, 2)
    want = parse_ledger_messages(msgs.dropDuplicates(["topic", "key", "value", "headers"])).where("error IS NULL")
    want = [r.asDict() for r in want.withColumn("event_date", F.to_date("event_time")).select(messages.TRANSACTION_COLUMNS).collect()]
    for name in ("first", "first", "again"):
        assert_same_rows(run(name), want)
    rejects = read_batches(spark, os.path.join(work, "first", "rejects"))
    assert rejects.count() == parse_ledger_messages(msgs).where("error IS NOT NULL").count() > 0
    days = [f for f in os.listdir(os.path.join(work, "first", "table")) if f.startswith("event_date=")]
    assert len(days) == len({r["event_date"] for r in want})


def test_busy_account_is_spread_over_buckets(spark):
    """One account in 600 windows: its rows take many states, and few rows share one."""
    rows = spark.range(600).select(F.lit("busy").alias("a"), F.timestamp_seconds(F.col("id") * 60).alias("t"))
    buckets = rows.select(F.pmod(F.xxhash64("a", F.unix_millis("t") + 60_000), F.lit(BUCKETS)).alias("b")).groupBy("b").count()
    assert buckets.count() > BUCKETS / 2 and buckets.agg(F.max("count")).first()[0] < 15


def test_longest_word_stream_equals_batch(spark, sf):
    got = account_streams.longest_word_so_far_job(spark, sf).collect()
    lines = spark.read.parquet(os.path.join(sf, "prose_files.parquet"))
    want = account_streams.longest_word(lines).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_hourly_counts_stream_counts_late_rows(spark, sf):
    from tributary.operators.windows import tumbling_count
    from tributary.plans import activity

    events = spark.read.parquet(os.path.join(sf, "user_events.parquet"))
    # Arrival order is table order; split it into three files fed one by one.
    ordered = events.withColumn("_pos", F.monotonically_increasing_id())
    folder = _staged(spark, ordered, "_pos", 3)
    work = tempfile.mkdtemp(prefix="stream-run-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def build():
        s = _stream_of(spark, folder, ordered.schema).withColumn("event_time", F.timestamp_seconds("timestamp"))
        return tumbling_count(s.withWatermark("event_time", "3 hours"), "event_time", "1 hour")

    for stage in (1, 2, 3):
        _feed(folder, stage)
        q = start(build(), out, ckpt, "update")
        q.awaitTermination()
        assert q.exception() is None
    got = read_result(spark, out, "update", ["window_start"])
    want = activity.hourly_event_counts_job(spark, sf)
    assert_same_rows(got, [r.asDict() for r in want.collect()])


def test_stream_sessions_equal_batch_sessions(spark, sf):
    from tributary.operators.windows import session_count, sessions

    events = spark.read.parquet(os.path.join(sf, "user_events.parquet")).select("userId", "timestamp")
    work = tempfile.mkdtemp(prefix="sessions-")
    src = os.path.join(work, "input")
    events.coalesce(1).write.parquet(os.path.join(src, "b0"))
    # A marker event far past the data closes every open session; it is removed from the output.
    marker_user = -1
    last = events.agg(F.max("timestamp")).first()[0]
    spark.createDataFrame([(marker_user, last + 10 * 86400)], events.schema).write.parquet(os.path.join(src, "b1"))

    stream = spark.readStream.schema(events.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(src)
    timed = stream.withColumn("event_time", F.timestamp_seconds("timestamp")).withWatermark("event_time", "0 seconds")
    q = start(session_count(timed, ["userId"], "event_time", 1800), os.path.join(work, "out"), os.path.join(work, "ckpt"), "append")
    q.awaitTermination()
    assert q.exception() is None
    got = read_result(spark, os.path.join(work, "out")).filter(F.col("userId") != marker_user)
    want = sessions(events.withColumn("event_time", F.timestamp_seconds("timestamp")), ["userId"], "event_time", 1800)
    assert_same_rows(got.select("userId", "session_start", "session_end", "n"), [r.asDict() for r in want.collect()])
