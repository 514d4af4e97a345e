"""Ledger topic jobs: decode, window counts and sums, header counts,
forwarding, time-skew checks, de-duplication and latest per account.

Input table ``ledger_messages`` has the message shape (topic, partition,
offset, timestamp, key, value, headers).  The windowed jobs are Structured
Streaming queries: the same DataFrame code runs on a topic stream (Kafka) or
on the table read as a file stream, with checkpoints for exactly-once
restarts.  Windows are 15 seconds on the message time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.messages import parse_ledger_messages
from tributary.functions.text import utf8_text_lenient
from tributary.operators.aggregates import best_row_by_key
from tributary.operators.rows import header_value
from tributary.operators.windows import check_time_skew, tumbling_agg
from tributary.session import output_dir
from tributary.sources.topics import message_columns, write_topic_stream
from tributary.sources.tables import append_table
from tributary.streaming.runner import SEEN, finish, new_run_id, run_windows, write_batch
from tributary.tables import read_table, read_table_stream

WINDOW = "15 seconds"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_messages")


def messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "ledger_messages")


def valid_transactions(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error").isNull())


def parse_ledger_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every message; invalid ones go with their error to a reject output."""
    parsed = parse_ledger_messages(messages(spark, tables_dir))
    path = output_dir(spark, "parse_ledger_messages")
    outcome = F.when(F.col("error").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    parsed.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).drop("outcome")


# --- windowed counts (streaming) -------------------------------------------------------


def counts_per_window(parsed: DataFrame, keys: list[str] | None = None, more: Sequence[Column] = ()) -> DataFrame:
    """Valid transactions per 15-second message-time window (and key)."""
    return tumbling_agg(valid_transactions(parsed), "message_time", WINDOW, keys, [F.count(F.lit(1)).alias("n"), *more])


def outflow_per_window(parsed: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Sum and count of amounts per source account per window (null source dropped)."""
    df = valid_transactions(parsed).filter(F.col("from_account").isNotNull())
    aggs = [F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"), *more]
    return tumbling_agg(df, "message_time", WINDOW, ["from_account"], aggs)


def region_counts(messages_df: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Messages per ``region`` header per window; payloads are not parsed."""
    df = messages_df.select(
        F.col("timestamp").alias("message_time"),
        F.coalesce(header_value("headers", "region"), F.lit("UNKNOWN")).alias("region"),
    )
    return tumbling_agg(df, "message_time", WINDOW, ["region"], [F.count(F.lit(1)).alias("n"), *more])


def counts_with_lateness(parsed: DataFrame, size: str = "1 minute", allowed: str = "1 minute", more: Sequence[Column] = ()) -> DataFrame:
    """Valid transactions per payload-time window, by when their message arrived.

    On time is before the window's end, late is less than ``allowed`` after it,
    and all others are too late for the final count ``n``.
    """
    df = valid_transactions(parsed).withColumn("_end", F.window("event_time", size)["end"])
    arrived, last = F.col("message_time"), F.col("_end") + F.expr(f"INTERVAL {allowed}")
    counts = [
        F.count(F.when(arrived < F.col("_end"), 1)).alias("n_on_time"),
        F.count(F.when((arrived >= F.col("_end")) & (arrived < last), 1)).alias("n_late"),
        F.count(F.when(arrived >= last, 1)).alias("n_too_late"),
        F.count(F.when(arrived < last, 1)).alias("n"),
    ]
    return tumbling_agg(df, "event_time", size, None, [*counts, *more])


# The windowed jobs keep the totals of all windows in the query's state, so a message
# counts however late it arrives.  They read the table as a stream, or ``source``, any
# stream of messages; runs with the same ``folder`` go on from each other.  What has been
# given out so far is in ``runner.emitted_windows(spark, folder)``: windows that have ended.


def _arrived() -> list[Column]:
    return [F.max("message_time").alias(SEEN)]


def _windowed(spark, tables_dir, job, count, keys, source, folder, trigger):
    stream = messages_stream(spark, tables_dir) if source is None else source
    return run_windows(count(stream), job, ["window_start", "window_end", *keys], folder, trigger)


def ledger_counts_per_window_job(spark: SparkSession, tables_dir: str, source=None, folder=None, trigger=None) -> DataFrame:
    """Stream: valid transactions per 15-second message-time window."""
    count = lambda stream: counts_per_window(parse_ledger_messages(stream), more=_arrived())
    return _windowed(spark, tables_dir, "ledger_counts_per_window", count, [], source, folder, trigger)


def ledger_type_counts_per_window_job(spark: SparkSession, tables_dir: str, source=None, folder=None, trigger=None) -> DataFrame:
    """Stream: valid transactions per 15-second window and type."""
    count = lambda stream: counts_per_window(parse_ledger_messages(stream), ["type"], _arrived())
    return _windowed(spark, tables_dir, "ledger_type_counts_per_window", count, ["type"], source, folder, trigger)


def account_outflow_per_window_job(spark: SparkSession, tables_dir: str, source=None, folder=None, trigger=None) -> DataFrame:
    """Stream: outgoing total and count per source account and 15-second window."""
    count = lambda stream: outflow_per_window(parse_ledger_messages(stream), _arrived())
    return _windowed(spark, tables_dir, "account_outflow_per_window", count, ["from_account"], source, folder, trigger)


def region_counts_per_window_job(spark: SparkSession, tables_dir: str, source=None, folder=None, trigger=None) -> DataFrame:
    """Stream: messages per region header and 15-second window."""
    count = lambda stream: region_counts(stream, _arrived())
    return _windowed(spark, tables_dir, "region_counts_per_window", count, ["region"], source, folder, trigger)


def ledger_counts_with_lateness_job(spark: SparkSession, tables_dir: str, source=None, folder=None, trigger=None) -> DataFrame:
    """Stream: valid transactions per one-minute payload-time window: on time, up to a minute late, and too late."""
    count = lambda stream: counts_with_lateness(parse_ledger_messages(stream), more=_arrived())
    return _windowed(spark, tables_dir, "ledger_counts_with_lateness", count, [], source, folder, trigger)


# --- a table of all transactions, each once ------------------------------------------------

TRANSACTION_COLUMNS = ["id", "from_account", "to_account", "amount", "event_time", "type", "region", "event_date"]


def message_digest() -> Column:
    """A digest of topic, key, value and headers: equal only for copies of one message."""
    shown = lambda c: F.coalesce(F.hex(c), F.lit("-"))
    headers = F.transform("headers", lambda h: F.concat_ws(":", shown(h["key"]), shown(h["value"])))
    return F.sha2(F.concat_ws("|", shown("topic"), shown("key"), shown("value"), F.coalesce(F.array_join(headers, ","), F.lit("-"))), 256)


def add_new_transactions(batch: DataFrame, table: str, path: str | None = None) -> None:
    """Append the batch's transactions to ``table``, partitioned by day, leaving out those it holds.

    Copies of a message have the same payload and so belong to the same day: only
    the digests of the days in the batch are read.
    """
    rows = batch.withColumn("event_date", F.to_date("event_time")).dropDuplicates(["event_date", "digest"])
    rows = rows.select(*TRANSACTION_COLUMNS, "digest")
    spark = batch.sparkSession
    if spark.catalog.tableExists(table):
        days = [r[0] for r in batch.select(F.to_date("event_time")).distinct().collect()]
        held = spark.table(table).where(F.col("event_date").isin(days)).select("event_date", "digest")
        rows = rows.join(held, ["event_date", "digest"], "left_anti").select(*TRANSACTION_COLUMNS, "digest")
    append_table(rows.hint("rebalance", "event_date"), table, path=path, partition_by=["event_date"])


def ledger_topic_ingest_job(
    spark: SparkSession, tables_dir: str, source: DataFrame | None = None, table: str | None = None, folder: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Stream: take a ledger topic into a table partitioned by day, each valid message once.

    ``source`` is any stream of messages, ``table`` the catalog table to add to (a
    new one by default).  Invalid messages go with their error to ``rejects`` under
    ``folder``; a later run with the same ``folder`` goes on from its checkpoint.
    No message is added twice, however far apart its copies arrive, also when a run is
    repeated from the start: each batch is compared with what the table holds.
    """
    stream = messages_stream(spark, tables_dir) if source is None else source
    folder = folder or output_dir(spark, "ledger_topic_ingest")
    table = table or f"ledger_transactions_{uuid.uuid4().hex}"
    run_id = new_run_id()

    def add(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_ledger_messages(batch.withColumn("digest", message_digest()), keep=["digest"]).persist()
        try:
            add_new_transactions(valid_transactions(parsed), table, f"{folder}/table")
            rejected = parsed.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "message_time", "error")
            write_batch(rejected, f"{folder}/rejects", batch_id, run_id)
        finally:
            parsed.unpersist()

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{folder}/checkpoint")
    finish(writer.trigger(**(trigger or {"availableNow": True})).start())
    return spark.table(table).select(*TRANSACTION_COLUMNS)


# --- forwarding -------------------------------------------------------------------------


def high_value_json(parsed: DataFrame, messages_df: DataFrame | None = None, limit: float = 1000.0) -> DataFrame:
    """Valid transactions with amount > ``limit`` as outgoing JSON messages.

    The value has all six fields with nulls written as null and the time as
    epoch milliseconds; the key is the constant text ``key``.
    """
    df = valid_transactions(parsed).filter(F.col("amount") > limit)
    event_ms = F.unix_millis("event_time")
    value = F.to_json(
        F.struct(
            F.col("id"),
            F.col("from_account").alias("fromAccount"),
            F.col("to_account").alias("toAccount"),
            F.col("amount"),
            event_ms.alias("timestamp"),
            F.col("type"),
        ),
        {"ignoreNullFields": "false"},
    )
    return df.select(
        "partition",
        "offset",
        F.lit("key").alias("key"),
        "id",
        "from_account",
        "to_account",
        "amount",
        event_ms.alias("event_ms"),
        "type",
        value.alias("value"),
    )


def forward_high_value_json_job(
    spark: SparkSession, tables_dir: str, limit: float = 1000.0, source=None, folder: str | None = None
) -> DataFrame:
    """Stream: republish high-value transactions to the high-value topic, here a
    topic folder, and return what it holds.

    The source position travels as message headers.  A later run with the same
    ``folder`` resumes from its checkpoint.
    """
    stream = messages_stream(spark, tables_dir) if source is None else source
    rows = high_value_json(parse_ledger_messages(stream), limit=limit)
    position = F.array(
        *[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in ("partition", "offset")]
    )
    folder = folder or output_dir(spark, "forward_high_value_json")
    out = rows.select(*message_columns(F.col("key"), F.col("value"), position))
    finish(write_topic_stream(out, f"{folder}/checkpoint", topic="high-value", path=f"{folder}/topic", trigger={"availableNow": True}))
    sent = spark.read.schema("key binary, value binary, headers array<struct<key:string,value:binary>>").parquet(f"{folder}/topic")
    fields = "id string, fromAccount string, toAccount string, amount double, timestamp long, type string"
    read = sent.withColumn("v", F.from_json(F.col("value").cast("string"), fields))
    return read.select(
        header_value("headers", "partition").cast("int").alias("partition"),
        header_value("headers", "offset").cast("long").alias("offset"),
        F.col("key").cast("string").alias("key"),
        "v.id",
        F.col("v.fromAccount").alias("from_account"),
        F.col("v.toAccount").alias("to_account"),
        "v.amount",
        F.col("v.timestamp").alias("event_ms"),
        "v.type",
    )


# --- skew, de-duplication, latest ---------------------------------------------------------


def message_time_skew_check_job(spark: SparkSession, tables_dir: str, max_skew_seconds: int = 0) -> DataFrame:
    """Event time from the payload may not be earlier than the message time
    (truncated to the second) by more than the allowed skew; rejected
    messages go to their own output."""
    parsed = valid_transactions(parse_ledger_messages(messages(spark, tables_dir)))
    checked = check_time_skew(parsed, F.col("message_time"), F.col("event_time"), max_skew_seconds)
    out = checked.select("partition", "offset", "event_time", "lag_seconds", "route")
    path = output_dir(spark, "message_time_skew_check")
    out.write.partitionBy("route").parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "event_time", "lag_seconds", "route")


def distinct_ledger_messages(messages_df: DataFrame) -> DataFrame:
    """One row per group of byte-identical re-deliveries (topic, key, value,
    headers), keeping the earliest (partition, offset), with the group size."""
    first = F.min_by(
        F.struct("partition", "offset", "timestamp"), F.struct("partition", "offset")
    )
    grouped = messages_df.groupBy("topic", "key", "value", "headers").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("n_copies")
    )
    return grouped.select(
        "topic",
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        F.col("_first.timestamp").alias("timestamp"),
        utf8_text_lenient(F.col("value")).alias("value"),
        "n_copies",
    )


def distinct_ledger_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of re-delivered copies: the first delivery and the copy count."""
    return distinct_ledger_messages(messages(spark, tables_dir))


def latest_transaction_per_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source account: the valid transaction with the latest payload time."""
    parsed = valid_transactions(parse_ledger_messages(messages(spark, tables_dir))).filter(F.col("from_account").isNotNull())
    order = [("event_time", False), ("message_time", False), ("partition", False), ("offset", False)]
    best = best_row_by_key(parsed, ["from_account"], order)
    return best.select("from_account", "partition", "offset", "id", "event_time", "amount", "type")


# --- daily net flow per account -----------------------------------------------------------


def daily_net_flow(messages_df: DataFrame) -> DataFrame:
    """Money in and out per account and UTC day of the payload event time.

    Re-delivered copies (byte-identical topic, key, value and headers) count
    once; a transfer counts for both accounts.  Aggregated with map-side
    combining, so busy accounts are pre-summed in every task.
    """
    unique = messages_df.dropDuplicates(["topic", "key", "value", "headers"])
    valid = valid_transactions(parse_ledger_messages(unique))
    legs = F.array(
        F.struct(F.col("to_account").alias("account"), F.lit(True).alias("incoming")),
        F.struct(F.col("from_account").alias("account"), F.lit(False).alias("incoming")),
    )
    flows = valid.select(F.date_trunc("day", "event_time").alias("window_start"), "amount", F.inline(legs))
    flows = flows.filter(F.col("account").isNotNull())
    out = flows.groupBy("window_start", "account").agg(
        F.coalesce(F.sum(F.when(F.col("incoming"), F.col("amount"))), F.lit(0.0)).alias("inflow"),
        F.coalesce(F.sum(F.when(~F.col("incoming"), F.col("amount"))), F.lit(0.0)).alias("outflow"),
        F.count(F.when(F.col("incoming"), 1)).alias("n_in"),
        F.count(F.when(~F.col("incoming"), 1)).alias("n_out"),
    )
    return out.select("window_start", "account", "inflow", "outflow", (F.col("inflow") - F.col("outflow")).alias("net"), "n_in", "n_out")


def ledger_daily_net_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day: money in, money out and net from the topic, copies once."""
    return daily_net_flow(messages(spark, tables_dir))


# --- lateness profile ---------------------------------------------------------------------

# Lateness buckets (message time minus payload event time), for choosing a
# watermark delay: upper bounds in milliseconds, in order.
LATENESS_BUCKETS = [
    ("early", 0),
    ("0-2s", 2_000),
    ("2-60s", 60_000),
    ("1-60min", 3_600_000),
    ("1-6h", 21_600_000),
]
LATENESS_LAST_BUCKET = ">=6h"


def lateness_profile(parsed: DataFrame) -> DataFrame:
    """Valid messages per lateness bucket, with their share and the largest
    lag seen.  Aggregated with map-side combining; the share is computed over
    the handful of bucket rows."""
    lag = F.unix_millis("message_time") - F.unix_millis("event_time")
    bucket = None
    for name, upper in LATENESS_BUCKETS:
        bucket = F.when(lag < upper, F.lit(name)) if bucket is None else bucket.when(lag < upper, F.lit(name))
    bucket = bucket.otherwise(F.lit(LATENESS_LAST_BUCKET))
    counts = (
        valid_transactions(parsed)
        .select(bucket.alias("bucket"), (lag / 1000.0).alias("lag_seconds"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.max("lag_seconds").alias("max_lag_seconds"))
    )
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("bucket", "n", (F.col("n") / total).alias("share"), "max_lag_seconds")


def message_lateness_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages per lateness bucket, with share and largest lag."""
    return lateness_profile(parse_ledger_messages(messages(spark, tables_dir)))


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

_DECODED = r"""
WITH m AS (SELECT *, decode(value) AS txt FROM ledger_messages),
v AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS vt FROM m),
j AS (SELECT * EXCLUDE (vt), CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS jt FROM v),
k AS (
  SELECT *, jt IS NOT NULL AS is_obj,
    json_type(jt, '$.amount') AS amount_kind,
    json_extract_string(jt, '$.amount') AS amount_text,
    CASE WHEN json_type(jt, '$.type') = 'VARCHAR' THEN json_extract_string(jt, '$.type') END AS typ,
    CASE WHEN json_type(jt, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jt, '$.timestamp') END AS ts_text
  FROM j),
d AS (
  SELECT *,
    CASE WHEN amount_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN amount_text::DOUBLE
         WHEN amount_kind = 'VARCHAR' AND regexp_full_match(amount_text, '-?\d+(\.\d+)?') THEN amount_text::DOUBLE END AS amt,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS evt
  FROM k),
e AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'not a JSON object'
         WHEN NOT list_bool_and(list_transform(json_keys(jt), lambda x: x IN ('id', 'fromAccount', 'toAccount', 'amount', 'timestamp', 'type'))) THEN 'unknown field'
         WHEN typ IS NULL OR typ NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'FEE', 'INTEREST') THEN 'bad type'
         WHEN amt IS NULL THEN 'bad amount'
         WHEN evt IS NULL THEN 'bad timestamp' END AS error
  FROM d),
parsed AS (
  SELECT topic, partition, "offset", timezone('UTC', timestamp) AS message_time,
    CASE WHEN error IS NULL THEN json_extract_string(jt, '$.id') END AS id,
    CASE WHEN error IS NULL THEN json_extract_string(jt, '$.fromAccount') END AS from_account,
    CASE WHEN error IS NULL THEN json_extract_string(jt, '$.toAccount') END AS to_account,
    CASE WHEN error IS NULL THEN amt END AS amount,
    CASE WHEN error IS NULL THEN evt END AS event_time,
    CASE WHEN error IS NULL THEN typ END AS type,
    COALESCE(decode(list_filter(headers, lambda h: h.key = 'region')[-1].value), 'UNKNOWN') AS region,
    error
  FROM e)
"""

PARSED_MESSAGES_CHECK_SQL = _DECODED + "SELECT * FROM parsed"

_WINDOW_15S = "timezone('UTC', to_timestamp(floor(epoch(message_time) / 15) * 15))"

COUNTS_PER_15S_CHECK_SQL = _DECODED + f"""
SELECT {_WINDOW_15S} AS window_start, {_WINDOW_15S} + INTERVAL 15 SECOND AS window_end, COUNT(*)::BIGINT AS n
FROM parsed WHERE error IS NULL GROUP BY 1, 2
"""

TYPE_COUNTS_PER_15S_CHECK_SQL = _DECODED + f"""
SELECT {_WINDOW_15S} AS window_start, {_WINDOW_15S} + INTERVAL 15 SECOND AS window_end, type, COUNT(*)::BIGINT AS n
FROM parsed WHERE error IS NULL GROUP BY 1, 2, 3
"""

OUTFLOW_PER_ACCOUNT_PER_15S_CHECK_SQL = _DECODED + f"""
SELECT {_WINDOW_15S} AS window_start, {_WINDOW_15S} + INTERVAL 15 SECOND AS window_end, from_account,
       SUM(amount::DECIMAL(38,10))::DOUBLE AS total, COUNT(*)::BIGINT AS n
FROM parsed WHERE error IS NULL AND from_account IS NOT NULL GROUP BY 1, 2, 3
"""

REGION_COUNTS_PER_15S_CHECK_SQL = _DECODED + f"""
SELECT {_WINDOW_15S} AS window_start, {_WINDOW_15S} + INTERVAL 15 SECOND AS window_end, region, COUNT(*)::BIGINT AS n
FROM parsed GROUP BY 1, 2, 3
"""

HIGH_VALUE_FORWARDS_CHECK_SQL = _DECODED + """
SELECT partition, "offset", 'key' AS key, id, from_account, to_account, amount, epoch_ms(event_time)::BIGINT AS event_ms, type
FROM parsed WHERE error IS NULL AND amount > 1000
"""

TIME_SKEW_ROUTES_CHECK_SQL = _DECODED + """
SELECT partition, "offset", event_time,
       (epoch(date_trunc('second', message_time)) - epoch(event_time))::BIGINT AS lag_seconds,
       CASE WHEN epoch(date_trunc('second', message_time)) - epoch(event_time) <= 0 THEN 'ok' ELSE 'too_early' END AS route
FROM parsed WHERE error IS NULL
"""

FIRST_DELIVERIES_CHECK_SQL = """
SELECT topic, arg_min(partition, (partition, "offset")) AS partition, arg_min("offset", (partition, "offset")) AS "offset",
       timezone('UTC', arg_min(timestamp, (partition, "offset"))) AS timestamp, decode(value) AS value, COUNT(*)::BIGINT AS n_copies
FROM ledger_messages GROUP BY topic, key, value, headers
"""

LATEST_PER_SOURCE_ACCOUNT_CHECK_SQL = _DECODED + """
SELECT from_account, partition, "offset", id, event_time, amount, type FROM (
  SELECT *, row_number() OVER (PARTITION BY from_account
                               ORDER BY event_time DESC, message_time DESC, partition DESC, "offset" DESC) AS r
  FROM parsed WHERE error IS NULL AND from_account IS NOT NULL)
WHERE r = 1
"""

DAILY_NET_FLOW_CHECK_SQL = _DECODED.replace(
    "WITH m AS (SELECT *, decode(value) AS txt FROM ledger_messages)",
    """WITH u AS (SELECT arg_min(topic, "offset") AS topic, arg_min(partition, "offset") AS partition,
                      MIN("offset") AS "offset", arg_min(timestamp, "offset") AS timestamp, value, arg_min(headers, "offset") AS headers
               FROM ledger_messages GROUP BY topic, key, value, headers),
m AS (SELECT *, decode(value) AS txt FROM u)""",
) + """,
legs AS (SELECT date_trunc('day', event_time) AS window_start, to_account AS account, true AS incoming, amount
         FROM parsed WHERE error IS NULL AND to_account IS NOT NULL
         UNION ALL
         SELECT date_trunc('day', event_time), from_account, false, amount
         FROM parsed WHERE error IS NULL AND from_account IS NOT NULL)
SELECT window_start, account,
       COALESCE(SUM(amount::DECIMAL(38,10)) FILTER (WHERE incoming), 0)::DOUBLE AS inflow,
       COALESCE(SUM(amount::DECIMAL(38,10)) FILTER (WHERE NOT incoming), 0)::DOUBLE AS outflow,
       COALESCE(SUM(amount::DECIMAL(38,10)) FILTER (WHERE incoming), 0)::DOUBLE
         - COALESCE(SUM(amount::DECIMAL(38,10)) FILTER (WHERE NOT incoming), 0)::DOUBLE AS net,
       COUNT(*) FILTER (WHERE incoming)::BIGINT AS n_in, COUNT(*) FILTER (WHERE NOT incoming)::BIGINT AS n_out
FROM legs GROUP BY 1, 2
"""

LATENESS_PROFILE_CHECK_SQL = _DECODED + """,
l AS (SELECT epoch_ms(message_time) - epoch_ms(event_time) AS lag FROM parsed WHERE error IS NULL),
b AS (SELECT CASE WHEN lag < 0 THEN 'early' WHEN lag < 2000 THEN '0-2s' WHEN lag < 60000 THEN '2-60s'
                  WHEN lag < 3600000 THEN '1-60min' WHEN lag < 21600000 THEN '1-6h' ELSE '>=6h' END AS bucket, lag
      FROM l)
SELECT bucket, COUNT(*)::BIGINT AS n, COUNT(*) / SUM(COUNT(*)) OVER () AS share, MAX(lag) / 1000.0 AS max_lag_seconds
FROM b GROUP BY bucket
"""

DISTINCT_TRANSACTIONS_CHECK_SQL = _DECODED.replace(
    "FROM ledger_messages", "FROM (SELECT DISTINCT ON (topic, key, value, headers) * FROM ledger_messages)"
) + """
SELECT id, from_account, to_account, amount, event_time, type, region, event_time::DATE AS event_date FROM parsed WHERE error IS NULL
"""

COUNTS_WITH_LATENESS_CHECK_SQL = _DECODED + """,
w AS (SELECT date_trunc('minute', event_time) AS window_start, message_time - date_trunc('minute', event_time) AS arrived
      FROM parsed WHERE error IS NULL)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       COUNT(*) FILTER (WHERE arrived < INTERVAL 1 MINUTE)::BIGINT AS n_on_time,
       COUNT(*) FILTER (WHERE arrived >= INTERVAL 1 MINUTE AND arrived < INTERVAL 2 MINUTE)::BIGINT AS n_late,
       COUNT(*) FILTER (WHERE arrived >= INTERVAL 2 MINUTE)::BIGINT AS n_too_late,
       COUNT(*) FILTER (WHERE arrived < INTERVAL 2 MINUTE)::BIGINT AS n
FROM w GROUP BY window_start
"""
