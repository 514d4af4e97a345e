"""Streaming jobs over account transactions and text lines.

Each job builds a streaming DataFrame from the table read as a file stream
and runs it to completion with a checkpoint in the shared folder; on a live
source the same query runs continuously (see ``trigger``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import whitespace_tokens
from tributary.functions.time import from_epoch_millis
from tributary.operators.joins import filter_by_threshold, lookup
from tributary.streaming.best import best_so_far
from tributary.streaming.runner import run_to_completion
from tributary.streaming.stateful import stream_running_history, stream_running_total
from tributary.tables import read_table, read_table_stream


def txn_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table_stream(spark, tables_dir, "account_txns")
    return df.withColumn("event_time", from_epoch_millis("timestamp"))


def amount_text(amount) -> F.Column:
    """Amount with two decimals, rounded half up from its shortest decimal form."""
    exact = amount.cast("string").cast("decimal(38,10)")
    return F.round(exact, 2).cast("decimal(38,2)").cast("string")


def screen_transactions(txns: DataFrame, limits: DataFrame, holders: DataFrame) -> DataFrame:
    """Keep amounts at or above their currency's minimum (0.0 when none),
    add the holder name (``Unknown`` when absent) and render a report line."""
    kept = filter_by_threshold(txns, limits, "currency", "amount", "min_amount", default=0.0, name="limit")
    named = lookup(kept, holders.select("id", "name"), "accountId", "id", {"name": "Unknown"})
    line = F.concat(
        F.lit("User: "), F.col("name"),
        F.lit(" | Tx: "), F.col("transactionId"),
        F.lit(" | Amount: "), amount_text(F.col("amount")),
        F.lit(" "), F.col("currency"),
    )
    return named.select("transactionId", "accountId", line.alias("line"))


def screen_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: transactions at or above their currency's minimum, with holder name and a report line."""
    stream = screen_transactions(
        txn_stream(spark, tables_dir),
        read_table(spark, tables_dir, "currency_limits", ["currency", "min_amount"]),
        read_table(spark, tables_dir, "holders", ["id", "name"]),
    )
    return run_to_completion(stream, "screen_transactions", output_mode="append")


def largest_so_far(txns: DataFrame) -> DataFrame:
    """The greatest amount so far (ties to the smallest id) and the latest
    event time seen overall."""
    return best_so_far(txns, ["transactionId", "amount"], [-F.col("amount"), F.col("transactionId")], ts="event_time")


def largest_amount_so_far_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete-mode running aggregate; on a live stream run it with
    ``trigger(processingTime="2 seconds")``."""
    return run_to_completion(largest_so_far(txn_stream(spark, tables_dir)), "largest_amount_so_far", output_mode="complete")


def stream_running_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: each transaction with its account's running total in its one-minute window."""
    stream = stream_running_total(txn_stream(spark, tables_dir), "accountId", "transactionId", "amount", "event_time")
    return run_to_completion(stream, "stream_running_total", output_mode="append")


def stream_running_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: each transaction with its account's transaction ids so far in its one-minute window."""
    stream = stream_running_history(txn_stream(spark, tables_dir), "accountId", "transactionId", "event_time")
    return run_to_completion(stream, "stream_running_history", output_mode="append")


def longest_word(lines: DataFrame) -> DataFrame:
    """Longest whitespace token so far (code points), ties to the smallest token."""
    tokens = lines.select(F.explode(whitespace_tokens("line")).alias("word")).withColumn("length", F.length("word"))
    return best_so_far(tokens, ["word", "length"], [-F.col("length"), F.col("word")])


def longest_word_so_far_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: the longest whitespace-separated token seen so far, with its length."""
    lines = read_table_stream(spark, tables_dir, "prose_files")
    return run_to_completion(longest_word(lines), "longest_word_so_far", output_mode="complete")


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

SCREENED_LINES_CHECK_SQL = """
SELECT t.transactionId, t.accountId,
       'User: ' || COALESCE(h.name, 'Unknown') || ' | Tx: ' || t.transactionId || ' | Amount: '
       || round(t.amount::VARCHAR::DECIMAL(38,10), 2)::DECIMAL(38,2)::VARCHAR || ' ' || t.currency AS line
FROM account_txns t LEFT JOIN currency_limits l ON l.currency = t.currency LEFT JOIN holders h ON h.id = t.accountId
WHERE t.amount >= COALESCE(l.min_amount, 0.0)
"""

LARGEST_SO_FAR_CHECK_SQL = """
SELECT (SELECT transactionId FROM account_txns ORDER BY amount DESC, transactionId LIMIT 1) AS transactionId,
       MAX(amount) AS amount, make_timestamp(MAX(timestamp) * 1000) AS latest_time
FROM account_txns
"""
