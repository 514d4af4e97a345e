"""Jobs over the whole ledger history: balances over time, and a comparison with the published topic.

A busy account may hold a large share of the ledger.  Its history is first
reduced to one row per posting time, then summed up day by day: each day on its
own, plus the balance at its start, which comes from the totals of the days before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.messages import decode_ledger_payload
from tributary.plans.ledger import _LEDGER_LOADED, ledger_lines, load_ledger
from tributary.plans.messages import _DECODED
from tributary.tables import read_table

MONEY = "decimal(28,2)"


def balances_over_time(loaded: DataFrame) -> DataFrame:
    """``account, posting_time, balance``: the balance after each posting time, starting at zero."""
    legs = F.array(
        F.struct(F.col("to_account").alias("account"), F.col("amount").cast(MONEY).alias("change")),
        F.struct(F.col("from_account").alias("account"), (-F.col("amount")).cast(MONEY).alias("change")),
    )
    changes = loaded.select("posting_time", F.inline(legs)).where(F.col("account").isNotNull())
    changes = changes.groupBy("account", F.to_date("posting_time").alias("day"), "posting_time").agg(F.sum("change").alias("change"))
    within = Window.partitionBy("account", "day").orderBy("posting_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("since_morning", F.sum("change").over(within))
    before = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("account", "day").agg(F.sum("change").alias("total"))
    days = days.select("account", "day", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("morning"))
    balance = (F.col("morning") + F.col("since_morning")).cast(MONEY)
    return running.join(days, ["account", "day"]).select("account", "posting_time", balance.alias("balance"))


def account_overdrafts(loaded: DataFrame) -> DataFrame:
    """Per account: the last and the lowest balance, and when it was first below zero."""
    balances = balances_over_time(loaded)
    lowest = F.min(F.struct("balance", "posting_time"))
    closing = F.max(F.struct("posting_time", "balance"))
    out = balances.groupBy("account").agg(
        closing.alias("closing"), lowest.alias("lowest"), F.min(F.when(F.col("balance") < 0, F.col("posting_time"))).alias("first_overdrawn_at")
    )
    return out.select(
        "account",
        F.col("closing.balance").alias("closing_balance"),
        F.col("lowest.balance").alias("lowest_balance"),
        F.col("lowest.posting_time").alias("lowest_at"),
        "first_overdrawn_at",
    )


def account_overdrafts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account over its whole ledger history: closing and lowest balance, and the first overdraft."""
    return account_overdrafts(load_ledger(ledger_lines(spark, tables_dir)))


TRANSACTION = ["posting_time", "type", "from_account", "to_account", "amount"]


def published_transactions(messages: DataFrame) -> DataFrame:
    """The fields of each valid message in the form of ledger rows; copies of a message count once.

    An empty account is null.  Messages whose amount has too many digits for a ledger row are left out.
    """
    unique = messages.select("topic", "key", "value", "headers").dropDuplicates()
    decoded = decode_ledger_payload(unique).where(F.col("error").isNull() & F.col("exact_amount").isNotNull())
    return decoded.select(
        F.col("event_time").cast("timestamp_ntz").alias("posting_time"),
        "type",
        *(F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("from_account", "to_account")),
        F.col("exact_amount").alias("amount"),
    )


def reconcile(loaded: DataFrame, published: DataFrame) -> DataFrame:
    """How often each transaction stands in the ledger and on the topic, and which side has more.

    Both sides are counted in one aggregate, in which null accounts are equal, so
    repeated lines and messages are compared by number.
    """
    line, message = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = loaded.select(*TRANSACTION, line.alias("lines"), message.alias("messages")).unionByName(
        published.select(*TRANSACTION, message.alias("lines"), line.alias("messages"))
    )
    counts = both.groupBy(*TRANSACTION).agg(F.sum("lines").alias("n_lines"), F.sum("messages").alias("n_messages"))
    status = (
        F.when(F.col("n_lines") > F.col("n_messages"), "unpublished")
        .when(F.col("n_lines") < F.col("n_messages"), "no_source_line")
        .otherwise("matched")
    )
    return counts.withColumn("status", status)


def ledger_message_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines never published, and published transactions without a ledger line."""
    published = published_transactions(read_table(spark, tables_dir, "published_messages"))
    return reconcile(load_ledger(ledger_lines(spark, tables_dir)), published)


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

OVERDRAFTS_CHECK_SQL = _LEDGER_LOADED + """,
legs AS (SELECT to_account AS account, posting_time, amount FROM loaded UNION ALL SELECT from_account, posting_time, -amount FROM loaded),
c AS (SELECT account, posting_time, SUM(amount) AS change FROM legs WHERE account IS NOT NULL GROUP BY ALL),
b AS (SELECT account, posting_time, (SUM(change) OVER (PARTITION BY account ORDER BY posting_time))::DECIMAL(28,2) AS balance FROM c)
SELECT account, arg_max(balance, posting_time) AS closing_balance, MIN(balance) AS lowest_balance,
       MIN(struct_pack(balance := balance, at := posting_time)).at AS lowest_at,
       MIN(posting_time) FILTER (WHERE balance < 0) AS first_overdrawn_at
FROM b GROUP BY account
"""

_PUBLISHED = _DECODED.replace("FROM ledger_messages", "FROM (SELECT DISTINCT ON (topic, key, value, headers) * FROM published_messages)")

RECONCILIATION_CHECK_SQL = f"""
WITH lines AS ({_LEDGER_LOADED} SELECT posting_time, type, from_account, to_account, amount FROM loaded),
messages AS ({_PUBLISHED}
  SELECT evt AS posting_time, typ AS type, NULLIF(json_extract_string(jt, '$.fromAccount'), '') AS from_account,
         NULLIF(json_extract_string(jt, '$.toAccount'), '') AS to_account, TRY_CAST(amount_text AS DECIMAL(18,2)) AS amount
  FROM e WHERE error IS NULL),
both_sides AS (SELECT *, 1 AS line, 0 AS message FROM lines UNION ALL SELECT *, 0, 1 FROM messages WHERE amount IS NOT NULL)
SELECT posting_time, type, from_account, to_account, amount, SUM(line)::BIGINT AS n_lines, SUM(message)::BIGINT AS n_messages,
       CASE sign(SUM(line) - SUM(message)) WHEN 1 THEN 'unpublished' WHEN -1 THEN 'no_source_line' ELSE 'matched' END AS status
FROM both_sides GROUP BY ALL
"""
