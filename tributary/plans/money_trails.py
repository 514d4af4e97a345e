"""Jobs that follow money: payments split to stay below a limit, and where an account's money may have gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.messages import parse_ledger_messages
from tributary.plans.ledger import _LEDGER_LOADED, ledger_lines, load_ledger
from tributary.plans.messages import messages, valid_transactions
from tributary.session import staged

MONEY = "decimal(28,2)"
HIGH_VALUE = 1000
DAY_SECONDS = 86_400


def split_payments(loaded: DataFrame, limit: int = HIGH_VALUE) -> DataFrame:
    """Accounts and times at which the payments of the last 24 hours, each within ``limit``, exceed it together.

    Payments are first summed up per account and second.  Each sum then counts for its
    own day and the next, so that even a busy account is split by day and a group
    has at most the seconds of two days.  A day's sums are running totals, less the running total
    of 24 hours before.
    """
    payments = loaded.where(F.col("from_account").isNotNull() & (F.col("amount") > 0) & (F.col("amount") <= limit))
    second = F.unix_seconds(F.col("posting_time").cast("timestamp"))
    sums = payments.groupBy("from_account", "posting_time", second.alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(MONEY).alias("sum")
    )
    day = F.floor(F.col("second") / DAY_SECONDS)
    days = F.array(F.struct(day.alias("day"), F.lit(True).alias("own")), F.struct((day + 1).alias("day"), F.lit(False).alias("own")))
    order = Window.partitionBy("from_account", "day").orderBy("second")
    so_far = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    too_old = order.rangeBetween(Window.unboundedPreceding, -DAY_SECONDS)

    def recent(column: str):
        return F.sum(column).over(so_far) - F.coalesce(F.sum(column).over(too_old), F.lit(0))

    totals = sums.select("*", F.inline(days)).select(
        "from_account", "posting_time", "own", recent("n").alias("n_payments"), recent("sum").cast(MONEY).alias("total")
    )
    return totals.where(F.col("own") & (F.col("total") > limit)).drop("own")


def split_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that paid out more than 1,000 within 24 hours in payments of at most 1,000 each."""
    return split_payments(load_ledger(ledger_lines(spark, tables_dir)))


# --- where an account's money may have gone ---------------------------------------------------

START_ACCOUNT = "AC9990000000"


def trace_funds(transfers: DataFrame, start: str) -> DataFrame:
    """Every account that chains of transfers from ``start`` reach: how soon, and over how few transfers.

    ``transfers`` has ``from_account, to_account, event_time``.  A chain goes on
    from an account with transfers made when its money had arrived, or later.  Round by round,
    chains grow by one transfer, from the accounts reached for the first time or
    sooner than before; only the earliest arrival at each account is kept.  The
    accounts reached so far are written after every round, so no round repeats
    an earlier one.
    """
    spark = transfers.sparkSession
    # Money that comes back to the start opens no new chains.
    edges = transfers.where((F.col("to_account") != start) & (F.col("from_account") != F.col("to_account")))
    edges = staged(edges.select("from_account", "to_account", "event_time").distinct(), "trace_funds_transfers")
    first = edges.where(F.col("from_account") == start)
    arrivals = first.groupBy(F.col("to_account").alias("account")).agg(F.min("event_time").alias("first_reached_at"))
    # Of the start's own transfers nothing more is needed.
    edges = edges.where(F.col("from_account") != start)
    reached = staged(arrivals.select("*", F.lit(1).alias("n_transfers"), F.lit(True).alias("sooner")), "trace_funds")
    length = 1
    while not reached.where("sooner").isEmpty():
        length += 1
        last = reached.where("sooner").select(F.col("account").alias("from_account"), F.col("first_reached_at").alias("arrived"))
        grown = edges.join(last, "from_account").where(F.col("event_time") >= F.col("arrived"))
        grown = grown.groupBy(F.col("to_account").alias("account")).agg(F.min("event_time").alias("first_reached_at"))
        known = reached.select("account", "first_reached_at", "n_transfers", F.col("first_reached_at").alias("before"))
        every = known.unionByName(grown.withColumns({"n_transfers": F.lit(length), "before": F.lit(None).cast("timestamp")}))
        best = every.groupBy("account").agg(
            F.min("first_reached_at").alias("first_reached_at"), F.min("n_transfers").alias("n_transfers"), F.min("before").alias("before")
        )
        sooner = F.col("before").isNull() | (F.col("first_reached_at") < F.col("before"))
        reached = staged(best.select("account", "first_reached_at", "n_transfers", sooner.alias("sooner")), "trace_funds")
    return reached.drop("sooner")


def trace_funds_job(spark: SparkSession, tables_dir: str, start: str = START_ACCOUNT) -> DataFrame:
    """Every account that money from ``start`` may have reached through successive transfers."""
    valid = valid_transactions(parse_ledger_messages(messages(spark, tables_dir)))
    named = (F.col("from_account") != "") & (F.col("to_account") != "")
    return trace_funds(valid.where((F.col("type") == "TRANSFER") & named), start)


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

SPLIT_PAYMENTS_CHECK_SQL = _LEDGER_LOADED + """,
w AS (SELECT from_account, posting_time, COUNT(*) OVER day AS n_payments, (SUM(amount) OVER day)::DECIMAL(28,2) AS total
      FROM loaded WHERE from_account IS NOT NULL AND amount > 0 AND amount <= 1000
      WINDOW day AS (PARTITION BY from_account ORDER BY posting_time
                     RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW))
SELECT DISTINCT * FROM w WHERE total > 1000
"""
