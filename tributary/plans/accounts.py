"""Account transaction jobs (batch).

Input table ``account_txns``: transactionId, accountId, amount (double),
timestamp (epoch milliseconds), currency.  One account may hold a large share
of the rows; every job here either aggregates with map-side combining or
bounds its groups (time buckets, partial group limits), so that account never
lands whole in one task, except where the result itself is one row per
account (the per-account amount list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import from_epoch_millis
from tributary.operators import aggregates as agg
from tributary.operators import ranking, rows, windows
from tributary.operators.joins import cogroup, filter_by_threshold, lookup, with_scalar
from tributary.schemas import ACCOUNT_TOTAL, ACCOUNT_TRANSACTION, CONTACT
from tributary.session import output_dir
from tributary.sources.files import read_records, write_parquet
from tributary.tables import read_table, table_path

# Sum per account, as one SQL query over the transaction records.
ACCOUNT_TOTALS_SQL = (
    "SELECT accountId, SUM(amount) AS totalAmount FROM {txns} GROUP BY accountId"
)

# The filtered variant: only amounts above 1000.
HIGH_VALUE_TOTALS_SQL = (
    "SELECT accountId, SUM(amount) AS totalAmount, COUNT(*) AS n"
    " FROM {txns} WHERE amount > 1000 GROUP BY accountId"
)


def txns(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "account_txns", columns)


def event_time(col: str = "timestamp"):
    """Epoch milliseconds as a UTC timestamp."""
    return from_epoch_millis(F.col(col))


# --- totals -----------------------------------------------------------------


def account_totals(records: DataFrame) -> DataFrame:
    """Sum of amount per account, through Spark SQL."""
    return agg.sql_query(records.sparkSession, ACCOUNT_TOTALS_SQL, txns=records)


def account_totals_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the transaction record files with their declared schema (a null
    required field fails the job), total per account, write Parquet with the
    account-total schema, and return what was written."""
    records = read_records(spark, table_path(tables_dir, "account_txns"), ACCOUNT_TRANSACTION, fmt=fmt)
    out = output_dir(spark, "account_totals")
    write_parquet(account_totals(records), out, ACCOUNT_TOTAL)
    return spark.read.schema(ACCOUNT_TOTAL).parquet(out)


def high_value_account_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: total and count of transaction amounts above 1000."""
    records = txns(spark, tables_dir, ["accountId", "amount"])
    return agg.sql_query(spark, HIGH_VALUE_TOTALS_SQL, txns=records)


def high_value_transactions_job(spark: SparkSession, tables_dir: str, limit: float = 1000.0) -> DataFrame:
    """Transactions with an amount above ``limit`` (1000), unchanged."""
    return txns(spark, tables_dir).filter(F.col("amount") > limit)


def amount_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: count, sum, mean, minimum and maximum of all amounts."""
    return agg.summary_stats(txns(spark, tables_dir, ["amount"]), "amount")


def account_amount_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: count, sum, mean, minimum and maximum amount."""
    return agg.summary_stats(txns(spark, tables_dir, ["accountId", "amount"]), "amount", ["accountId"])


def daily_account_sums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day: total amount and transaction count."""
    df = txns(spark, tables_dir, ["accountId", "amount", "timestamp"]).withColumn("event_time", event_time())
    aggs = [F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")]
    out = windows.tumbling_agg(df, "event_time", "1 day", ["accountId"], aggs)
    return out.select("window_start", "accountId", "total", "n")


def amount_parity_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per parity label of the amount cut toward zero."""
    labelled = rows.label_parity(txns(spark, tables_dir, ["amount"]), "amount")
    return agg.count_by_key(labelled, ["parity"])


def amounts_with_rate_job(spark: SparkSession, tables_dir: str, rate: float = 0.18) -> DataFrame:
    """Apply one global rate from a one-row side table: gross = amount + amount * rate."""
    side = spark.createDataFrame([(rate,)], "rate double")
    df = with_scalar(txns(spark, tables_dir, ["transactionId", "amount"]), side, "rate")
    return df.select("transactionId", "amount", (F.col("amount") + F.col("amount") * F.col("rate")).alias("gross"))


# --- extremes, lists, batches -----------------------------------------------


def largest_txn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction with the greatest amount (ties: latest, then smallest id)."""
    order = [("amount", False), ("timestamp", False), ("transactionId", True)]
    return agg.best_row(txns(spark, tables_dir), order)


def account_transaction_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: every amount in ascending order, and how many."""
    lists = agg.group_values(txns(spark, tables_dir, ["accountId", "amount"]), ["accountId"], "amount", "amounts")
    return lists.withColumn("n", F.size("amounts").cast("long"))


def account_batches_job(spark: SparkSession, tables_dir: str, size: int = 50) -> DataFrame:
    """Per account: consecutive batches of at most ``size`` transaction ids in event-time order."""
    df = txns(spark, tables_dir, ["accountId", "transactionId", "timestamp"]).withColumn("event_time", event_time())
    out = ranking.batch_by_key(df, ["accountId"], "event_time", ["transactionId"], "transactionId", size)
    return out.select("accountId", "batch_no", F.col("items").alias("txn_ids"), F.col("size").cast("int"))


def top_k_transactions_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest transactions by amount, ranked (ties by id)."""
    df = txns(spark, tables_dir, ["transactionId", "accountId", "amount"])
    out = ranking.top_k(df, [("amount", False), ("transactionId", True)], k)
    return out.select("rank", "transactionId", "accountId", "amount")


def bottom_k_transactions_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` smallest transactions by amount, ranked (ties by id)."""
    df = txns(spark, tables_dir, ["transactionId", "accountId", "amount"])
    out = ranking.bottom_k(df, [("amount", False), ("transactionId", False)], k)
    return out.select("rank", "transactionId", "accountId", "amount")


def top_k_per_account_job(spark: SparkSession, tables_dir: str, k: int = 2, ascending: bool = True) -> DataFrame:
    """Per account, the first ``k`` rows by amount (ascending by default, the
    per-key top with a reversed comparator), ties by transactionId."""
    df = txns(spark, tables_dir, ["accountId", "transactionId", "amount"])
    out = ranking.top_k_by_key(df, ["accountId"], [("amount", ascending), ("transactionId", True)], k)
    return out.select("accountId", "rank", "transactionId", "amount")


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """``n`` approximate cut points of the amounts, minimum and maximum exact."""
    out = agg.approx_quantiles(txns(spark, tables_dir, ["amount"]), "amount", n)
    return out.select(F.col("i").cast("int"), F.col("value").cast("double"))


# --- running results per minute window ----------------------------------------


def _minute_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = txns(spark, tables_dir, ["accountId", "transactionId", "amount", "timestamp"])
    return df.withColumn("event_time", event_time()).withColumn("window_start", F.window("event_time", "1 minute")["start"])


def running_total_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its account's running total in its one-minute window."""
    df = _minute_windowed(spark, tables_dir)
    out = ranking.running_total(df, ["accountId", "window_start"], "amount", "event_time", ["transactionId"])
    return out.select("accountId", "window_start", "transactionId", "amount", "running_total")


def running_history_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its account's transaction ids so far in its one-minute window."""
    df = _minute_windowed(spark, tables_dir)
    out = ranking.running_history(df, ["accountId", "window_start"], "transactionId", "event_time", ["transactionId"])
    return out.select("accountId", "window_start", "transactionId", "history")


# --- holders: lookups, co-group, exports ---------------------------------------


def holders(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "holders", columns)


def txns_with_holder_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its holder's name, ``Unknown`` when there is none."""
    out = lookup(
        txns(spark, tables_dir),
        holders(spark, tables_dir, ["id", "name"]).withColumnRenamed("name", "holder_name"),
        "accountId",
        "id",
        {"holder_name": "Unknown"},
    )
    return out.select("transactionId", "accountId", "amount", "timestamp", "currency", "holder_name")


def txns_above_currency_limit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose amount reaches their currency's minimum (0.0 without one)."""
    limits = read_table(spark, tables_dir, "currency_limits", ["currency", "min_amount"])
    df = txns(spark, tables_dir, ["transactionId", "accountId", "amount", "currency"])
    out = filter_by_threshold(df, limits, "currency", "amount", "min_amount", default=0.0, name="limit")
    return out.select("transactionId", "accountId", "amount", "currency", "limit")


def cogroup_holders_txns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account id in either table: holder names and transaction ids as sorted lists."""
    return cogroup(
        {
            "holder_names": (holders(spark, tables_dir, ["id", "name"]), "id", "name"),
            "txn_ids": (txns(spark, tables_dir, ["accountId", "transactionId"]), "accountId", "transactionId"),
        },
        key="account_id",
    )


def contactable_holders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders with an email, in the contact shape (id and name required)."""
    df = rows.require_fields(holders(spark, tables_dir), ["email"])
    return rows.conform(df, CONTACT)


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

TOTAL_PER_ACCOUNT_CHECK_SQL = """
SELECT accountId, SUM(amount::DECIMAL(38,10))::DOUBLE AS totalAmount FROM account_txns GROUP BY accountId
"""

HIGH_VALUE_TOTAL_PER_ACCOUNT_CHECK_SQL = """
SELECT accountId, SUM(amount::DECIMAL(38,10))::DOUBLE AS totalAmount, COUNT(*)::BIGINT AS n
FROM account_txns WHERE amount > 1000 GROUP BY accountId
"""

HIGH_VALUE_ROWS_CHECK_SQL = "SELECT * FROM account_txns WHERE amount > 1000"

AMOUNT_SUMMARY_CHECK_SQL = """
SELECT COUNT(*)::BIGINT AS n, COALESCE(SUM(amount::DECIMAL(38,10))::DOUBLE, 0) AS total,
       SUM(amount::DECIMAL(38,10))::DOUBLE / COUNT(*) AS mean, MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM account_txns
"""

AMOUNT_STATS_PER_ACCOUNT_CHECK_SQL = """
SELECT accountId, COUNT(*)::BIGINT AS n, SUM(amount::DECIMAL(38,10))::DOUBLE AS total,
       SUM(amount::DECIMAL(38,10))::DOUBLE / COUNT(*) AS mean,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM account_txns GROUP BY accountId
"""

DAILY_SUM_PER_ACCOUNT_CHECK_SQL = """
SELECT date_trunc('day', make_timestamp(timestamp * 1000)) AS window_start, accountId,
       SUM(amount::DECIMAL(38,10))::DOUBLE AS total, COUNT(*)::BIGINT AS n
FROM account_txns GROUP BY 1, 2
"""

PARITY_COUNTS_CHECK_SQL = """
SELECT CASE WHEN trunc(amount)::BIGINT % 2 = 0 THEN 'even' ELSE 'odd' END AS parity, COUNT(*)::BIGINT AS n
FROM account_txns GROUP BY 1
"""

AMOUNTS_WITH_RATE_CHECK_SQL = """
SELECT transactionId, amount, amount + amount * 0.18::DOUBLE AS gross FROM account_txns
"""

LARGEST_TRANSACTION_CHECK_SQL = """
SELECT * FROM account_txns ORDER BY amount DESC, timestamp DESC, transactionId ASC LIMIT 1
"""

AMOUNT_LIST_PER_ACCOUNT_CHECK_SQL = """
SELECT accountId, list_sort(list(amount)) AS amounts, COUNT(*)::BIGINT AS n FROM account_txns GROUP BY accountId
"""

BATCHES_PER_ACCOUNT_CHECK_SQL = """
WITH numbered AS (
  SELECT accountId, transactionId,
         row_number() OVER (PARTITION BY accountId ORDER BY timestamp, transactionId) AS pos
  FROM account_txns)
SELECT accountId, ((pos - 1) // 50)::BIGINT AS batch_no,
       list(transactionId ORDER BY pos) AS txn_ids, COUNT(*)::INTEGER AS size
FROM numbered GROUP BY 1, 2
"""

TOP_TEN_AMOUNTS_CHECK_SQL = """
SELECT row_number() OVER (ORDER BY amount DESC, transactionId)::INTEGER AS rank, transactionId, accountId, amount
FROM account_txns ORDER BY amount DESC, transactionId LIMIT 10
"""

BOTTOM_TEN_AMOUNTS_CHECK_SQL = """
SELECT row_number() OVER (ORDER BY amount, transactionId)::INTEGER AS rank, transactionId, accountId, amount
FROM account_txns ORDER BY amount, transactionId LIMIT 10
"""

TWO_SMALLEST_PER_ACCOUNT_CHECK_SQL = """
SELECT accountId, rank, transactionId, amount FROM (
  SELECT accountId, row_number() OVER (PARTITION BY accountId ORDER BY amount, transactionId)::INTEGER AS rank,
         transactionId, amount FROM account_txns)
WHERE rank <= 2
"""

RUNNING_TOTAL_PER_MINUTE_CHECK_SQL = """
SELECT accountId, date_trunc('minute', make_timestamp(timestamp * 1000)) AS window_start, transactionId, amount,
       SUM(amount::DECIMAL(38,10)) OVER (PARTITION BY accountId, date_trunc('minute', make_timestamp(timestamp * 1000))
                         ORDER BY timestamp, transactionId ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS running_total
FROM account_txns
"""

RUNNING_HISTORY_PER_MINUTE_CHECK_SQL = """
SELECT accountId, date_trunc('minute', make_timestamp(timestamp * 1000)) AS window_start, transactionId,
       list(transactionId) OVER (PARTITION BY accountId, date_trunc('minute', make_timestamp(timestamp * 1000))
                                 ORDER BY timestamp, transactionId ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS history
FROM account_txns
"""

HOLDER_NAME_PER_TRANSACTION_CHECK_SQL = """
SELECT t.transactionId, t.accountId, t.amount, t.timestamp, t.currency, COALESCE(h.name, 'Unknown') AS holder_name
FROM account_txns t LEFT JOIN holders h ON h.id = t.accountId
"""

ABOVE_CURRENCY_LIMIT_CHECK_SQL = """
SELECT t.transactionId, t.accountId, t.amount, t.currency, COALESCE(l.min_amount, 0.0) AS "limit"
FROM account_txns t LEFT JOIN currency_limits l ON l.currency = t.currency
WHERE t.amount >= COALESCE(l.min_amount, 0.0)
"""

HOLDERS_AND_TRANSACTIONS_BY_ACCOUNT_CHECK_SQL = """
WITH ids AS (SELECT id AS account_id FROM holders UNION SELECT accountId FROM account_txns),
h AS (SELECT id, list_sort(list(name)) AS names FROM holders GROUP BY id),
t AS (SELECT accountId, list_sort(list(transactionId)) AS txns FROM account_txns GROUP BY accountId)
SELECT ids.account_id, COALESCE(h.names, []::VARCHAR[]) AS holder_names, COALESCE(t.txns, []::VARCHAR[]) AS txn_ids
FROM ids LEFT JOIN h ON h.id = ids.account_id LEFT JOIN t ON t.accountId = ids.account_id
"""

CONTACTABLE_HOLDERS_CHECK_SQL = "SELECT id, name, email, age FROM holders WHERE email IS NOT NULL"
