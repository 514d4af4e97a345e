"""One view of every account, brought together from all sources that name it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.messages import parse_ledger_messages
from tributary.functions.time import from_epoch_millis
from tributary.plans.ledger import _LEDGER_LOADED, ledger_lines, load_ledger
from tributary.plans.messages import _DECODED, message_digest, messages, valid_transactions
from tributary.tables import read_table

MONEY = "decimal(28,2)"


def account_overview(holders: DataFrame, transactions: DataFrame, loaded: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Per account: its holder, how many transactions and messages it has, its ledger balance and when it was last active.

    What the sources say of an account is first brought to rows of one form, and
    one aggregate adds them up.  Rows of one source so neither multiply nor hide
    those of another.  The sums have no text in them, so a task holds one small
    entry for each account, not its rows; names and emails join them at the end.
    """

    def rows(df: DataFrame, account, at, transaction=0, change=None, message=0) -> DataFrame:
        return df.select(
            account.alias("account"),
            F.lit(transaction).cast("long").alias("transaction"),
            (F.lit(0) if change is None else change).cast(MONEY).alias("change"),
            F.lit(message).cast("long").alias("message"),
            at.cast("timestamp").alias("at"),
        )

    once = transactions.groupBy("accountId", "transactionId").agg(F.max("timestamp").alias("timestamp"))
    paid = rows(once, F.col("accountId"), from_epoch_millis("timestamp"), transaction=1)
    incoming = rows(loaded, F.col("to_account"), F.col("posting_time"), change=F.col("amount"))
    outgoing = rows(loaded, F.col("from_account"), F.col("posting_time"), change=-F.col("amount"))
    parsed = valid_transactions(parse_ledger_messages(messages_df.withColumn("digest", F.unhex(message_digest())), keep=["digest"]))
    sides = F.array_distinct(F.array("from_account", "to_account"))
    # Copies have the same digest and payload, and so are equal in all four columns.
    told = parsed.select("digest", "from_account", "to_account", "event_time").distinct()
    told = rows(told.select("event_time", F.explode(sides).alias("side")), F.col("side"), F.col("event_time"), message=1)

    every = paid.unionByName(incoming).unionByName(outgoing).unionByName(told)
    totals = every.where(F.col("account") != "").groupBy("account").agg(
        F.sum("transaction").alias("n_txns"),
        F.sum("change").cast(MONEY).alias("ledger_net"),
        F.sum("message").alias("n_messages"),
        F.max("at").alias("last_active_at"),
    )
    people = holders.where(F.col("id") != "").groupBy(F.col("id").alias("account")).agg(F.max(F.struct("name", "email")).alias("holder"))
    return people.join(totals, "account", "full").select(
        "account", "holder.name", "holder.email",
        F.coalesce("n_txns", F.lit(0).cast("long")).alias("n_txns"),
        F.coalesce("ledger_net", F.lit(0).cast(MONEY)).alias("ledger_net"),
        F.coalesce("n_messages", F.lit(0).cast("long")).alias("n_messages"),
        "last_active_at",
    )


def account_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with its holder, transactions, ledger balance, messages and last activity."""
    return account_overview(
        read_table(spark, tables_dir, "holders", ["id", "name", "email"]),
        read_table(spark, tables_dir, "account_txns", ["accountId", "transactionId", "timestamp"]),
        load_ledger(ledger_lines(spark, tables_dir)),
        messages(spark, tables_dir),
    )


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

_MESSAGES_ONCE = _DECODED.replace("FROM ledger_messages", "FROM (SELECT DISTINCT ON (topic, key, value, headers) * FROM ledger_messages)")

ACCOUNT_OVERVIEW_CHECK_SQL = f"""
WITH lines AS ({_LEDGER_LOADED} SELECT from_account, to_account, posting_time AS active, amount FROM loaded),
told AS ({_MESSAGES_ONCE} SELECT from_account, to_account, event_time AS active FROM parsed WHERE error IS NULL),
t AS (SELECT accountId AS account, COUNT(DISTINCT transactionId) AS n, make_timestamp(MAX(timestamp) * 1000) AS active FROM account_txns GROUP BY 1),
l AS (SELECT account, SUM(change) AS net, MAX(active) AS active FROM (
        SELECT to_account AS account, amount AS change, active FROM lines UNION ALL SELECT from_account, -amount, active FROM lines) GROUP BY account),
m AS (SELECT account, COUNT(*) AS n, MAX(active) AS active FROM (
        SELECT from_account AS account, active FROM told
        UNION ALL SELECT to_account, active FROM told WHERE to_account IS DISTINCT FROM from_account) GROUP BY account),
ids AS (SELECT id AS account FROM holders UNION SELECT account FROM t UNION SELECT account FROM l UNION SELECT account FROM m)
SELECT ids.account, name, email, COALESCE(t.n, 0)::BIGINT AS n_txns, COALESCE(net, 0)::DECIMAL(28,2) AS ledger_net,
       COALESCE(m.n, 0)::BIGINT AS n_messages, greatest(t.active, l.active, m.active) AS last_active_at
FROM ids LEFT JOIN holders ON id = ids.account LEFT JOIN t USING (account) LEFT JOIN l USING (account) LEFT JOIN m USING (account)
WHERE ids.account <> ''
"""
