"""Ledger CSV jobs: validate lines, load typed transactions, totals, balances,
and publishing as topic messages.

Input table ``ledger_files``: file_path, line_no, line.  The format is
``postingDate,type,fromAccount,toAccount,amount`` with a header on every file.
Validation and loading are narrow; totals and balances aggregate with
map-side combining.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import split_drop_trailing, whole_match
from tributary.operators.rows import route_column, with_column_once
from tributary.schemas import LEDGER_HEADER
from tributary.session import output_dir, staged, write_counts
from tributary.sources.topics import write_topic
from tributary.tables import read_table

log = logging.getLogger(__name__)

KEY = ["file_path", "line_no"]

# Time text of a ledger line, 24-hour clock.
POSTING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
POSTING_TIME_SHAPE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
# A plain decimal amount: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"-?\d+(?:\.\d+)?"

# Region header values of published messages.
REGIONS = ["north-hub", "south-hub", "east-hub", "west-hub", "central-hub"]


def ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_files", ["file_path", "line_no", "line"])


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def validate_ledger_lines(lines: DataFrame) -> DataFrame:
    """Mark each non-header line valid or not under the per-type account rules.

    Split at commas with trailing empty fields removed and nothing trimmed:
    five fields, non-empty type and amount; TRANSFER needs both accounts,
    DEPOSIT and INTEREST the target, WITHDRAWAL and FEE the source; other
    types (in any case) fail.  Adds the five fields for valid lines.
    """
    df = with_column_once(lines.filter(F.col("line") != LEDGER_HEADER), "_f", split_drop_trailing("line"))
    f = [F.get(F.col("_f"), i) for i in range(5)]
    posting, typ, src, dst, amount = f
    rule = (
        F.when(typ == "TRANSFER", _nonempty(src) & _nonempty(dst))
        .when(typ.isin("DEPOSIT", "INTEREST"), _nonempty(dst))
        .when(typ.isin("WITHDRAWAL", "FEE"), _nonempty(src))
        .otherwise(F.lit(False))
    )
    valid = (F.size("_f") == 5) & _nonempty(typ) & _nonempty(amount) & F.coalesce(rule, F.lit(False))
    df = df.withColumn("valid", valid)
    names = ["postingDate", "type", "fromAccount", "toAccount", "amount"]
    return df.select(*KEY, "line", "valid", *[F.when(F.col("valid"), c).alias(n) for c, n in zip(f, names)])


def validate_ledger_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid lines unchanged to the valid output and the rest to a
    reject output (one pass, partitioned by outcome)."""
    checked = validate_ledger_lines(ledger_lines(spark, tables_dir)).select(*KEY, "line", "valid")
    checked = staged(checked, "validate_ledger_lines")
    path = output_dir(spark, "validate_ledger_lines")
    outcome = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome")
    checked.select(outcome, F.col("line").alias("value")).write.partitionBy("outcome").text(path)
    return checked


def line_id(file_path: Column, line_no: Column) -> Column:
    """A UUID-shaped id that is the same for the same file and line on every run."""
    h = F.md5(F.concat_ws("#", file_path, line_no.cast("string")))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def load_ledger(lines: DataFrame, rejected: Observation | None = None) -> DataFrame:
    """Typed transactions from valid lines whose time and amount parse.

    posting_time is local time with no zone; empty accounts become null;
    amount is decimal(18,2).  ``rejected`` (if given) counts rejected lines by
    reason: invalid line, bad time, bad amount.
    """
    checked = validate_ledger_lines(lines)
    time_ok = whole_match("postingDate", POSTING_TIME_SHAPE)
    parsed_time = F.when(time_ok, F.try_to_timestamp("postingDate", F.lit(POSTING_TIME_FORMAT)))
    amount_ok = whole_match("amount", PLAIN_DECIMAL)
    parsed_amount = F.when(amount_ok, F.col("amount").try_cast("decimal(18,2)"))
    df = checked.withColumn("_t", parsed_time.cast("timestamp_ntz")).withColumn("_a", parsed_amount)
    reason = route_column(
        [
            ("invalid_line", ~F.col("valid")),
            ("bad_time", F.col("_t").isNull()),
            ("bad_amount", F.col("_a").isNull()),
        ],
        "ok",
    )
    df = df.withColumn("_reason", reason)
    if rejected is not None:
        df = df.observe(
            rejected,
            *[F.count(F.when(F.col("_reason") == r, 1)).alias(r) for r in ["invalid_line", "bad_time", "bad_amount"]],
        )
    ok = df.filter(F.col("_reason") == "ok")
    return ok.select(
        line_id(F.col("file_path"), F.col("line_no")).alias("id"),
        *KEY,
        F.col("_t").alias("posting_time"),
        "type",
        F.when(F.col("fromAccount") != "", F.col("fromAccount")).alias("from_account"),
        F.when(F.col("toAccount") != "", F.col("toAccount")).alias("to_account"),
        F.col("_a").alias("amount"),
    )


def load_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load typed ledger transactions, logging rejected lines by reason."""
    rejected = Observation("ledger_rejects")
    loaded = load_ledger(ledger_lines(spark, tables_dir), rejected)
    path = output_dir(spark, "load_ledger")
    loaded.write.parquet(path + "/rows")
    log.info("load_ledger rejects: %s", rejected.get)
    write_counts(spark, path + "/rejects", rejected.get)
    return spark.read.parquet(path + "/rows")


def ledger_totals_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction type: count, exact total, rows without source, rows over 1000."""
    loaded = load_ledger(ledger_lines(spark, tables_dir))
    return loaded.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").cast("decimal(28,2)").alias("total"),
        F.count(F.when(F.col("from_account").isNull(), 1)).alias("n_no_source"),
        F.count(F.when(F.col("amount") > 1000, 1)).alias("n_over_1000"),
    )


def account_balances(loaded: DataFrame) -> DataFrame:
    """Money in, money out and net per account; a transfer counts on both sides."""
    legs = F.array(
        F.struct(F.col("to_account").alias("account"), F.lit(True).alias("incoming"), F.col("amount").alias("amount")),
        F.struct(F.col("from_account").alias("account"), F.lit(False).alias("incoming"), F.col("amount").alias("amount")),
    )
    flows = loaded.select(F.inline(legs)).filter(F.col("account").isNotNull())
    zero = F.lit(0).cast("decimal(28,2)")
    out = flows.groupBy("account").agg(
        F.coalesce(F.sum(F.when(F.col("incoming"), F.col("amount"))), zero).cast("decimal(28,2)").alias("inflow"),
        F.coalesce(F.sum(F.when(~F.col("incoming"), F.col("amount"))), zero).cast("decimal(28,2)").alias("outflow"),
        F.count(F.when(F.col("incoming"), 1)).alias("n_in"),
        F.count(F.when(~F.col("incoming"), 1)).alias("n_out"),
    )
    return out.select("account", "inflow", "outflow", (F.col("inflow") - F.col("outflow")).cast("decimal(28,2)").alias("net"), "n_in", "n_out")


def account_balances_from_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: money in, money out, net and leg counts from the loaded ledger."""
    return account_balances(load_ledger(ledger_lines(spark, tables_dir)))


def ledger_messages_from(loaded: DataFrame) -> DataFrame:
    """Topic messages for loaded transactions: JSON key and value, and a
    region chosen by a hash of the id (the same on every run)."""
    src, dst = F.col("from_account"), F.col("to_account")
    keep_nulls = {"ignoreNullFields": "false"}
    key = F.to_json(
        F.struct(F.lit(None).cast("string").alias("id"), src.alias("fromAccount"), dst.alias("toAccount")), keep_nulls
    )
    event_time = F.date_format("posting_time", POSTING_TIME_FORMAT)
    value = F.to_json(
        F.struct(
            F.col("id"),
            src.alias("fromAccount"),
            dst.alias("toAccount"),
            F.col("amount"),
            event_time.alias("timestamp"),
            F.col("type"),
        ),
        keep_nulls,
    )
    regions = F.array(*[F.lit(r) for r in REGIONS])
    region = F.get(regions, F.pmod(F.xxhash64("id"), F.lit(len(REGIONS))).cast("int"))
    return loaded.select(
        "id",
        key.alias("key"),
        value.alias("value"),
        src,
        dst,
        "amount",
        event_time.alias("event_time"),
        "type",
        region.alias("region"),
    )


def publish_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish loaded transactions to the ledger topic (a topic folder here)
    with key, value and one ``region`` header; returns the published fields."""
    messages = staged(ledger_messages_from(load_ledger(ledger_lines(spark, tables_dir))), "publish_ledger")
    path = output_dir(spark, "publish_ledger")
    headers = F.array(F.struct(F.lit("region").alias("key"), F.encode("region", "UTF-8").alias("value")))
    out = messages.select(
        F.lit("ledger-events").alias("topic"),
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        headers.alias("headers"),
    )
    write_topic(out, path=path)
    return messages.drop("value")


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

_LEDGER_CHECKED = r"""
WITH p AS (
  SELECT file_path, line_no, line,
         CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM ledger_files WHERE line <> 'postingDate,type,fromAccount,toAccount,amount'),
v AS (
  SELECT *, COALESCE(len(f) = 5 AND f[2] <> '' AND f[5] <> '' AND
         CASE WHEN f[2] = 'TRANSFER' THEN f[3] <> '' AND f[4] <> ''
              WHEN f[2] IN ('DEPOSIT', 'INTEREST') THEN f[4] <> ''
              WHEN f[2] IN ('WITHDRAWAL', 'FEE') THEN f[3] <> ''
              ELSE false END, false) AS valid
  FROM p)
"""

LEDGER_LINE_VALIDITY_CHECK_SQL = _LEDGER_CHECKED + "SELECT file_path, line_no, line, valid FROM v"

_LEDGER_LOADED = _LEDGER_CHECKED + r""",
l AS (
  SELECT file_path, line_no, f,
         CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS posting_time,
         CASE WHEN regexp_full_match(f[5], '-?\d+(\.\d+)?') THEN TRY_CAST(f[5] AS DECIMAL(18,2)) END AS amount
  FROM v WHERE valid),
loaded AS (
  SELECT (SELECT h[1:8] || '-' || h[9:12] || '-' || h[13:16] || '-' || h[17:20] || '-' || h[21:32]
          FROM (SELECT md5(file_path || '#' || line_no::VARCHAR) AS h)) AS id,
         file_path, line_no, posting_time, f[2] AS type,
         NULLIF(f[3], '') AS from_account, NULLIF(f[4], '') AS to_account, amount
  FROM l WHERE posting_time IS NOT NULL AND amount IS NOT NULL)
"""

LOADED_LEDGER_CHECK_SQL = _LEDGER_LOADED + "SELECT * FROM loaded"

LEDGER_TOTALS_PER_TYPE_CHECK_SQL = _LEDGER_LOADED + """
SELECT type, COUNT(*)::BIGINT AS n, SUM(amount)::DECIMAL(28,2) AS total,
       COUNT(*) FILTER (WHERE from_account IS NULL)::BIGINT AS n_no_source,
       COUNT(*) FILTER (WHERE amount > 1000)::BIGINT AS n_over_1000
FROM loaded GROUP BY type
"""

NET_FLOW_PER_ACCOUNT_CHECK_SQL = _LEDGER_LOADED + """,
legs AS (SELECT to_account AS account, true AS incoming, amount FROM loaded WHERE to_account IS NOT NULL
         UNION ALL SELECT from_account, false, amount FROM loaded WHERE from_account IS NOT NULL)
SELECT account,
       COALESCE(SUM(amount) FILTER (WHERE incoming), 0)::DECIMAL(28,2) AS inflow,
       COALESCE(SUM(amount) FILTER (WHERE NOT incoming), 0)::DECIMAL(28,2) AS outflow,
       (COALESCE(SUM(amount) FILTER (WHERE incoming), 0) - COALESCE(SUM(amount) FILTER (WHERE NOT incoming), 0))::DECIMAL(28,2) AS net,
       COUNT(*) FILTER (WHERE incoming)::BIGINT AS n_in, COUNT(*) FILTER (WHERE NOT incoming)::BIGINT AS n_out
FROM legs GROUP BY account
"""
