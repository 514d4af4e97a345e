"""Retail customer jobs over landing CSV files.

Input table ``customer_files``: file_path, line_no, line (raw text).  The
file format is ``customer_id,first_name,last_name,email,country,status``.
Splitting follows Java's rules (see ``tributary.functions.text``); each job
states whether quotes count, whether fields are trimmed and how headers are
recognised, because the customer pipelines differ in exactly these points.
All jobs are narrow (no shuffle) except the per-file summary.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import LOOSE_EMAIL, STRICT_EMAIL, java_trim, split_keep_trailing, whole_match
from tributary.operators.rows import route_column, split_records, with_column_once
from tributary.schemas import CUSTOMER_COLUMNS, CUSTOMER_HEADER, WAREHOUSE_CUSTOMER
from tributary.session import output_dir, staged, write_counts
from tributary.sources.files import write_csv, write_lines
from tributary.sources.services import Acceptor, post_rows
from tributary.sources.tables import append_table
from tributary.tables import read_table

log = logging.getLogger(__name__)

KEY = ["file_path", "line_no"]


def customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_files", ["file_path", "line_no", "line"])


def parse_plain(lines: DataFrame, trim_fields: bool = False) -> DataFrame:
    """Split at every comma (quotes mean nothing), drop trailing empty fields,
    mark header lines; the six named columns are set only on six-field lines."""
    return split_records(lines, "line", CUSTOMER_COLUMNS, trim_fields=trim_fields, header=CUSTOMER_HEADER)


def six_field_customers(lines: DataFrame) -> DataFrame:
    """Non-header lines with exactly six fields, untrimmed."""
    parsed = parse_plain(lines)
    return parsed.filter(~F.col("is_header") & (F.col("n_fields") == 6)).select(*KEY, *CUSTOMER_COLUMNS)


def active_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose status is ACTIVE in any letter case (white space counts)."""
    df = six_field_customers(customer_lines(spark, tables_dir))
    return df.filter(F.upper("status") == "ACTIVE")


def email_checks(df: DataFrame, col: str = "email") -> DataFrame:
    """Flag each e-mail under the strict rule and the loose sample pattern."""
    e = F.col(col)
    return df.withColumn("strict_ok", F.coalesce(whole_match(e, STRICT_EMAIL), F.lit(False))).withColumn(
        "loose_ok", F.coalesce(whole_match(e, LOOSE_EMAIL), F.lit(False))
    )


def email_check_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer line: strict and loose e-mail validity."""
    df = email_checks(six_field_customers(customer_lines(spark, tables_dir)))
    return df.select(*KEY, "customer_id", "email", "strict_ok", "loose_ok")


def enriched_line(df: DataFrame) -> Column:
    """id,first last,email,country,status,ENRICHED with no quoting."""
    return F.concat_ws(
        ",",
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")),
        "email",
        "country",
        "status",
        F.lit("ENRICHED"),
    )


def enrich_customers(customers: DataFrame) -> DataFrame:
    return customers.withColumn("line", enriched_line(customers))


def enrich_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer line: the enriched report line."""
    return enrich_customers(six_field_customers(customer_lines(spark, tables_dir))).select(*KEY, "line")


# --- normalise ---------------------------------------------------------------------

NORMALIZED_COLUMNS = ["customer_id", "full_name", "email", "country", "status"]


def normalize_customers(lines: DataFrame) -> DataFrame:
    """Six-field, non-header lines; fields trimmed, names joined, country upper-cased."""
    parsed = parse_plain(lines, trim_fields=True)
    ok = parsed.filter(~F.col("is_header") & (F.col("n_fields") == 6))
    return ok.select(
        *KEY,
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
        F.upper("country").alias("country"),
        "status",
    )


def normalize_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise customers and write them as CSV text lines with a header."""
    out = staged(normalize_customers(customer_lines(spark, tables_dir)), "normalize_customers")
    path = output_dir(spark, "normalize_customers")
    lines = out.select(F.concat_ws(",", *NORMALIZED_COLUMNS).alias("line"))
    write_lines(lines, path, header=",".join(NORMALIZED_COLUMNS), suffix=".csv")
    return out


# --- quarantine: valid and invalid outputs ---------------------------------------------


def quarantine_customers(lines: DataFrame) -> DataFrame:
    """Skip each file's first line and lines blank after trimming; split the
    trimmed line keeping trailing empty fields; six trimmed fields are valid,
    anything else is quarantined with the trimmed line."""
    trimmed = java_trim("line")
    df = with_column_once(lines.filter(F.col("line_no") != 1), "_t", trimmed).filter(F.col("_t") != "")
    df = df.withColumn("_f", split_keep_trailing("_t"))
    ok = F.size("_f") == 6
    cols = [F.when(ok, java_trim(F.get(F.col("_f"), i))).alias(c) for i, c in enumerate(CUSTOMER_COLUMNS)]
    return df.select(
        *KEY,
        F.when(ok, F.lit("valid")).otherwise(F.lit("invalid")).alias("route"),
        *cols,
        F.when(~ok, F.col("_t")).alias("raw_line"),
    )


def quarantine_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid customers as CSV lines and quarantined lines unchanged,
    each to its own output, in one pass partitioned by route."""
    routed = staged(quarantine_customers(customer_lines(spark, tables_dir)), "quarantine_customers")
    path = output_dir(spark, "quarantine_customers")
    out_line = F.when(F.col("route") == "valid", F.concat_ws(",", *CUSTOMER_COLUMNS)).otherwise(F.col("raw_line"))
    routed.select("route", out_line.alias("value")).write.partitionBy("route").text(path)
    return routed


# --- route: valid, invalid, inactive ------------------------------------------------


def route_customers(lines: DataFrame) -> DataFrame:
    """Route each non-header line: not six fields is invalid, status INACTIVE
    (any case, untrimmed) is inactive, anything else is valid."""
    parsed = parse_plain(lines).filter(~F.col("is_header"))
    rules = [
        ("invalid", F.col("n_fields") != 6),
        ("inactive", F.upper("status") == "INACTIVE"),
    ]
    return parsed.withColumn("route", route_column(rules, "valid"))


def route_customers_job(spark: SparkSession, tables_dir: str, single_file: bool = True) -> DataFrame:
    """Write each route to its own text output, in one pass.

    With ``single_file`` (the default) rows are hash-partitioned by route so
    each route's output is one file written by one task; for large inputs
    pass ``single_file=False`` to write every route with full parallelism.
    Valid rows are written as ``customer_id,first_name last_name,email,
    country,status``; the others as the raw line.
    """
    routed = route_customers(customer_lines(spark, tables_dir)).select(*KEY, "route", "line", *CUSTOMER_COLUMNS)
    routed = staged(routed, "route_customers")
    path = output_dir(spark, "route_customers")
    valid_line = F.concat_ws(
        ",", "customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")), "email", "country", "status"
    )
    out_line = F.when(F.col("route") == "valid", valid_line).otherwise(F.col("line"))
    out = routed.select("route", out_line.alias("value"))
    if single_file:
        out = out.repartition("route")
    out.write.partitionBy("route").text(path)
    return routed.select(*KEY, "route", "line")


def customer_route_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per landing file and route (valid, invalid, inactive, header)."""
    parsed = parse_plain(customer_lines(spark, tables_dir))
    rules = [
        ("header", F.col("is_header")),
        ("invalid", F.col("n_fields") != 6),
        ("inactive", F.upper("status") == "INACTIVE"),
    ]
    tagged = parsed.withColumn("route", route_column(rules, "valid"))
    return tagged.groupBy("file_path", "route").agg(F.count(F.lit(1)).alias("n_lines"))


# --- load into the warehouse table ----------------------------------------------------


def warehouse_rows(lines: DataFrame, rejected: Observation | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Header and blank lines skipped; trimmed fields; fewer than six fields
    rejected (counted in ``rejected``), extra fields ignored.  ``keep`` names
    columns of ``lines`` to carry along."""
    parsed = parse_plain(lines, trim_fields=True).filter(~F.col("is_header") & (java_trim("line") != ""))
    if rejected is not None:
        parsed = parsed.observe(rejected, F.count(F.when(F.col("n_fields") < 6, 1)).alias("rejected_lines"))
    ok = parsed.filter(F.col("n_fields") >= 6)
    f = F.col("fields")
    return ok.select(
        F.get(f, 0).alias("customer_id"),
        F.concat(F.get(f, 1), F.lit(" "), F.get(f, 2)).alias("name"),
        F.get(f, 3).alias("email"),
        (F.upper(F.get(f, 5)) != "INACTIVE").alias("is_active"),
        *keep,
    )


def load_customers_job(spark: SparkSession, tables_dir: str, table: str = "warehouse_customers") -> DataFrame:
    """Append accepted customers to a catalog table (created if missing) and
    return the rows that this run appended."""
    rejected = Observation("rejected")
    rows = warehouse_rows(customer_lines(spark, tables_dir), rejected)
    path = output_dir(spark, "load_customers")
    accepted = staged(rows, "load_customers")
    append_table(accepted, table, WAREHOUSE_CUSTOMER, path=path + "/table")
    log.info("load_customers: %s rejected lines", rejected.get.get("rejected_lines"))
    write_counts(spark, path + "/rejects", rejected.get)
    return accepted


# --- clean: quote-aware CSV, post, write -------------------------------------------------

# A comma that an even number of quotes follows, so that it stands outside quotes.
_SEPARATOR = r',(?=[^"]*+(?:"[^"]*+"[^"]*+)*+\z)'


def quoted_fields(line: Column) -> Column:
    """Split one line as quote-aware CSV: commas inside double quotes do not
    separate, surrounding quotes are removed and doubled quotes unescaped.
    Empty fields stay empty strings, trailing ones included."""
    # Lines without quotes, nearly all, need no look ahead from each comma.
    raw = F.when(F.contains(line, F.lit('"')), F.split(line, _SEPARATOR, -1)).otherwise(F.split(line, ",", -1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'\A"[\s\S]*"\z'), F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        ).otherwise(f),
    )


def clean_customers(lines: DataFrame) -> DataFrame:
    """Skip each file's first line; quote-aware six-field rows whose status is
    ACTIVE ignoring case (untrimmed) and whose e-mail is strictly valid."""
    body = lines.filter((F.col("line_no") != 1) & (java_trim("line") != ""))
    parsed = with_column_once(body, "_c", quoted_fields(F.col("line")))
    fields = [F.get(F.col("_c"), i).alias(c) for i, c in enumerate(CUSTOMER_COLUMNS)]
    df = parsed.filter(F.size("_c") == 6).select(*KEY, *fields)
    return df.filter((F.upper("status") == "ACTIVE") & F.coalesce(whole_match("email", STRICT_EMAIL), F.lit(False)))


def clean_customers_job(spark: SparkSession, tables_dir: str, sender=None) -> DataFrame:
    """Keep active customers with a valid e-mail, post each one to the
    customer service and write them as CSV with a header.

    The posting step runs once: its output is staged as Parquet, and both
    the CSV and the returned rows come from that stage.  ``sender`` is a
    factory of the service client (one client per worker); without one, an
    in-process service accepts every request, and the accepted requests are
    written as JSON lines next to the other outputs.
    """
    kept = clean_customers(customer_lines(spark, tables_dir))
    path = output_dir(spark, "clean_customers")
    posted = staged(post_rows(kept, sender or Acceptor(), cols=CUSTOMER_COLUMNS), "clean_customers")
    if sender is None:
        requests = posted.select(F.to_json(F.struct(*CUSTOMER_COLUMNS)).alias("line"))
        write_lines(requests, path + "/posted", suffix=".jsonl")
    failed = posted.filter(~F.col("posted")).count()
    if failed:
        log.error("clean_customers: %d posts failed", failed)
    write_counts(spark, path + "/post_failures", {"failed_posts": failed})
    write_csv(posted.select(*CUSTOMER_COLUMNS), path + "/csv")
    return posted.drop("posted")


# --- latest state per customer ----------------------------------------------------------


def customer_latest_state(lines: DataFrame) -> DataFrame:
    """One row per customer id: the fields of its latest six-field line.

    Fields are trimmed; "latest" is the greatest (file_path, line_no), so a
    later line marking a customer INACTIVE wins.  ``n_lines`` counts all of
    the id's lines.  Both come from one aggregate that every task applies to
    its own lines first, so a customer with many lines never gathers them in
    one task.
    """
    parsed = parse_plain(lines, trim_fields=True).filter(~F.col("is_header") & (F.col("n_fields") == 6))
    latest = F.max(F.struct(*KEY, *CUSTOMER_COLUMNS[1:])).alias("latest")
    out = parsed.groupBy("customer_id").agg(latest, F.count(F.lit(1)).alias("n_lines"))
    return out.select("customer_id", "latest.*", "n_lines").select(
        "customer_id",
        *KEY,
        "first_name",
        "last_name",
        "email",
        F.upper("country").alias("country"),
        F.upper("status").alias("status"),
        (F.upper("status") != "INACTIVE").alias("is_active"),
        "n_lines",
    )


def customer_latest_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id: the fields of its latest line, active flag and line count."""
    return customer_latest_state(customer_lines(spark, tables_dir))


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

# Comma fields with trailing empty fields removed, as Java's String.split.
_SPLIT = r"CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_IS_HEADER = "lower(line) = 'customer_id,first_name,last_name,email,country,status'"
_SIX = "f[1] AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email, f[5] AS country, f[6] AS status"

ACTIVE_CUSTOMERS_CHECK_SQL = f"""
WITH p AS (SELECT file_path, line_no, line, {_SPLIT} AS f FROM customer_files)
SELECT file_path, line_no, {_SIX} FROM p
WHERE NOT ({_IS_HEADER}) AND len(f) = 6 AND upper(f[6]) = 'ACTIVE'
"""

EMAIL_FLAGS_CHECK_SQL = rf"""
WITH p AS (SELECT file_path, line_no, line, {_SPLIT} AS f FROM customer_files)
SELECT file_path, line_no, f[1] AS customer_id, f[4] AS email,
       regexp_full_match(f[4], '[A-Za-z0-9_.\-]+@[A-Za-z0-9_.\-]+\.[A-Za-z]{{2,6}}') AS strict_ok,
       regexp_full_match(f[4], '[^@\s\x0B]+@[^@\s\x0B]+\.[^@.\s\x0B]+') AS loose_ok
FROM p WHERE NOT ({_IS_HEADER}) AND len(f) = 6
"""

ENRICHED_LINES_CHECK_SQL = f"""
WITH p AS (SELECT file_path, line_no, line, {_SPLIT} AS f FROM customer_files)
SELECT file_path, line_no, f[1] || ',' || f[2] || ' ' || f[3] || ',' || f[4] || ',' || f[5] || ',' || f[6] || ',ENRICHED' AS line
FROM p WHERE NOT ({_IS_HEADER}) AND len(f) = 6
"""

NORMALIZED_CUSTOMERS_CHECK_SQL = f"""
WITH p AS (SELECT file_path, line_no, line,
                  list_transform({_SPLIT}, lambda x: {_TRIM.format(x="x")}) AS f FROM customer_files)
SELECT file_path, line_no, f[1] AS customer_id, f[2] || ' ' || f[3] AS full_name, f[4] AS email,
       upper(f[5]) AS country, f[6] AS status
FROM p WHERE NOT ({_IS_HEADER}) AND len(f) = 6
"""

QUARANTINE_ROUTES_CHECK_SQL = f"""
WITH t AS (SELECT file_path, line_no, {_TRIM.format(x="line")} AS tl FROM customer_files WHERE line_no <> 1),
p AS (SELECT file_path, line_no, tl, list_transform(string_split(tl, ','), lambda x: {_TRIM.format(x="x")}) AS f FROM t WHERE tl <> '')
SELECT file_path, line_no, CASE WHEN len(f) = 6 THEN 'valid' ELSE 'invalid' END AS route,
       CASE WHEN len(f) = 6 THEN f[1] END AS customer_id, CASE WHEN len(f) = 6 THEN f[2] END AS first_name,
       CASE WHEN len(f) = 6 THEN f[3] END AS last_name, CASE WHEN len(f) = 6 THEN f[4] END AS email,
       CASE WHEN len(f) = 6 THEN f[5] END AS country, CASE WHEN len(f) = 6 THEN f[6] END AS status,
       CASE WHEN len(f) <> 6 THEN tl END AS raw_line
FROM p
"""

CUSTOMER_ROUTES_CHECK_SQL = f"""
WITH p AS (SELECT file_path, line_no, line, {_SPLIT} AS f FROM customer_files)
SELECT file_path, line_no,
       CASE WHEN len(f) <> 6 THEN 'invalid' WHEN upper(f[6]) = 'INACTIVE' THEN 'inactive' ELSE 'valid' END AS route, line
FROM p WHERE NOT ({_IS_HEADER})
"""

ROUTE_COUNTS_PER_FILE_CHECK_SQL = f"""
WITH p AS (SELECT file_path, line_no, line, {_SPLIT} AS f FROM customer_files)
SELECT file_path,
       CASE WHEN {_IS_HEADER} THEN 'header' WHEN len(f) <> 6 THEN 'invalid'
            WHEN upper(f[6]) = 'INACTIVE' THEN 'inactive' ELSE 'valid' END AS route,
       COUNT(*)::BIGINT AS n_lines
FROM p GROUP BY 1, 2
"""

WAREHOUSE_CUSTOMERS_CHECK_SQL = f"""
WITH p AS (SELECT line, list_transform({_SPLIT}, lambda x: {_TRIM.format(x="x")}) AS f FROM customer_files
           WHERE NOT ({_IS_HEADER}) AND {_TRIM.format(x="line")} <> '')
SELECT f[1] AS customer_id, f[2] || ' ' || f[3] AS name, f[4] AS email, upper(f[6]) <> 'INACTIVE' AS is_active
FROM p WHERE len(f) >= 6
"""

LATEST_CUSTOMER_STATE_CHECK_SQL = f"""
WITH p AS (SELECT file_path, line_no, line, list_transform({_SPLIT}, lambda x: {_TRIM.format(x="x")}) AS f FROM customer_files),
c AS (SELECT f[1] AS customer_id, file_path, line_no, f[2] AS first_name, f[3] AS last_name, f[4] AS email,
             f[5] AS country, f[6] AS status FROM p WHERE NOT ({_IS_HEADER}) AND len(f) = 6),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_path DESC, line_no DESC) AS rn,
             COUNT(*) OVER (PARTITION BY customer_id) AS n_lines FROM c)
SELECT customer_id, file_path, line_no, first_name, last_name, email, upper(country) AS country, upper(status) AS status,
       upper(status) <> 'INACTIVE' AS is_active, n_lines::BIGINT AS n_lines
FROM r WHERE rn = 1
"""
