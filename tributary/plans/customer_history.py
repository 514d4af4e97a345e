"""Every version of each customer, from the lines of the landing files in order.

A customer's lines are compared with the line before.  Lines are numbered and
compared in blocks of a file, and the blocks of a customer in a second step over one row
each, so a customer id that stands on very many lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.plans.customers import _IS_HEADER, _SPLIT, _TRIM, KEY, customer_lines, warehouse_rows

VALUES = ["name", "email", "is_active"]
BLOCK_LINES = 100_000


def customer_history(rows: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per version: a version ends where a line changes the name, email or active flag.

    ``rows`` has ``customer_id``, the ``VALUES`` and the line's ``file_path`` and
    ``line_no``, which order the lines of a customer.
    """
    block = F.struct("file_path", F.floor(F.col("line_no") / block_lines).alias("part")).alias("block")
    rows = rows.select("customer_id", block, *KEY, F.struct(*VALUES).alias("values"))
    in_block = Window.partitionBy("customer_id", "block").orderBy("line_no")
    changed = (F.col("values") != F.lag("values").over(in_block)).cast("int")
    rows = rows.withColumn("changed", F.coalesce(changed, F.lit(0))).withColumn("changes", F.sum("changed").over(in_block))

    blocks = rows.groupBy("customer_id", "block").agg(
        F.min(F.struct("line_no", "values"))["values"].alias("first"), F.max(F.struct("line_no", "values"))["values"].alias("last"), F.max("changes").alias("changes")
    )
    in_order = Window.partitionBy("customer_id").orderBy("block")
    starts = F.coalesce((F.col("first") != F.lag("last").over(in_order)).cast("int"), F.lit(1))
    blocks = blocks.withColumn("new", starts + F.col("changes"))
    so_far = F.sum("new").over(in_order)
    blocks = blocks.select(
        "customer_id", "block", (so_far - F.col("changes")).alias("version"), F.sum("new").over(Window.partitionBy("customer_id")).alias("versions")
    )
    numbered = rows.join(blocks, ["customer_id", "block"]).withColumn("version", (F.col("version") + F.col("changes")).cast("int"))
    out = numbered.groupBy("customer_id", "version", "versions").agg(F.min(F.struct(*KEY, "values")).alias("first"), F.count(F.lit(1)).alias("n_lines"))
    return out.select(
        "customer_id", "version", *(F.col(f"first.values.{c}") for c in VALUES), *(F.col(f"first.{c}") for c in KEY), "n_lines", (F.col("version") == F.col("versions")).alias("is_current")
    )


def customer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of each customer's name, email and active flag, and which one is current."""
    return customer_history(warehouse_rows(customer_lines(spark, tables_dir), keep=KEY))


# --- DuckDB SQL over the same tables stating the result, used by the tests -------------------------

CUSTOMER_VERSIONS_CHECK_SQL = f"""
WITH p AS (SELECT file_path, line_no, list_transform({_SPLIT}, lambda x: {_TRIM.format(x="x")}) AS f FROM customer_files
           WHERE NOT ({_IS_HEADER}) AND {_TRIM.format(x="line")} <> ''),
r AS (SELECT f[1] AS customer_id, f[2] || ' ' || f[3] AS name, f[4] AS email, upper(f[6]) <> 'INACTIVE' AS is_active, file_path, line_no
      FROM p WHERE len(f) >= 6),
c AS (SELECT *, (lag(name) OVER w IS NULL OR (name, email, is_active) <> (lag(name) OVER w, lag(email) OVER w, lag(is_active) OVER w))::INT AS starts
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY file_path, line_no)),
v AS (SELECT *, (SUM(starts) OVER (PARTITION BY customer_id ORDER BY file_path, line_no))::INT AS version FROM c),
g AS (SELECT customer_id, version, name, email, is_active, COUNT(*)::BIGINT AS n_lines,
             MIN(struct_pack(f := file_path, n := line_no)) AS line FROM v GROUP BY ALL)
SELECT customer_id, version, name, email, is_active, line.f AS file_path, line.n AS line_no, n_lines,
       version = MAX(version) OVER (PARTITION BY customer_id) AS is_current
FROM g
"""
