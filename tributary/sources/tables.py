"""Catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tributary.operators.rows import conform


def append_table(df: DataFrame, name: str, schema=None, path: str | None = None, partition_by: list[str] | None = None) -> None:
    """Append rows to a catalog table, creating it if it is missing.

    ``path`` places the files of a table that is created here; ``partition_by``
    names the columns that its folders are split by.
    """
    out = conform(df, schema) if schema is not None else df
    writer = out.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path and not df.sparkSession.catalog.tableExists(name):
        writer = writer.option("path", path)
    writer.saveAsTable(name)
