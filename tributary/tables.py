"""Loading the workload's tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder under a base directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.session import configure


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read one table; ``columns`` prunes the scan to what the job uses.

    Jobs work in UTC, so this also applies ``tributary.session.configure``.
    """
    configure(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger=None) -> DataFrame:
    """Read one table as a file stream with its stored schema.

    A table stored as a folder (always the case on object stores) is the
    stream source; a single local file is picked out of ``base_dir`` by name.
    """
    configure(spark)
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    reader = spark.readStream.schema(schema).format("parquet")
    path = table_path(base_dir, name)


    if "://" in path or os.path.isdir(path):
        source = path
    else:
        source = base_dir
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source)
