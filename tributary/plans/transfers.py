"""Binary transfer records (``transfer_records``, message shape): forwarding and archiving."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tributary.functions.records import decode_transfers as decode_records
from tributary.functions.records import encode_transfers
from tributary.schemas import ARCHIVED_TRANSFER
from tributary.session import output_dir, staged, write_counts
from tributary.sources.files import read_records, write_records
from tributary.sources.topics import write_topic
from tributary.tables import read_table

log = logging.getLogger(__name__)


def decode_transfers(messages: DataFrame, failures: Observation | None = None) -> DataFrame:
    """Decoded records with their position; values that fail to decode are
    dropped and counted in ``failures``."""
    df = decode_records(messages.select("partition", "offset", "value"))
    if failures is not None:
        df = df.observe(failures, F.count(F.when(F.col("_transfer").isNull(), 1)).alias("undecodable"))
    return df.filter(F.col("_transfer").isNotNull()).select("partition", "offset", "_transfer.*")


def forward_high_value_binary_job(spark: SparkSession, tables_dir: str, limit: float = 100.0) -> DataFrame:
    """Republish decoded transfers with amount > ``limit`` under a null key,
    re-encoded in the same binary form; logs how many values failed."""
    failures = Observation("transfer_decode")
    decoded = decode_transfers(read_table(spark, tables_dir, "transfer_records"), failures)
    high = decoded.filter(F.col("amount") > limit)
    path = output_dir(spark, "forward_high_value_binary")
    out = encode_transfers(high, "from_account", "to_account", "amount").withColumn("key", F.lit(None).cast("binary"))
    write_topic(out, topic="transfers-high-value", path=path + "/topic")
    log.info("forward_high_value_binary: %s", failures.get)
    write_counts(spark, path + "/rejects", failures.get)
    return spark.read.parquet(path + "/topic").select("partition", "offset", "from_account", "to_account", "amount")


def archive_transfers_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the decoded records as Avro files, whose schema requires all three fields, and return what they hold.

    Messages that don't decode are written unchanged to ``rejects``, beside the
    ``records``, under ``folder``.
    """
    folder = folder or output_dir(spark, "archive_transfers")
    decoded = staged(decode_records(read_table(spark, tables_dir, "transfer_records")), "archive_transfers")
    write_records(decoded.where(F.col("_transfer").isNotNull()).select("_transfer.*"), f"{folder}/records", ARCHIVED_TRANSFER)
    decoded.where(F.col("_transfer").isNull()).drop("_transfer").write.parquet(f"{folder}/rejects")
    return read_records(spark, f"{folder}/records", ARCHIVED_TRANSFER)
