"""Running streaming queries to completion and reading their results.

Sinks are exactly-once on restart and never delete anything:

* append mode writes Spark's file sink (its log records committed batches);
* update and complete modes use ``foreachBatch``: each micro-batch is
  appended under ``batch_id=N`` with the id of the run that wrote it (ids
  increase with time).  A batch replayed after a restart is written again by
  the newer run, and readers keep only the newest run of each batch.  The
  current result is the last update per key (update mode) or the last batch
  (complete mode).

Checkpoints and outputs live in the shared folder (``tributary.session``).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import output_dir


def start(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append", trigger: dict | None = None):
    """Start writing ``stream`` to ``path``; returns the running query."""
    trigger = trigger or {"availableNow": True}
    if output_mode == "append":
        writer = stream.writeStream.format("parquet").option("path", path)
    else:
        run_id = new_run_id()
        writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, path, batch_id, run_id))
    return writer.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def finish(query) -> None:
    """Wait until a query has read all that is available; a failure is raised here."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def new_run_id() -> str:
    """An id that is greater than those of all earlier runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(batch: DataFrame, path: str, batch_id: int, run_id: str) -> None:
    """Append one micro-batch; if an earlier run has written it before, readers keep this one."""
    batch.withColumn("_run", F.lit(run_id)).write.mode("append").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, batch_id: int | str = "*") -> DataFrame:
    """The rows of every batch, or of one, from the newest run that wrote it."""
    try:
        df = spark.read.option("basePath", path).parquet(f"{path}/batch_id={batch_id}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            raise RuntimeError(f"the streaming query wrote no batch to {path}") from exc
        raise
    newest = df.groupBy("batch_id").agg(F.max("_run").alias("_newest"))
    return df.join(newest, "batch_id").filter(F.col("_run") == F.col("_newest")).drop("_run", "_newest")


# Columns that the window results carry along: the newest arrival in a window, and in all windows.
SEEN = "_seen"
_CLOCK = "_clock"


def start_windows(totals: DataFrame, keys: list[str], folder: str, trigger: dict | None = None):
    """Start writing the totals of a windowed aggregate; returns the running query.

    ``totals`` has ``window_end``, the ``keys`` and, as ``SEEN``, the newest arrival
    time among the rows of each window.  Each micro-batch hands over the windows
    that it changed.  Those that have ended by the newest arrival of all are marked
    as ended; the others wait, and are written again when they end.  A window without an end
    neither ends nor waits.  Windows are kept in
    the query's state, so a row counts however late it is, unless ``totals`` has
    a watermark.
    """
    spark, path, run_id = totals.sparkSession, f"{folder}/windows", new_run_id()

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        try:
            rows = changed.withColumn(_CLOCK, F.col(SEEN))
            times = rows.select(_CLOCK)
            if batch_id > 0:
                before = read_batches(spark, path, batch_id - 1)
                times = times.union(before.select(_CLOCK))
                waiting = before.where(~F.col("ended")).join(changed.select(keys), keys, "left_anti")
                rows = rows.unionByName(waiting.select(rows.columns))
            clock = times.agg(F.max(_CLOCK)).first()[0]
            rows = rows.withColumn(_CLOCK, F.lit(clock).cast(rows.schema[_CLOCK].dataType))
            write_batch(rows.withColumn("ended", F.col("window_end") <= F.col(_CLOCK)), path, batch_id, run_id)
        finally:
            changed.unpersist()

    writer = totals.writeStream.foreachBatch(write).outputMode("update")
    return writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def emitted_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every result given out so far: each window once it has ended, and again after each batch that changed it."""
    return read_batches(spark, f"{folder}/windows").where("ended").drop("ended", SEEN, _CLOCK)


def run_windows(totals: DataFrame, job: str, keys: list[str], folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Read what is available now and return the newest totals of all windows, ended or not.

    A later run with the same ``folder`` goes on from where this one stopped.
    """
    spark = totals.sparkSession
    folder = folder or output_dir(spark, job)
    finish(start_windows(totals, keys, folder, trigger))
    return latest_rows(read_batches(spark, f"{folder}/windows"), keys).select([c for c in totals.columns if c != SEEN])


def latest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Of each key, the row of the last batch that has it."""
    last = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return batches.withColumn("_r", F.row_number().over(last)).filter("_r = 1").drop("_r", "batch_id")


def read_result(spark: SparkSession, path: str, output_mode: str = "append", keys: list[str] | None = None) -> DataFrame:
    """The current result of a sink written by ``start``."""
    if output_mode == "append":
        return spark.read.parquet(path)
    df = read_batches(spark, path)
    if output_mode == "complete" or not keys:
        # The whole result is in the last batch.
        last = df.agg(F.max("batch_id")).first()[0]
        return df.filter(F.col("batch_id") == last).drop("batch_id")
    return latest_rows(df, keys)


def run_to_completion(
    stream: DataFrame,
    job: str,
    output_mode: str = "append",
    keys: list[str] | None = None,
    path: str | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Process everything available now, stop, and return the result as a batch DataFrame."""
    spark = stream.sparkSession
    base = output_dir(spark, job)
    path = path or base + "/out"
    checkpoint = checkpoint or base + "/checkpoint"
    finish(start(stream, path, checkpoint, output_mode, trigger))
    return read_result(spark, path, output_mode, keys)
