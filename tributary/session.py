"""Session settings and shared locations.

Jobs never pick a machine-local folder on a cluster: outputs and checkpoints go
under the shared folder named by ``spark.checkpoint.dir`` (or the
``tributary.output.dir`` setting when given).  Only a local-mode session with no
such setting gets a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tributary.output.dir"

# Settings every job relies on: UTC event times, adaptive execution, and batches for
# Python steps that stay small however long the texts in them are.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


# Streaming state: RocksDB keeps large per-key state off the JVM heap, and
# changelog checkpointing uploads only the changes of each micro-batch.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tributary`` importable by the Python workers of this application.

    The package's source files are zipped on the driver and added with
    ``addPyFile`` (Spark copies the file to every executor), once per
    application.  Steps that run Python on executors call this, so a job
    works wherever the driver was started from.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext (Spark Connect) use the installed package.
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tributary-pkg-"), "tributary.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("tributary", os.path.relpath(full, package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (time zone UTC, AQE on).

    Streaming queries use the RocksDB state store unless the session already
    names another provider; a restarted query keeps the provider recorded in
    its checkpoint.  The package is shipped to the Python workers.
    """
    ship_package(spark)
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if spark.conf.get(STATE_STORE_CONF, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh temporary folder is created and set as
    the checkpoint folder; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tributary-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` in the shared location."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or shared_dir(spark) + "/outputs"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared location and read back.

    For results that are used more than once, such as written to an output and
    returned: each use then reads the rows instead of computing them again.
    """
    path = output_dir(df.sparkSession, f"{job}_rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counts(spark: SparkSession, path: str, counts: dict) -> None:
    """Write a small record of counts (e.g. rejected lines by reason) as JSON."""
    row = {k: int(v) for k, v in counts.items()}
    spark.createDataFrame([row]).coalesce(1).write.json(path)
