"""Session helpers: building a session and finding shared storage for job output.

Jobs write tables, checkpoints and stream state under the folder the cluster
names in ``spark.checkpoint.dir``; that folder lives on storage every executor
can reach.  A local session with no such setting gets a fresh folder of its
own; a cluster session without it is refused, since a machine-local folder
would not survive the loss of that machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs rely on.  Catalyst's constraint propagation re-derives every
# constraint for each of the 38 parsed and scaled features, which made planning
# slow; it only infers redundant not-null filters here, so the jobs turn it off.
JOB_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    # Streams remember every id they have seen, which may not fit in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Set :data:`JOB_SETTINGS` on the session (idempotent); returns the session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "clusterwatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC time, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir``.  When it is unset on a local session a new
    folder is made and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint`` works too; on a cluster an unset value is an error.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage; "
            "jobs keep their output and checkpoints there"
        )
    folder = tempfile.mkdtemp(prefix="clusterwatch-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/runs/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
