"""Session set-up and the shared work folder.

Jobs that write (sorted exports, cell stores, stream checkpoints) put their output under the
folder the cluster names in ``spark.checkpoint.dir``. A session without that setting, such as a
local test run, gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "kestrel",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or return a session with settings the jobs rely on.

    Times are labelled in UTC, adaptive execution re-plans joins and shuffle sizes at run time,
    and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if not (master or "").startswith("local") and not shuffle_partitions:
        # shuffles start with many small partitions, which adaptive execution merges to a good size
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = "8192"
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session without it (local
    runs and tests) gets a fresh local folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # the context appends its own id to the checkpoint folder; use the parent
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="kestrel-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Output folder of one job under the shared folder; ``fresh`` gives a new one per run."""
    base = f"{shared_folder(spark)}/kestrel/{job}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base
