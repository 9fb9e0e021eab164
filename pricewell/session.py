"""Session construction and the shared working folder.

Jobs that write intermediate or output tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). On a cluster that folder must be set
by the deployment; in local mode, when it is unset, a fresh folder is created for the
session so that tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC session time so timestamp arithmetic is
# wall-clock exact, adaptive execution for runtime re-planning and skew splits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # exact deduplication of streams keeps every id: on disk, not in executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "pricewell", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (session conf or SparkContext). If it is unset
    and the session runs in local mode, a new folder is made and registered; on a
    cluster an unset folder is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="pricewell-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return folder


def job_dir(spark: SparkSession, job: str, *parts: object) -> str:
    """A deterministic folder for one job's outputs, keyed by its inputs.

    The same job over the same inputs always lands in the same folder, so a rerun
    replaces its own earlier output instead of adding to it.
    """
    token = hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/pricewell/{job}/{token}"
