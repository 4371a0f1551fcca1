"""Session construction and scratch locations.

Jobs that must cut lineage or keep streaming checkpoints write under the
folder named by ``spark.checkpoint.dir``. On a cluster that folder is shared
storage; it is read from the session and never replaced. Only a local-mode
session without the setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "logrules", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    Adaptive execution stays on so that Spark sizes shuffle partitions,
    converts joins to broadcasts when a side proves small at run time, and
    splits skewed join partitions (one client can send a large share of all
    lines). The session time zone is UTC because every time bucket is UTC.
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
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Folder for checkpoints, state versions and written intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a fresh private folder, registered as the
    checkpoint folder; any other master must name a shared folder.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "checkpoints and state versions must survive the loss of an executor")
    folder = tempfile.mkdtemp(prefix="logrules-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder name under the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
