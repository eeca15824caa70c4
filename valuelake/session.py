"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write (fact stores, news tables, streaming checkpoints) place their
output under the folder the cluster names in ``spark.checkpoint.dir``. That folder
is shared storage on a cluster, so restarted executors and later runs see it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "valuelake",
) -> SparkSession:
    """Build (or reuse) a local session with settings suited to small inputs.

    ``checkpoint_dir`` is set only when the session does not name one already.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _configured_dir(spark):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, stores and checkpoints.

    Read from ``spark.checkpoint.dir``. When a session names none, the job falls
    back to a subfolder of the SQL warehouse and records it as the session's
    checkpoint folder. On a cluster, a warehouse on the driver's own disk is an error:
    executors would not see the files.
    """
    value = _configured_dir(spark)
    if value:
        return value.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    on_cluster = not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if on_cluster and re.match(r"file:|/", warehouse):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    value = f"{warehouse}/_valuelake_checkpoints"
    spark.conf.set(CHECKPOINT_CONF, value)
    try:
        spark.sparkContext.setCheckpointDir(value)
    except Exception:
        pass
    return value


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this run and purpose."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
