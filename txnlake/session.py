"""Session setup and the shared work folder.

Every time rule in this package is stated in UTC, so jobs pin the session time
zone to UTC. Jobs that write tables (RAW appends, audits, quarantine, exports,
stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``; only when that is unset (local runs, tests) is a
fresh local folder chosen and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "txnlake", master: str | None = None, **conf: str) -> SparkSession:
    """Create or fetch a session with the settings these jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Shuffle partitions are coalesced toward this size after each stage.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        # Stored SILVER is searched for the hash slots of a batch, which may be this many.
        "spark.sql.parquet.pushdown.inFilterThreshold": "2000",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Read and write zoneless timestamps as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints that jobs write.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a fresh local folder is made and registered, which is only
    suitable for single-machine runs.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="txnlake-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A unique, not yet existing folder under the work root for one job run."""
    return os.path.join(work_root(spark), "txnlake", f"{name}-{uuid.uuid4().hex}")
