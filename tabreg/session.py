"""Session helpers: a local session for development, and the shared work area for job outputs."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC timestamps, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tabreg") -> SparkSession:
    """A local-mode session for development and tests (a cluster session comes from spark-submit)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is always read, never replaced. Only a
    local session may leave it unset: it gets a fresh local folder. On a cluster a local folder
    would be lost with its machine, so the missing setting is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("spark.checkpoint.dir must name a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="tabreg-checkpoints-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_dir(spark: SparkSession, name: str, of: str | None = None) -> str:
    """A folder for one job's outputs under the shared checkpoint area.

    With ``of`` (the job's input folder) it is the same folder on every call, so a rerun replaces
    or resumes the earlier output. Without, it is a new one.
    """
    base = ensure_checkpoint_dir(spark)
    suffix = f"-{hashlib.md5(of.encode()).hexdigest()[:12] if of else uuid.uuid4().hex[:12]}"
    return f"{base}/tabreg/{name}{suffix}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
