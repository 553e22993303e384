"""Session set-up and the shared storage folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins
# and partition counts from runtime sizes, splits skewed join and rebalance
# partitions, and coalesces small shuffle partitions. Capturing the Python call
# site of every column expression (for error messages) costs milliseconds per
# expression, and the cleaning plans build hundreds of them, so it is off.
# The jobs run unattended, so the web UI is off as well.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "refinery", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a fresh folder of its own; on a cluster the
    setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except (AttributeError, NotImplementedError):
        sc = None  # a remote session: only the setting can name the folder
    current = (sc.getCheckpointDir() if sc is not None else None) or configured
    if current:
        return current
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor shares")
    folder = tempfile.mkdtemp(prefix="refinery-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of the job ``name``."""
    return join_path(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with single slashes; works for local paths and URIs alike."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
