"""Session helpers: a local session for tests and the shared workspace folder for stage tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def local_session(app: str = "orderrisk", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """Build a local session; a checkpoint folder is created only when none is configured."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder; set ``fallback`` (or a fresh temp folder) only when unset."""
    current = checkpoint_dir(spark)
    if current:
        return current
    if not fallback and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) before running jobs")
    target = fallback or tempfile.mkdtemp(prefix="orderrisk-ckpt-")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


_RUN_ID = uuid.uuid4().hex[:12]


def workspace(spark: SparkSession) -> str:
    """Folder for stage tables, models and result files.

    The setting ``orderrisk.workspace`` names a folder that outlives the process: later processes use the stage tables,
    models and results stored there for as long as the source files and the library's version stay the same. One process at a time may write to it. Without the
    setting, each process gets a folder of its own inside the shared checkpoint folder.
    """
    base = ensure_checkpoint_dir(spark)
    if kept := spark.conf.get("orderrisk.workspace", None):
        return kept.rstrip("/")
    return f"{base.rstrip('/')}/orderrisk-{_RUN_ID}"
