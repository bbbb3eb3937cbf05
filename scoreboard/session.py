"""Session settings and shared storage locations.

All jobs define days and hours in UTC, so the session time zone is pinned to
UTC before any plan is built.  Jobs that write tables put them under one
shared root: ``spark.scoreboard.outputDir`` when set, else the cluster's
``spark.checkpoint.dir``, else the SQL warehouse directory.  Each run takes a
fresh sub-folder so that no job overwrites a path another job is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.scoreboard.outputDir"


def session_settings(master: str | None = None, shuffle_partitions: int | None = None) -> dict[str, str]:
    """The settings every job here expects; master and shuffle partitions only if given, else the cluster's hold."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if master:
        settings["spark.master"] = master
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return settings


def build_session(master: str | None = None, app: str = "scoreboard", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way every job here expects."""
    builder = SparkSession.builder.appName(app)
    for key, value in (session_settings(master, shuffle_partitions) | (extra or {})).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; UTC days and hours are part of every job's meaning."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    return path or spark.conf.get("spark.checkpoint.dir", None) or None


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_root(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/scoreboard"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("/", "file:")):
        raise ValueError(f"set spark.checkpoint.dir or {OUTPUT_DIR_CONF} to a folder that the whole cluster shares")
    return warehouse.rstrip("/") + "/scoreboard"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set under the output root only when the session names none."""
    path = checkpoint_root(spark)
    if not path:
        path = output_root(spark) + "/checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
