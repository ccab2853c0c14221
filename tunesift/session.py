"""Spark session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tunesift.output.dir"


def build_session(master: str = "local[*]", app_name: str = "tunesift",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job assumes: UTC, AQE, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: tunesift.output.dir, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no output folder: set tunesift.output.dir or spark.checkpoint.dir to a shared path")
    return base.rstrip("/") + "/tunesift-tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so no run writes over another's data."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
