"""Spark session defaults and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is planned for: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed
# partitions, and a UTC session keeps timestamps free of daylight-saving gaps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "normsmith",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one partition of the largest shuffle fits an
    executor core's memory (AQE coalesces small ones at runtime).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that names none gets a folder under its warehouse.  On a
    cluster that may be one machine's own disk, so there the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_checkpoint_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one streaming query run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_checkpoint_location(spark: SparkSession, name: str) -> str:
    """A named folder under the checkpoint root that a restarted query reuses."""
    return f"{checkpoint_root(spark)}/{name}"
