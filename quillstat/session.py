"""Spark session setup with the configuration that the jobs are tuned for."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# This much stored text holds about a million words, each of which becomes a row to sort or hash.
TASK_BYTES = 8 * 1024 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``spark-submit`` supplies master, memory and partition defaults."""
    builder = SparkSession.builder.appName("quillstat").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def create_sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Create a session based on ``spark`` that scales task count, not task size, with the input.

    Its configuration is isolated, so other work in ``spark`` is not affected.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_settings = {
        "spark.sql.shuffle.partitions": max(
            partitions, math.ceil(input_bytes / TASK_BYTES)
        ),
        "spark.sql.files.maxPartitionBytes": 2 * TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4 * TASK_BYTES,
    }
    for name, size in partition_settings.items():
        session.conf.set(name, str(size))
    return session
