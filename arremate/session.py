"""Session settings and small planning helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution re-plans joins and partition
# counts from runtime sizes, and skewed shuffle partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their stores, stream checkpoints and lineage cuts below it, so
    that every executor and a restarted driver can reach them.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state")
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/arremate/{purpose}/{uuid.uuid4().hex}"
