"""Session helpers: the shared work folder and the settings airlock expects."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Datasets created without an explicit location and lineage cuts live
    there, so every executor can reach them.  The setting must be present:
    a cluster names a shared folder, tests set their own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared work folder."""
    return f"{work_dir(spark)}/airlock/{label}-{uuid.uuid4().hex[:12]}"


RECOMMENDED_CONF = {
    # Instants are compared and truncated in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions,
    # and switch a join to broadcast only once the measured side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
