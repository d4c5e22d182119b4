"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast
# choice, partition coalescing to ~128 MB, skew-join splitting) and UTC
# session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tallyspark", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shuffle_partitions_for(
    input_bytes: int, partition_bytes: int = 512 << 20, cores: int = 8, most: int = 100_000
) -> int:
    """Shuffle partition count for jobs reading ``input_bytes``.

    One partition per ``partition_bytes`` of input (at least two waves of
    ``cores`` tasks, at most ``most`` so map outputs stay manageable), so each
    reduce task holds about that much and fits in executor memory; adaptive
    execution then merges partitions that turn out small. 100 TB of deliveries
    gives the cap of 100,000 partitions of about 1 GB input each.
    """
    return min(most, max(2 * cores, -(-input_bytes // partition_bytes)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need scratch tables write them there, never to a machine-local
    folder. Raises when the session names no such folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
