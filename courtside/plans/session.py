"""Spark session settings for the warehouse jobs."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

#: Rows take up to 60 times as much memory in sorts and windows as in compressed shuffle files.
PARTITION_SIZE = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

DEFAULTS = {
    **PARTITION_SIZE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "courtside",
                  extra: dict[str, str] | None = None) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app)
    conf = {**DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def limit_partitions(spark: SparkSession) -> None:
    """Keeps small shuffle partitions from being merged into ones that fill a task's memory.

    A size that the session sets itself stays.
    """
    for key, size in PARTITION_SIZE.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


#: Bytes of stored feed for each shuffle partition; in a shuffle its rows take three to four times as much.
FEED_SHARE = 1 << 20
PLANNED = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def spread_input(spark: SparkSession, *paths: str) -> None:
    """Plans shuffles in as many partitions as the largest of these inputs needs, so that tasks keep their size as it grows.

    Paths may be patterns.  Spark merges partitions that turn out small.  The number is only ever raised.
    """
    def size(path: str) -> int:
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(pattern) or [])

    needed = max(map(size, paths)) // FEED_SHARE
    plain, planned = int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(PLANNED, None) or 0)
    if planned or needed > plain:
        spark.conf.set(PLANNED, str(max(needed, planned, plain)))


def planned_partitions(spark: SparkSession) -> int:
    """The number of partitions that shuffles are planned in, before Spark merges small ones."""
    return int(spark.conf.get(PLANNED, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables, set once per session.

    It is the shared folder that the cluster names in spark.checkpoint.dir.  Only a
    local session that names none gets a temporary one; elsewhere that is an error,
    because executors would each write to a disk of their own.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            d = tempfile.mkdtemp(prefix="courtside-checkpoint-")
        context.setCheckpointDir(d)
    return context.getCheckpointDir()
