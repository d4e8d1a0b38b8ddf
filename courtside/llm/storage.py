"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in spark.checkpoint.dir; a temporary one only for a local session without it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith(("local[", "local")) or "cluster" in spark.sparkContext.master:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="corpus-")


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder and read back: a lost executor loses nothing.

    Spark deletes the shuffle files of a finished step once its driver has collected the
    step's plan as garbage, which could take long by itself.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(frame.schema).parquet(path)
