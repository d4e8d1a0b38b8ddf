"""Reading the raw feed tables.

Each feed is one Parquet dataset named after the feed under a root folder
(local path or any Hadoop-compatible URI).  Columns are read lazily, so
Catalyst prunes what a query does not use and pushes filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "seasons", "court_zones", "play_types", "fixtures",
    "match_headers", "box_lines", "plays", "shots",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
