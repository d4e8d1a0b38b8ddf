"""Which load of each payload the store keeps, and writing the kept loads.

Fixtures and headers change while a match is played, so the newest load
replaces the older ones.  Detail payloads (box score, plays, shots) are
written once: the first delivery is kept and redeliveries are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.sources import staging

REPLACED = ("fixtures", "match_headers")
WRITTEN_ONCE = ("box_lines", "plays", "shots")


def _loads(df: DataFrame, dataset: str) -> DataFrame:
    keep = F.max if dataset in REPLACED else F.min
    return (
        df.where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(keep("fetched_at").alias("kept_fetched_at"),
             F.count_distinct("fetched_at").alias("loads"))
        .select(F.lit(dataset).alias("dataset"), "match_id", "kept_fetched_at", "loads")
    )


def land_match_payloads(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset and match: the kept load and how many loads arrived."""
    out = None
    for dataset in REPLACED + WRITTEN_ONCE:
        part = _loads(feeds[dataset], dataset)
        out = part if out is None else out.unionByName(part)
    return out


def kept_payload_rows(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of each dataset that the store keeps."""
    return {
        "fixtures": staging.latest_load(feeds["fixtures"]),
        "match_headers": staging.latest_load(feeds["match_headers"]),
        "box_lines": staging.first_delivery(feeds["box_lines"], staging.BOX_KEY),
        "plays": staging.first_delivery(feeds["plays"], staging.PLAY_KEY),
        "shots": staging.first_delivery(feeds["shots"], staging.SHOT_KEY),
    }


def write_kept_payloads(feeds: dict[str, DataFrame], target: str) -> list[str]:
    """Writes the kept loads under target/dataset=<name>/edition_id=<id>/.

    Each dataset goes to its own new folder through Spark's committer, which
    writes _SUCCESS only when the job has written every file; an existing
    folder is never overwritten.
    """
    paths = []
    for dataset, rows in kept_payload_rows(feeds).items():
        path = f"{target.rstrip('/')}/dataset={dataset}"
        (rows.repartitionByRange("edition_id", "match_id")
         .sortWithinPartitions("edition_id", "match_id")
         .write.mode("errorifexists").partitionBy("edition_id").parquet(path))
        paths.append(path)
    return paths


# ---------------------------------------------------------------- reference SQL
def _loads_sql(dataset: str) -> str:
    keep = "max" if dataset in REPLACED else "min"
    return (f"SELECT '{dataset}' AS dataset, match_id, {keep}(fetched_at) AS kept_fetched_at, "
            f"count(DISTINCT fetched_at) AS loads FROM {dataset} WHERE match_id IS NOT NULL GROUP BY match_id")


LAND_MATCH_PAYLOADS_SQL = "\nUNION ALL\n".join(_loads_sql(d) for d in REPLACED + WRITTEN_ONCE)
