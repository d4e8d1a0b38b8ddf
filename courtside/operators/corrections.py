"""Later deliveries of a match whose rows the warehouse ignores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

IDENTITY = {"box_lines": ["team_id", "quarter", "player_id"], "plays": ["event_order"], "shots": ["shot_id"]}


def ignored_corrections(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and match delivered more than once: rows kept, added later, and changed later.

    A row counts as changed if its latest copy differs in any column but fetched_at.
    """
    def one(name: str) -> DataFrame:
        rows, identity = feeds[name], ["match_id", *IDENTITY[name]]
        content = F.to_json(F.struct(*[c for c in rows.columns if c != "fetched_at"]))
        loads = rows.groupBy("match_id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")).where(
            "first < last")
        # Few matches are delivered again, but one of them may hold many of the feed's rows.  Broadcast, its
        # rows stay where they are read and are merged there, instead of meeting in one task.
        again = F.broadcast(loads)
        copies = rows.select(*identity, "fetched_at", F.sha2(content, 256).alias("content")).join(
            again.select("match_id"), "match_id", "left_semi").groupBy(*identity).agg(
            F.min("fetched_at").alias("from"), F.min_by("content", "fetched_at").alias("old"),
            F.max_by("content", "fetched_at").alias("new"))
        kept = F.col("from") == F.col("first")
        return copies.join(again, "match_id").groupBy("match_id").agg(
            F.first("first").alias("first_fetched_at"), F.first("last").alias("last_fetched_at"),
            F.count_if(kept).alias("kept_rows"), F.count_if(~kept).alias("added_rows"),
            F.count_if(kept & (F.col("old") != F.col("new"))).alias("changed_rows")).select(F.lit(name).alias("dataset"), "*")

    return reduce(DataFrame.unionByName, map(one, IDENTITY))
