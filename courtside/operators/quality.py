"""Key checks: uniqueness and not-null of a table's id column.

Each check returns the offending keys, so an empty result means it passed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.conform import (
    CONFORMED_MATCHES_CTES, GAME_BOX_CTES, RESOLVED_EVENTS_CTES, ROSTER_CTES, ROSTERS_SQL, TEAMS_CTES,
)
from courtside.operators.shots import SHOT_CTES
from courtside.sources.staging import with_ctes


def check_unique(df: DataFrame, key: str, table: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("unique").alias("check"),
                    F.col(key).cast("string").alias("key_value"), F.col("occurrences").cast("long")))


def check_not_null(df: DataFrame, key: str, table: str) -> DataFrame:
    return (df.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 0)
            .select(F.lit(table).alias("table_name"), F.lit("not_null").alias("check"),
                    F.lit(None).cast("string").alias("key_value"), F.col("occurrences").cast("long")))


def check_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """Both checks in one pass: NULL keys form a group of their own."""
    missing, n = F.col(key).isNull(), F.count(F.lit(1)).cast("long").alias("occurrences")
    return df.groupBy(key).agg(n).where(missing | (F.col("occurrences") > 1)).select(
        F.lit(table).alias("table_name"), F.when(missing, "not_null").otherwise("unique").alias("check"),
        F.col(key).cast("string").alias("key_value"), "occurrences")


def key_quality_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Both checks on each (table, id column); one row per offending key."""
    return reduce(DataFrame.unionByName, (check_key(df, key, name) for name, (df, key) in tables.items()))


# ---------------------------------------------------------------- reference SQL
def _checks_sql(table: str, cte: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'unique' AS \"check\", CAST({key} AS VARCHAR) AS key_value, "
            f"count(*) AS occurrences FROM {cte} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1 "
            f"UNION ALL SELECT '{table}', 'not_null', NULL, count(*) FROM {cte} WHERE {key} IS NULL "
            f"HAVING count(*) > 0")


KEY_QUALITY_REPORT_SQL = with_ctes("\nUNION ALL\n".join([
    _checks_sql("game_boxscore", "game_box", "id"),
    _checks_sql("conform_matches", "conformed_matches", "match_id"),
    _checks_sql("resolve_events", "resolved_events", "id"),
    _checks_sql("latest_rosters", "rosters", "id"),
    _checks_sql("classify_shots", "classified_shots", "id"),
    _checks_sql("latest_teams", "teams", "team_id"),
]), *GAME_BOX_CTES, *CONFORMED_MATCHES_CTES, *RESOLVED_EVENTS_CTES, *ROSTER_CTES, ROSTERS_SQL,
    *SHOT_CTES, *TEAMS_CTES)
