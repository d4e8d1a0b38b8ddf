"""What to crawl next, decided over the payloads already landed.

The league's API is walked catalogue -> rounds -> fixture lists -> match
payloads.  These functions make each choice with DataFrame operations, so
the crawl plan for many seasons is computed in one distributed job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.sources.staging import (
    LATEST_FIXTURES_SQL, LATEST_HEADERS_SQL, latest_headers, stage_matchlist, with_ctes,
)

FINALIZED = "FINALIZED"


def round_keys(seasons: DataFrame) -> DataFrame:
    """Every (edition, round) named by the season catalogue."""
    return (
        seasons.select("edition_id", F.explode("round_ids").alias("round_id"))
        .where(F.col("round_id").isNotNull())
        .distinct()
    )


def select_rounds(seasons: DataFrame, incremental: bool = True,
                  editions: Iterable[int] = ()) -> DataFrame:
    """Rounds to crawl: the current edition when incremental, else the listed editions, else all."""
    rounds = round_keys(seasons)
    editions = list(editions)
    if incremental:
        current = seasons.select(F.col("current_edition_id").alias("edition_id")).distinct()
        return rounds.join(current, "edition_id", "left_semi")
    if editions:
        return rounds.where(F.col("edition_id").isin(editions))
    return rounds


def played_rounds(fixtures: DataFrame) -> DataFrame:
    """Rounds of the current fixture list with at least one finished match."""
    return (
        stage_matchlist(fixtures)
        .where(F.col("match_status") == FINALIZED)
        .groupBy("edition_id", "round_id")
        .agg(F.count(F.lit(1)).alias("finished"))
    )


def match_keys(fixtures: DataFrame) -> DataFrame:
    """Distinct (edition, match) pairs of any fixture load, played or not."""
    return fixtures.select("edition_id", "match_id").dropna().distinct()


def finalized_matches(headers: DataFrame) -> DataFrame:
    """Matches whose current header says they are finished."""
    return (
        latest_headers(headers)
        .where(F.col("match_status") == FINALIZED)
        .select("match_id", "edition_id", "competition_id", "has_play_by_play")
    )


def landed_matches(df: DataFrame, payload: str) -> DataFrame:
    return df.select("match_id").distinct().withColumn("payload", F.lit(payload))


def ingest_due_payloads(headers: DataFrame, box_lines: DataFrame, plays: DataFrame,
                        shots: DataFrame) -> DataFrame:
    """Detail payloads still to fetch for finished matches.

    The box score is due for every finished match; plays and shots only when
    the header says play-by-play exists.  Payloads already landed are removed
    with an anti join.
    """
    pbp = F.coalesce(F.col("has_play_by_play"), F.lit(False))
    due = finalized_matches(headers).select(
        "match_id", "edition_id", "competition_id",
        F.explode(F.array_compact(F.array(
            F.lit("box_score"),
            F.when(pbp, F.lit("plays")),
            F.when(pbp, F.lit("shots")),
        ))).alias("payload"),
    )
    landed = (
        landed_matches(box_lines, "box_score")
        .unionByName(landed_matches(plays, "plays"))
        .unionByName(landed_matches(shots, "shots"))
    )
    return due.join(landed, ["match_id", "payload"], "left_anti").select(
        "match_id", "edition_id", "competition_id", "payload")


# ---------------------------------------------------------------- reference SQL

ROUND_KEYS_SQL = """
SELECT DISTINCT edition_id, round_id
FROM (SELECT edition_id, unnest(round_ids) AS round_id FROM seasons)
WHERE round_id IS NOT NULL"""

# The nightly incremental choice: rounds of an edition some season names as current.
SELECT_ROUNDS_SQL = f"""
SELECT DISTINCT edition_id, round_id FROM ({ROUND_KEYS_SQL})
WHERE edition_id IN (SELECT current_edition_id FROM seasons)"""

PLAYED_ROUNDS_SQL = with_ctes("""
SELECT edition_id, round_id, count(*) AS finished
FROM latest_fixtures WHERE match_status = 'FINALIZED'
GROUP BY edition_id, round_id""", LATEST_FIXTURES_SQL)

MATCH_KEYS_SQL = """
SELECT DISTINCT edition_id, match_id FROM fixtures
WHERE edition_id IS NOT NULL AND match_id IS NOT NULL"""

FINALIZED_MATCHES_SQL = with_ctes("""
SELECT match_id, edition_id, competition_id, has_play_by_play
FROM latest_headers WHERE match_status = 'FINALIZED'""", LATEST_HEADERS_SQL)

INGEST_DUE_PAYLOADS_SQL = with_ctes("""
SELECT d.match_id, d.edition_id, d.competition_id, d.payload
FROM (
  SELECT match_id, edition_id, competition_id, 'box_score' AS payload FROM finalized
  UNION ALL SELECT match_id, edition_id, competition_id, 'plays' FROM finalized WHERE has_play_by_play
  UNION ALL SELECT match_id, edition_id, competition_id, 'shots' FROM finalized WHERE has_play_by_play
) d
WHERE NOT (d.payload = 'box_score' AND d.match_id IN (SELECT match_id FROM box_lines))
  AND NOT (d.payload = 'plays' AND d.match_id IN (SELECT match_id FROM plays))
  AND NOT (d.payload = 'shots' AND d.match_id IN (SELECT match_id FROM shots))""",
    LATEST_HEADERS_SQL, ("finalized", "SELECT * FROM latest_headers WHERE match_status = 'FINALIZED'"))
