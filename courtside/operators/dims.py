"""Dimensions: competitions, editions, matches, teams and rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.codes import COMPETITION_NAMES
from courtside.operators.conform import (
    CONFORMED_MATCHES_CTES, LATEST_TEAMS_SQL, ROSTER_CTES, ROSTERS_SQL,
)
from courtside.sources.staging import with_ctes


def dim_competitions(seasons: DataFrame) -> DataFrame:
    name = None
    for cid, label in COMPETITION_NAMES.items():
        cond = F.col("competition_id") == cid
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
    return (seasons.select("competition_id").distinct()
            .select("competition_id", name.alias("competition_name")).orderBy("competition_id"))


def dim_editions(seasons: DataFrame) -> DataFrame:
    def part(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    return (
        seasons.select("edition_id", "season_start_year", "season_end_year").distinct()
        .withColumn("season_name", F.concat(part("season_start_year"), F.lit("-"), part("season_end_year")))
        .orderBy("edition_id", "season_start_year", "season_end_year")
    )


def dim_matches(matches: DataFrame) -> DataFrame:
    return matches.select(
        "match_id", "edition_id", "competition_id", "competition_phase", "round_id", "round_number",
        "start_time", "home_team_id", "away_team_id", "home_score", "away_score", "home_head_coach",
        "away_head_coach", "arena", "attendance", "referees")


def dim_teams(teams: DataFrame) -> DataFrame:
    return teams.select(
        "team_id", "edition_id", "competition_id", "club_id", "full_name", "short_name",
        "abbreviated_name", "primary_color", "text_color", "logo_url")


def dim_rosters(rosters: DataFrame) -> DataFrame:
    return rosters.select(
        F.col("id").alias("roster_id"), "player_id", "team_id", "club_id", "edition_id",
        "competition_id", "nickname", "roles", "first_game", "last_game")


# ---------------------------------------------------------------- reference SQL
# Display names of the competitions, as a VALUES list for the SQL statement.
_NAMES = ", ".join(f"({cid}, '{name}')" for cid, name in COMPETITION_NAMES.items())

DIM_COMPETITIONS_SQL = f"""
SELECT s.competition_id, n.name AS competition_name
FROM (SELECT DISTINCT competition_id FROM seasons) s
LEFT JOIN (VALUES {_NAMES}) n(id, name) ON s.competition_id = n.id
ORDER BY s.competition_id"""

DIM_EDITIONS_SQL = """
SELECT edition_id, season_start_year, season_end_year,
       coalesce(CAST(season_start_year AS VARCHAR), '') || '-' ||
       coalesce(CAST(season_end_year AS VARCHAR), '') AS season_name
FROM (SELECT DISTINCT edition_id, season_start_year, season_end_year FROM seasons)
ORDER BY edition_id"""

DIM_MATCHES_SQL = with_ctes("""
SELECT match_id, edition_id, competition_id, competition_phase, round_id, round_number, start_time,
       home_team_id, away_team_id, home_score, away_score, home_head_coach, away_head_coach, arena,
       attendance, referees
FROM conformed_matches""", *CONFORMED_MATCHES_CTES)

DIM_TEAMS_SQL = LATEST_TEAMS_SQL

DIM_ROSTERS_SQL = with_ctes("""
SELECT id AS roster_id, player_id, team_id, club_id, edition_id, competition_id, nickname, roles,
       first_game, last_game
FROM rosters""", *ROSTER_CTES, ROSTERS_SQL)
