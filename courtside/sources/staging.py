"""Staging: one typed row per feed element, current or first load chosen.

Feeds are reloaded: fixtures and headers change as a match is played, so the
latest load of a match is the current one; detail payloads (box scores,
plays, shots) are written once, so the first delivery of a match is kept and
later redeliveries are ignored.

Both selections are skew-safe.  "Latest" is an aggregation (max_by) with
map-side partial aggregation; "first delivery" drops later deliveries where they
are read, by a broadcast list of the matches delivered more than once, so a match
redelivered many times never lands in one task.  Only what is left is
shuffled, once and by match, which serves all later work per match as well.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.clock import play_time_seconds

# Columns that identify a row of each detail feed; rows equal in them are copies.
FIXTURE_KEY = ["match_id", "fetched_at"]
HEADER_KEY = ["match_id", "fetched_at"]
BOX_KEY = ["match_id", "fetched_at", "team_id", "quarter", "player_id"]
PLAY_KEY = ["match_id", "fetched_at", "event_order"]
SHOT_KEY = ["match_id", "fetched_at", "shot_id"]

SIDE_FIELDS = [
    "full_name", "short_name", "abbreviated_name", "primary_color",
    "text_color", "logo_url", "head_coach",
]


def latest_load(df: DataFrame, key: str = "match_id") -> DataFrame:
    """The row of each key with the latest fetched_at (exact copies are interchangeable)."""
    cols = df.columns
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("_row"))
        .select("_row.*")
    )


def first_delivery(df: DataFrame, copy_key: list[str]) -> DataFrame:
    """Rows of each match's earliest load, exact copies once, partitioned by match_id."""
    again = df.groupBy("match_id").agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")).where(
        "_first < _last").select(F.col("match_id").alias("_match"), "_first")
    is_later = (F.col("match_id") == F.col("_match")) & (F.col("fetched_at") > F.col("_first"))
    kept = df.where("match_id is not null and fetched_at is not null").join(F.broadcast(again), is_later, "left_anti")
    # One load of a match is left, so copies are equal in the other key columns.  Sorting them
    # needs less memory than gathering rows by key, and leaves each match in order.
    copies = Window.partitionBy(*[c for c in copy_key if c != "fetched_at"]).orderBy("fetched_at")
    is_first = F.lag(F.lit(1)).over(copies).isNull()
    return kept.repartition("match_id").withColumn("_is_first", is_first).where("_is_first").drop("_is_first")


def stage_competition(seasons: DataFrame) -> DataFrame:
    return seasons.select(
        "competition_id", "edition_id", "season_start_year", "season_end_year",
        "is_current", "current_edition_id", F.explode("weeks").alias("w"),
    ).select(
        "competition_id", "edition_id", "season_start_year", "season_end_year",
        "is_current", "current_edition_id",
        F.col("w.week_id").alias("week_id"),
        F.col("w.description").alias("week_description"),
        F.col("w.start_date").alias("week_start_date"),
    )


def stage_matchlist(fixtures: DataFrame) -> DataFrame:
    return latest_load(fixtures).select(
        "match_id", "edition_id", "competition_id", "round_id", "round_number",
        F.col("round_type").alias("competition_phase"), "group_id", "subphase_id",
        "subphase_number", "week_id", "match_status", "home_club_id", "away_club_id",
        "home_team_id", "away_team_id", "home_wins", "home_losses", "away_wins",
        "away_losses", "serie_data", "fetched_at",
    )


def latest_headers(headers: DataFrame) -> DataFrame:
    """Current header of each match with every raw column kept."""
    return latest_load(headers)


def stage_match_header(headers: DataFrame) -> DataFrame:
    h = latest_headers(headers)
    sides = []
    for field in SIDE_FIELDS:
        for side in ("home", "away"):
            sides.append(F.col(f"{side}_info.{field}").alias(f"{side}_{field}"))
    return h.select(
        "match_id", "edition_id", "competition_id", "start_time", "match_status",
        "current_quarter", "home_score", "away_score", "home_bonus", "away_bonus",
        "is_half_time", "has_play_by_play", "home_team_id", "home_club_id",
        "away_team_id", "away_club_id", *sides, "fetched_at",
    )


def first_box_lines(box_lines: DataFrame) -> DataFrame:
    """Box-score rows of each match's first delivery, all raw columns, with seconds played."""
    return first_delivery(box_lines, BOX_KEY).withColumn("seconds", play_time_seconds("play_time"))


BOX_STAT_COLUMNS = [
    "points", "rating", "plus_minus", "free_throws_made", "free_throws_attempted",
    "two_pointers_made", "two_pointers_attempted", "three_pointers_made",
    "three_pointers_attempted", "dunks", "assists", "off_rebounds", "def_rebounds",
    "total_rebounds", "steals", "turnovers", "blocks", "received_blocks",
    "personal_fouls", "fouls_drawn",
]


def stage_boxscore(box_lines: DataFrame) -> DataFrame:
    return first_box_lines(box_lines).select(
        "match_id", "edition_id", "team_id", "club_id", "quarter", "player_id",
        "nickname", "game_role", "is_starter", "play_time", "seconds", *BOX_STAT_COLUMNS,
    )


def stage_play_by_play(plays: DataFrame) -> DataFrame:
    return first_delivery(plays, PLAY_KEY).select(
        "match_id", "edition_id", "event_order", "quarter", "minute", "second",
        "play_type", "player_id", F.col("is_home").alias("is_local"), "score_home",
        "score_away", "play_tag", "license_type",
    )


def play_code(col: str) -> "F.Column":
    """A play code given as text: a whole number after trimming white space, else NULL."""
    t = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def stage_match_shots(shots: DataFrame) -> DataFrame:
    return first_delivery(shots, SHOT_KEY).select(
        "match_id", "shot_id", "edition_id", "competition_id",
        play_code("play_type").alias("play_type_id"), "pos_x", "pos_y", "quarter",
        "minute", "second", "score_home", "score_away", "player_id",
        F.col("is_home").alias("is_local"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw feeds (registered as views by feed name) that
# state what each staging query returns; tests compare the Spark result with
# them.  Shared steps are named common table expressions, joined by with_ctes.

def with_ctes(body: str, *ctes: tuple[str, str]) -> str:
    """A statement with the given (name, query) pairs as its WITH clause, in order."""
    seen, parts = set(), []
    for name, sql in ctes:
        if name not in seen:
            seen.add(name)
            parts.append(f"{name} AS ({sql})")
    recursive = any(re.search(rf"\b{name}\b", sql) for name, sql in ctes)
    head = "WITH RECURSIVE " if recursive else "WITH "
    return (f"{head}{', '.join(parts)} " if parts else "") + body


# Latest load of each fixture; exact copies once.
LATEST_FIXTURES_SQL = ("latest_fixtures", """
    SELECT DISTINCT f.* FROM fixtures f
    JOIN (SELECT match_id, max(fetched_at) AS m FROM fixtures GROUP BY match_id) l
      ON f.match_id = l.match_id AND f.fetched_at = l.m""")

# Latest load of each match header; exact copies once.
LATEST_HEADERS_SQL = ("latest_headers", """
    SELECT DISTINCT h.* FROM match_headers h
    JOIN (SELECT match_id, max(fetched_at) AS m FROM match_headers GROUP BY match_id) l
      ON h.match_id = l.match_id AND h.fetched_at = l.m""")


def _first_delivery_sql(name: str, feed: str) -> tuple[str, str]:
    return (name, f"""
    SELECT DISTINCT x.* FROM {feed} x
    JOIN (SELECT match_id, min(fetched_at) AS m FROM {feed} GROUP BY match_id) e
      ON x.match_id = e.match_id AND x.fetched_at = e.m""")


FIRST_BOX_SQL = _first_delivery_sql("first_box", "box_lines")
FIRST_PLAYS_SQL = _first_delivery_sql("first_plays", "plays")
FIRST_SHOTS_SQL = _first_delivery_sql("first_shots", "shots")

# play_time "MM:SS" in seconds; anything else NULL.
PLAY_TIME_SECONDS_SQL = """CASE WHEN regexp_full_match(play_time, '[0-9]+:[0-5][0-9]')
    THEN CAST(split_part(play_time, ':', 1) AS BIGINT) * 60 + CAST(split_part(play_time, ':', 2) AS BIGINT) END"""

STAGE_COMPETITION_SQL = """
SELECT competition_id, edition_id, season_start_year, season_end_year, is_current, current_edition_id,
       w.week_id AS week_id, w.description AS week_description, w.start_date AS week_start_date
FROM (SELECT *, unnest(weeks) AS w FROM seasons)"""

STAGE_MATCHLIST_SQL = with_ctes("""
SELECT match_id, edition_id, competition_id, round_id, round_number, round_type AS competition_phase,
       group_id, subphase_id, subphase_number, week_id, match_status, home_club_id, away_club_id,
       home_team_id, away_team_id, home_wins, home_losses, away_wins, away_losses, serie_data, fetched_at
FROM latest_fixtures""", LATEST_FIXTURES_SQL)

STAGE_MATCH_HEADER_SQL = with_ctes("""
SELECT match_id, edition_id, competition_id, start_time, match_status, current_quarter, home_score,
       away_score, home_bonus, away_bonus, is_half_time, has_play_by_play, home_team_id, home_club_id,
       away_team_id, away_club_id,
       home_info.full_name AS home_full_name, away_info.full_name AS away_full_name,
       home_info.short_name AS home_short_name, away_info.short_name AS away_short_name,
       home_info.abbreviated_name AS home_abbreviated_name, away_info.abbreviated_name AS away_abbreviated_name,
       home_info.primary_color AS home_primary_color, away_info.primary_color AS away_primary_color,
       home_info.text_color AS home_text_color, away_info.text_color AS away_text_color,
       home_info.logo_url AS home_logo_url, away_info.logo_url AS away_logo_url,
       home_info.head_coach AS home_head_coach, away_info.head_coach AS away_head_coach, fetched_at
FROM latest_headers""", LATEST_HEADERS_SQL)

STAGE_BOXSCORE_SQL = with_ctes(f"""
SELECT match_id, edition_id, team_id, club_id, quarter, player_id, nickname, game_role, is_starter,
       play_time, {PLAY_TIME_SECONDS_SQL} AS seconds, points, rating, plus_minus, free_throws_made,
       free_throws_attempted, two_pointers_made, two_pointers_attempted, three_pointers_made,
       three_pointers_attempted, dunks, assists, off_rebounds, def_rebounds, total_rebounds, steals,
       turnovers, blocks, received_blocks, personal_fouls, fouls_drawn
FROM first_box""", FIRST_BOX_SQL)

STAGE_PLAY_BY_PLAY_SQL = with_ctes("""
SELECT match_id, edition_id, event_order, quarter, minute, second, play_type, player_id,
       is_home AS is_local, score_home, score_away, play_tag, license_type
FROM first_plays""", FIRST_PLAYS_SQL)

# The play code of a shot as a whole number after trimming spaces; else NULL.
SHOT_CODE_SQL = """CASE WHEN regexp_full_match(trim(play_type), '[+-]?[0-9]+')
    THEN TRY_CAST(trim(play_type) AS INTEGER) END"""

STAGE_MATCH_SHOTS_SQL = with_ctes(f"""
SELECT match_id, shot_id, edition_id, competition_id, {SHOT_CODE_SQL} AS play_type_id, pos_x, pos_y,
       quarter, minute, second, score_home, score_away, player_id, is_home AS is_local
FROM first_shots""", FIRST_SHOTS_SQL)
