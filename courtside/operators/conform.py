"""Conformed tables: matches, events, box lines, teams and rosters.

"Match context" is the current fixture inner-joined to the current header:
it carries the competition, the phase (the fixture's round type) and both
sides' team and club ids for a played match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.functions.clock import seconds_remaining
from courtside.sources.staging import (
    BOX_STAT_COLUMNS, FIRST_BOX_SQL, FIRST_PLAYS_SQL, LATEST_FIXTURES_SQL, LATEST_HEADERS_SQL,
    PLAY_TIME_SECONDS_SQL, with_ctes,
)


def match_context(matchlist: DataFrame, headers_latest: DataFrame) -> DataFrame:
    """One row per match that has both a current fixture and a current header."""
    h = headers_latest.select(
        "match_id", "competition_id", "home_team_id", "away_team_id",
        "home_club_id", "away_club_id",
        F.col("home_score").alias("ctx_home_score"), F.col("away_score").alias("ctx_away_score"),
        F.col("home_info.full_name").alias("home_full_name"),
        F.col("away_info.full_name").alias("away_full_name"),
    )
    return matchlist.select(
        "match_id", F.col("edition_id").alias("ctx_edition_id"), "competition_phase",
    ).join(h, "match_id", "inner")


def conform_matches(matchlist: DataFrame, headers_latest: DataFrame) -> DataFrame:
    """Every listed match, played or not, with its header result and staff."""
    h = headers_latest.select(
        "match_id",
        F.col("start_time").alias("h_start_time"),
        F.col("home_score").alias("h_home_score"),
        F.col("away_score").alias("h_away_score"),
        F.col("home_info.head_coach").alias("h_home_head_coach"),
        F.col("away_info.head_coach").alias("h_away_head_coach"),
        F.col("arena").alias("h_arena"),
        F.col("attendance").alias("h_attendance"),
        F.array_join("referees", ", ").alias("h_referees"),
    )
    return matchlist.join(h, "match_id", "left").select(
        "match_id", "edition_id", "competition_id", "competition_phase", "round_id",
        "round_number", "match_status",
        F.col("h_start_time").alias("start_time"),
        "home_team_id", "away_team_id", "home_club_id", "away_club_id",
        F.col("h_home_score").alias("home_score"),
        F.col("h_away_score").alias("away_score"),
        F.col("h_home_head_coach").alias("home_head_coach"),
        F.col("h_away_head_coach").alias("away_head_coach"),
        F.col("h_arena").alias("arena"),
        F.col("h_attendance").alias("attendance"),
        F.col("h_referees").alias("referees"),
    )


def side_value(flag: str, home: str, away: str) -> "F.Column":
    """The home value when flag is true; the away value when false or NULL."""
    return F.when(F.col(flag), F.col(home)).otherwise(F.col(away))


def resolve_events(pbp: DataFrame, context: DataFrame) -> DataFrame:
    """Plays with match context, the acting team and club, clock in seconds and margin."""
    e = pbp.join(context, "match_id", "left")
    return e.select(
        F.concat_ws(
            "_", F.col("match_id").cast("string"),
            F.coalesce(F.col("player_id"), F.lit(0)).cast("string"),
            F.col("play_type").cast("string"), F.col("event_order").cast("string"),
        ).alias("id"),
        "match_id", "edition_id", "competition_id", "competition_phase", "quarter",
        "event_order", seconds_remaining().alias("seconds_remaining"),
        F.col("play_type").alias("play_type_id"), "player_id",
        side_value("is_local", "home_team_id", "away_team_id").alias("team_id"),
        side_value("is_local", "home_club_id", "away_club_id").alias("club_id"),
        "is_local", "score_home", "score_away",
        (F.col("score_home") - F.col("score_away")).alias("score_margin"),
    )


def game_boxscore(box_staged: DataFrame, context: DataFrame) -> DataFrame:
    """Whole-game line per match and player for matches with context."""
    ctx = context.select("match_id", "competition_id", "competition_phase")
    lines = box_staged.where(F.col("quarter") == 0).join(ctx, "match_id", "inner")
    w = Window.partitionBy("match_id", "player_id").orderBy(
        F.col("team_id").asc_nulls_last(), F.col("points").desc_nulls_last(),
        F.col("seconds").desc_nulls_last(), F.col("rating").desc_nulls_last(),
        F.col("club_id").asc_nulls_last(), F.col("game_role").asc_nulls_last(),
    )
    one = lines.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return one.select(
        F.concat_ws("_", F.col("match_id").cast("string"), F.col("player_id").cast("string")).alias("id"),
        "match_id", "edition_id", "competition_id", "competition_phase", "team_id", "club_id",
        "player_id", "game_role", "is_starter", "seconds", "points", "assists",
        "total_rebounds", "rating", "free_throws_made", "free_throws_attempted",
        "two_pointers_made", "two_pointers_attempted", "three_pointers_made",
        "three_pointers_attempted", "dunks", "off_rebounds", "def_rebounds", "steals",
        "turnovers", "blocks", "received_blocks", "personal_fouls", "fouls_drawn",
        "plus_minus",
    )


TEAM_FIELDS = ["full_name", "short_name", "abbreviated_name", "primary_color", "text_color", "logo_url"]


def latest_teams(headers_latest: DataFrame) -> DataFrame:
    """Team attributes from each team's highest-numbered match in an edition and competition."""
    def side(s: str):
        return F.struct(
            F.col(f"{s}_team_id").alias("team_id"), F.col(f"{s}_club_id").alias("club_id"),
            *[F.col(f"{s}_info.{f}").alias(f) for f in TEAM_FIELDS],
        )
    stacked = headers_latest.select(
        "match_id", "edition_id", "competition_id",
        F.explode(F.array(side("home"), side("away"))).alias("s"),
    ).where(F.col("s.team_id").isNotNull())
    return (
        stacked.groupBy(F.col("s.team_id").alias("team_id"), "edition_id", "competition_id")
        .agg(F.max_by(F.col("s"), F.col("match_id")).alias("s"))
        .select("team_id", "edition_id", "competition_id", "s.club_id",
                *[F.col(f"s.{f}").alias(f) for f in TEAM_FIELDS])
    )


ROSTER_KEY = ["player_id", "edition_id", "competition_id", "team_id", "club_id"]


def whole_game_lines(box_first: DataFrame, headers_latest: DataFrame) -> DataFrame:
    """Whole-game lines (quarter 0) of matches that have a header, with the match start."""
    h = headers_latest.select("match_id", "start_time", "competition_id")
    return box_first.where(F.col("quarter") == 0).join(h, "match_id", "inner")


def roster_spans(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*ROSTER_KEY).agg(
        F.min("start_time").alias("first_game"),
        F.max("start_time").alias("last_game"),
        F.count_distinct("match_id").alias("games"),
    )


def roster_roles(lines: DataFrame) -> DataFrame:
    roles = F.array_sort(F.collect_set("game_role"))
    return lines.groupBy(*ROSTER_KEY).agg(
        F.when(F.size(roles) > 0, F.array_join(roles, ", ")).alias("roles"))


def latest_rosters(lines: DataFrame) -> DataFrame:
    """Roster entry per player and team: newest identity fields, date span and roles."""
    ident = lines.groupBy("player_id", "team_id").agg(F.max_by(
        F.struct("nickname", "first_name", "last_name", "shirt_number"),
        F.struct("start_time", "match_id", "nickname", "first_name", "last_name", "shirt_number"),
    ).alias("i"))
    spans = roster_spans(lines)
    roles = roster_roles(lines).drop("edition_id", "competition_id", "club_id")
    return (
        ident.join(spans, ["player_id", "team_id"], "left")
        .join(roles, ["player_id", "team_id"], "left")
        .select(
            F.concat_ws("_", F.col("player_id").cast("string"), F.col("team_id").cast("string")).alias("id"),
            "player_id", "team_id", "club_id", "edition_id", "competition_id",
            "i.nickname", "i.first_name", "i.last_name", "i.shirt_number", "roles",
            "first_game", "last_game",
        )
    )


BOX_SUM_COLUMNS = [c for c in BOX_STAT_COLUMNS if c not in ("points", "plus_minus")]


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw feeds stating what each conformed table holds.

# Current fixture joined to current header: phase from the fixture, sides from the header.
CONTEXT_SQL = ("context", """
    SELECT f.match_id, f.edition_id AS ctx_edition_id, f.round_type AS competition_phase, h.competition_id,
           h.home_team_id,
           h.away_team_id, h.home_club_id, h.away_club_id, h.home_score, h.away_score,
           h.home_info.full_name AS home_full_name, h.away_info.full_name AS away_full_name
    FROM latest_fixtures f JOIN latest_headers h ON f.match_id = h.match_id""")
CONTEXT_CTES = (LATEST_FIXTURES_SQL, LATEST_HEADERS_SQL, CONTEXT_SQL)

CONFORMED_MATCHES_SQL = ("conformed_matches", """
    SELECT f.match_id, f.edition_id, f.competition_id, f.round_type AS competition_phase, f.round_id,
           f.round_number, f.match_status, h.start_time, f.home_team_id, f.away_team_id,
           f.home_club_id, f.away_club_id, h.home_score, h.away_score,
           h.home_info.head_coach AS home_head_coach, h.away_info.head_coach AS away_head_coach,
           h.arena, h.attendance, array_to_string(h.referees, ', ') AS referees
    FROM latest_fixtures f LEFT JOIN latest_headers h ON f.match_id = h.match_id""")
CONFORMED_MATCHES_CTES = (LATEST_FIXTURES_SQL, LATEST_HEADERS_SQL, CONFORMED_MATCHES_SQL)

CONFORM_MATCHES_SQL = with_ctes("SELECT * FROM conformed_matches", *CONFORMED_MATCHES_CTES)

RESOLVED_EVENTS_SQL = ("resolved_events", """
    SELECT concat_ws('_', p.match_id, coalesce(p.player_id, 0), p.play_type, p.event_order) AS id,
           p.match_id, p.edition_id, c.competition_id, c.competition_phase, p.quarter, p.event_order,
           CAST(60 * p.minute + p.second AS INTEGER) AS seconds_remaining, p.play_type AS play_type_id,
           p.player_id,
           CASE WHEN p.is_home THEN c.home_team_id ELSE c.away_team_id END AS team_id,
           CASE WHEN p.is_home THEN c.home_club_id ELSE c.away_club_id END AS club_id,
           p.is_home AS is_local, p.score_home, p.score_away, p.score_home - p.score_away AS score_margin
    FROM first_plays p LEFT JOIN context c ON p.match_id = c.match_id""")
RESOLVED_EVENTS_CTES = (*CONTEXT_CTES, FIRST_PLAYS_SQL, RESOLVED_EVENTS_SQL)

RESOLVE_EVENTS_SQL = with_ctes("SELECT * FROM resolved_events", *RESOLVED_EVENTS_CTES)

GAME_BOX_SQL = ("game_box", f"""
    SELECT concat_ws('_', match_id, player_id) AS id, match_id, edition_id, competition_id,
           competition_phase, team_id, club_id, player_id, game_role, is_starter, seconds, points,
           assists, total_rebounds, rating, free_throws_made, free_throws_attempted, two_pointers_made,
           two_pointers_attempted, three_pointers_made, three_pointers_attempted, dunks, off_rebounds,
           def_rebounds, steals, turnovers, blocks, received_blocks, personal_fouls, fouls_drawn,
           plus_minus
    FROM (SELECT b.*, {PLAY_TIME_SECONDS_SQL} AS seconds, c.competition_id, c.competition_phase
          FROM first_box b JOIN context c ON b.match_id = c.match_id WHERE b.quarter = 0)
    QUALIFY row_number() OVER (PARTITION BY match_id, player_id
        ORDER BY team_id ASC NULLS LAST, points DESC NULLS LAST, seconds DESC NULLS LAST,
                 rating DESC NULLS LAST, club_id ASC NULLS LAST, game_role ASC NULLS LAST) = 1""")
GAME_BOX_CTES = (*CONTEXT_CTES, FIRST_BOX_SQL, GAME_BOX_SQL)

GAME_BOXSCORE_SQL = with_ctes("SELECT * FROM game_box", *GAME_BOX_CTES)

TEAMS_SQL = ("teams", """
    SELECT team_id, edition_id, competition_id, club_id, info.full_name AS full_name,
           info.short_name AS short_name, info.abbreviated_name AS abbreviated_name,
           info.primary_color AS primary_color, info.text_color AS text_color, info.logo_url AS logo_url
    FROM (SELECT match_id, edition_id, competition_id, home_team_id AS team_id, home_club_id AS club_id,
                 home_info AS info FROM latest_headers
          UNION ALL
          SELECT match_id, edition_id, competition_id, away_team_id, away_club_id, away_info
          FROM latest_headers)
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id, edition_id, competition_id ORDER BY match_id DESC) = 1""")
TEAMS_CTES = (LATEST_HEADERS_SQL, TEAMS_SQL)

LATEST_TEAMS_SQL = with_ctes("SELECT * FROM teams", *TEAMS_CTES)

ROSTER_LINES_SQL = ("roster_lines", """
    SELECT b.*, h.start_time, h.competition_id
    FROM first_box b JOIN latest_headers h ON b.match_id = h.match_id WHERE b.quarter = 0""")
ROSTER_SPANS_CTE = ("spans", """
    SELECT player_id, edition_id, competition_id, team_id, club_id, min(start_time) AS first_game,
           max(start_time) AS last_game, count(DISTINCT match_id) AS games
    FROM roster_lines GROUP BY player_id, edition_id, competition_id, team_id, club_id""")
ROSTER_ROLES_CTE = ("roles", """
    SELECT player_id, edition_id, competition_id, team_id, club_id,
           string_agg(DISTINCT game_role, ', ' ORDER BY game_role) AS roles
    FROM roster_lines GROUP BY player_id, edition_id, competition_id, team_id, club_id""")
ROSTERS_SQL = ("rosters", """
    SELECT concat_ws('_', i.player_id, i.team_id) AS id, i.player_id, i.team_id, s.club_id, s.edition_id,
           s.competition_id, i.nickname, i.first_name, i.last_name, i.shirt_number, r.roles,
           s.first_game, s.last_game
    FROM (SELECT player_id, team_id, nickname, first_name, last_name, shirt_number FROM roster_lines
          QUALIFY row_number() OVER (PARTITION BY player_id, team_id
              ORDER BY start_time DESC, match_id DESC, nickname DESC, first_name DESC, last_name DESC,
                       shirt_number DESC) = 1) i
    LEFT JOIN spans s ON i.player_id = s.player_id AND i.team_id = s.team_id
    LEFT JOIN roles r ON i.player_id = r.player_id AND i.team_id = r.team_id""")
ROSTER_CTES = (LATEST_HEADERS_SQL, FIRST_BOX_SQL, ROSTER_LINES_SQL, ROSTER_SPANS_CTE, ROSTER_ROLES_CTE)

ROSTER_SPANS_SQL = with_ctes("SELECT * FROM spans", *ROSTER_CTES)
ROSTER_ROLES_SQL = with_ctes("SELECT * FROM roles", *ROSTER_CTES)
LATEST_ROSTERS_SQL = with_ctes("SELECT * FROM rosters", *ROSTER_CTES, ROSTERS_SQL)
