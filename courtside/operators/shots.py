"""Shot chart: positions, court zones, classification and shot facts.

Zones come from the fixed court_zones lookup (14 rows).  Rather than a band
join, which Spark can only run as a nested loop, the lookup is read once and
turned into one CASE expression: the zone is then a projection evaluated in
whole-stage code, with no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.functions import codes
from courtside.functions.clock import seconds_remaining
from courtside.functions.geometry import angle, court_x, court_y, distance
from courtside.operators.conform import CONTEXT_CTES, RESOLVED_EVENTS_CTES, side_value
from courtside.sources.staging import FIRST_SHOTS_SQL, SHOT_CODE_SQL, with_ctes

FREE_THROW_ZONE = 14
FAR_COURT_ZONE = 13
FAR_COURT_DISTANCE = 14000
# Zones 1-12 are chosen by distance and angle bands; the lowest matching id wins.
BANDED_ZONES = (1, 12)


def zone_bands(court_zones: DataFrame) -> list[tuple[int, int, int, int, int]]:
    """The banded zones of the lookup, lowest id first (a fixed-size table)."""
    rows = (court_zones.where(F.col("zone_id").between(*BANDED_ZONES))
            .select("zone_id", "dist_min", "dist_max", "ang_min", "ang_max")
            .orderBy("zone_id").collect())  # zone ids are unique: twelve rows
    return [tuple(r) for r in rows]


def zone_expression(bands, play_type: Column, dist: Column, ang: Column) -> Column:
    """Zone of a shot from unrounded distance and angle."""
    expr = (F.when(play_type.isin(*codes.FREE_THROWS), F.lit(FREE_THROW_ZONE))
            .when(dist.isNull() | ang.isNull(), F.lit(None))
            .when(dist > FAR_COURT_DISTANCE, F.lit(FAR_COURT_ZONE)))
    for zone_id, dmin, dmax, amin, amax in bands:
        expr = expr.when(dist.between(dmin, dmax) & ang.between(amin, amax), F.lit(zone_id))
    return expr.cast("long")


def with_geometry(shots: DataFrame) -> DataFrame:
    """Adds millimetre coordinates, unrounded distance and angle, and the swapped output axes."""
    px, py = court_x(), court_y()
    return (
        shots.withColumn("_px", px).withColumn("_py", py)
        .withColumn("_dist", distance(F.col("_px"), F.col("_py")))
        .withColumn("_ang", angle(F.col("_px"), F.col("_py")))
        .withColumn("x", F.col("_py"))
        .withColumn("y", F.col("_px"))
        .withColumn("distance_mm", F.round(F.col("_dist"), 2))
        .withColumn("angle_deg", F.round(F.col("_ang"), 2))
    )


def shot_geometry(shots_staged: DataFrame) -> DataFrame:
    return with_geometry(shots_staged).select("match_id", "shot_id", "x", "y", "distance_mm", "angle_deg")


def with_zone(shots_geo: DataFrame, bands) -> DataFrame:
    return shots_geo.withColumn(
        "zone_id", zone_expression(bands, F.col("play_type_id"), F.col("_dist"), F.col("_ang")))


def assign_shot_zones(shots_staged: DataFrame, court_zones: DataFrame) -> DataFrame:
    return with_zone(with_geometry(shots_staged), zone_bands(court_zones)).select(
        "match_id", "shot_id", "zone_id")


def with_value(shots: DataFrame) -> DataFrame:
    """Adds whether each staged shot was made and what it is worth."""
    return shots.withColumns({
        "is_made": F.coalesce(F.col("play_type_id").isin(*codes.MADE_SHOT_CODES), F.lit(False)),
        "shot_value": F.when(F.col("play_type_id").isin(*codes.THREE_POINT_CODES), 3)
                       .when(F.col("play_type_id").isin(*codes.FREE_THROWS), 1).otherwise(2)})


def _classified(shots: DataFrame, context: DataFrame) -> DataFrame:
    ctx = context.select("match_id", "competition_phase", "home_team_id", "away_team_id",
                         "home_club_id", "away_club_id")
    return (
        with_value(shots).join(ctx, "match_id", "left")
        .withColumn("team_id", side_value("is_local", "home_team_id", "away_team_id"))
        .withColumn("club_id", side_value("is_local", "home_club_id", "away_club_id"))
        .withColumn("seconds_remaining", seconds_remaining())
        .withColumn("id", F.concat_ws("_", F.col("match_id").cast("string"), F.col("shot_id")))
    )


def classify_shots(shots_staged: DataFrame, context: DataFrame) -> DataFrame:
    return _classified(shots_staged, context).select(
        "id", "match_id", "shot_id", "edition_id", "competition_id", "competition_phase",
        "player_id", "team_id", "club_id", "quarter", "seconds_remaining", "play_type_id",
        "is_made", "shot_value",
    )


SHOT_FACT_COLUMNS = [
    "match_id", "shot_id", "edition_id", "competition_id", "competition_phase", "player_id",
    "team_id", "club_id", "quarter", "seconds_remaining", "x", "y", "distance_mm", "angle_deg",
    "zone_id", "shot_zone_basic", "shot_zone_area", "shot_zone_range", "shot_value", "is_made",
    "score_team", "score_opp", "score_margin", "is_clutch",
]


def is_clutch(quarter: Column, seconds: Column, margin: Column) -> Column:
    """Last five minutes of the fourth quarter or overtime, with the margin at most five."""
    late = ((quarter == 4) & (seconds <= 300)) | (quarter > 4)
    return F.coalesce(late & (margin <= 5), F.lit(False))


def shot_facts(shots_staged: DataFrame, context: DataFrame, court_zones: DataFrame,
               bands=None) -> DataFrame:
    """Every staged shot with geometry, zone labels, shooter-side score and the clutch flag."""
    bands = zone_bands(court_zones) if bands is None else bands
    labels = court_zones.select(
        "zone_id", "shot_zone_basic", "shot_zone_area", "shot_zone_range")
    s = _classified(with_zone(with_geometry(shots_staged), bands), context)
    home = F.col("team_id") == F.col("home_team_id")
    s = (
        s.withColumn("score_team", F.when(home, F.col("score_home")).otherwise(F.col("score_away")))
        .withColumn("score_opp", F.when(home, F.col("score_away")).otherwise(F.col("score_home")))
        .withColumn("score_margin", F.abs(F.col("score_team") - F.col("score_opp")))
        .withColumn("is_clutch", is_clutch(F.col("quarter"), F.col("seconds_remaining"), F.col("score_margin")))
    )
    return s.join(labels, "zone_id", "left").select(*SHOT_FACT_COLUMNS)


SHOT_MATCH_KEY = ["match_id", "quarter", "player_id", "team_id", "seconds_remaining", "play_type_id"]
# The profile's established join: same match, quarter, clock, player and team, any event type.
CLOCK_MATCH_KEY = ["match_id", "quarter", "player_id", "team_id", "seconds_remaining"]


def event_lookahead(events: DataFrame, shot_events_only: bool = True) -> DataFrame:
    """Events with the play types of the next three events of the match.

    The shared event frame carries them already (see sequences.quarter_frame);
    other event frames get them from a window over the match.
    """
    if all(f"_match_next{i}" in events.columns for i in (1, 2, 3)):
        nxt = [F.col(f"_match_next{i}") for i in (1, 2, 3)]
    else:
        w = Window.partitionBy("match_id").orderBy("event_order")
        nxt = [F.lead("play_type_id", i).over(w) for i in (1, 2, 3)]
    e = events.select(*SHOT_MATCH_KEY, "event_order", *[n.alias(f"_next{i}") for i, n in enumerate(nxt, 1)])
    return e.where(F.col("play_type_id").isin(*codes.SHOT_EVENTS)) if shot_events_only else e


def creation_flags(lookahead: DataFrame) -> DataFrame:
    fouls = codes.FOULS_WITH_FREE_THROWS
    return lookahead.select(
        *SHOT_MATCH_KEY, "event_order",
        F.coalesce(F.col("play_type_id").isin(*codes.DUNK_CODES), F.lit(False)).alias("ev_dunk"),
        F.coalesce(F.col("_next1").isin(*codes.ASSISTS_ON_FIELD_GOALS), F.lit(False)).alias("ev_assisted"),
        F.coalesce(F.col("_next1").isin(*fouls) | F.col("_next2").isin(*fouls) | F.col("_next3").isin(*fouls),
                   F.lit(False)).alias("ev_and_one"),
    )


def _flag_columns(j: DataFrame) -> DataFrame:
    return j.select(
        "match_id", "shot_id", "event_order",
        F.coalesce("ev_dunk", F.lit(False)).alias("is_dunk"),
        F.coalesce("ev_assisted", F.lit(False)).alias("is_assisted"),
        F.coalesce("ev_and_one", F.lit(False)).alias("is_and_one"),
    )


def shot_creation_flags(shots_classified: DataFrame, events: DataFrame) -> DataFrame:
    """Dunk, assisted and and-one flags of each shot from the events that follow it.

    A shot matches every shot event of the same match, quarter, player, team,
    clock and play type, so two events at one clock both match two shots.
    """
    flags = creation_flags(event_lookahead(events))
    s = shots_classified.select("shot_id", *SHOT_MATCH_KEY)
    return _flag_columns(s.join(flags, SHOT_MATCH_KEY, "left"))


def shot_creation_flags_by_clock(shots_classified: DataFrame, events: DataFrame) -> DataFrame:
    """Creation flags as the shooting profile has always counted them.

    Each shot joins every event (of any type) with the same match, quarter,
    player, team and clock; repeated events at one clock multiply the shot.
    """
    flags = creation_flags(event_lookahead(events, shot_events_only=False)).drop("play_type_id")
    s = shots_classified.select("shot_id", *CLOCK_MATCH_KEY)
    return _flag_columns(s.join(flags, CLOCK_MATCH_KEY, "left"))


def shot_creation_flags_by_ordinal(shots_classified: DataFrame, events: DataFrame) -> DataFrame:
    """Creation flags with each shot matched to at most one event.

    Shots and events that share match, quarter, player, team, clock and play
    type are paired by their rank within that group (events by event_order,
    shots by shot number), so two free throws at one clock give two pairs,
    not four.
    """
    flags = creation_flags(event_lookahead(events))
    w_e = Window.partitionBy(*SHOT_MATCH_KEY).orderBy("event_order")
    flags = flags.withColumn("_ordinal", F.row_number().over(w_e))
    w_s = Window.partitionBy(*SHOT_MATCH_KEY).orderBy(F.length("shot_id"), "shot_id")
    s = shots_classified.select("shot_id", *SHOT_MATCH_KEY).withColumn("_ordinal", F.row_number().over(w_s))
    return _flag_columns(s.join(flags, [*SHOT_MATCH_KEY, "_ordinal"], "left"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw feeds stating what each shot table holds.

# Staged shots with millimetre position (old 0-100 grid rescaled), unrounded distance and angle.
SHOTS_GEO_SQL = ("shots_geo", f"""
    SELECT *, sqrt(px * px + py * py) AS dist, degrees(atan2(py, abs(px))) AS ang
    FROM (SELECT match_id, shot_id, edition_id, competition_id, {SHOT_CODE_SQL} AS play_type_id,
                 quarter, minute, second, score_home, score_away, player_id, is_home AS is_local,
                 CASE WHEN edition_id < 85 THEN 280 * pos_x ELSE pos_x END AS px,
                 CASE WHEN edition_id < 85 THEN 150 * pos_y - 7500 ELSE pos_y END AS py
          FROM first_shots)""")

# Zone of each shot: free throws 14; beyond 14 m 13; else the lowest banded zone holding both values.
SHOT_ZONES_SQL = ("shot_zones", """
    SELECT s.match_id, s.shot_id,
           CAST(CASE WHEN s.play_type_id IN (92, 96) THEN 14
                     WHEN s.dist IS NULL OR s.ang IS NULL THEN NULL
                     WHEN s.dist > 14000 THEN 13
                     ELSE (SELECT min(z.zone_id) FROM court_zones z
                           WHERE z.zone_id BETWEEN 1 AND 12 AND s.dist BETWEEN z.dist_min AND z.dist_max
                             AND s.ang BETWEEN z.ang_min AND z.ang_max) END AS BIGINT) AS zone_id
    FROM shots_geo s""")

CLASSIFIED_SHOTS_SQL = ("classified_shots", """
    SELECT s.match_id || '_' || s.shot_id AS id, s.match_id, s.shot_id, s.edition_id, s.competition_id,
           c.competition_phase, s.player_id,
           CASE WHEN s.is_local THEN c.home_team_id ELSE c.away_team_id END AS team_id,
           CASE WHEN s.is_local THEN c.home_club_id ELSE c.away_club_id END AS club_id,
           s.quarter, CAST(60 * s.minute + s.second AS INTEGER) AS seconds_remaining, s.play_type_id,
           coalesce(s.play_type_id IN (92, 93, 94, 100), false) AS is_made,
           CASE WHEN s.play_type_id IN (94, 98) THEN 3 WHEN s.play_type_id IN (92, 96) THEN 1 ELSE 2 END
               AS shot_value,
           c.home_team_id, s.score_home, s.score_away
    FROM shots_geo s LEFT JOIN context c ON s.match_id = c.match_id""")
SHOT_CTES = (*CONTEXT_CTES, FIRST_SHOTS_SQL, SHOTS_GEO_SQL, SHOT_ZONES_SQL, CLASSIFIED_SHOTS_SQL)

SHOT_FACT_ROWS_SQL = ("shot_fact_rows", """
    SELECT c.match_id, c.shot_id, c.edition_id, c.competition_id, c.competition_phase, c.player_id,
           c.team_id, c.club_id, c.quarter, c.seconds_remaining, g.py AS x, g.px AS y,
           round(g.dist, 2) AS distance_mm, round(g.ang, 2) AS angle_deg, z.zone_id,
           l.shot_zone_basic, l.shot_zone_area, l.shot_zone_range, c.shot_value, c.is_made,
           t.score_team, t.score_opp, abs(t.score_team - t.score_opp) AS score_margin,
           coalesce(((c.quarter = 4 AND c.seconds_remaining <= 300) OR c.quarter > 4)
                    AND abs(t.score_team - t.score_opp) <= 5, false) AS is_clutch
    FROM classified_shots c
    JOIN shots_geo g ON c.match_id = g.match_id AND c.shot_id = g.shot_id
    JOIN shot_zones z ON c.match_id = z.match_id AND c.shot_id = z.shot_id
    LEFT JOIN court_zones l ON z.zone_id = l.zone_id,
    LATERAL (SELECT CASE WHEN c.team_id = c.home_team_id THEN c.score_home ELSE c.score_away END
                        AS score_team,
                    CASE WHEN c.team_id = c.home_team_id THEN c.score_away ELSE c.score_home END
                        AS score_opp) t""")
SHOT_FACT_CTES = (*SHOT_CTES, SHOT_FACT_ROWS_SQL)

SHOT_GEOMETRY_SQL = with_ctes("""
SELECT match_id, shot_id, py AS x, px AS y, round(dist, 2) AS distance_mm, round(ang, 2) AS angle_deg
FROM shots_geo""", FIRST_SHOTS_SQL, SHOTS_GEO_SQL)

ASSIGN_SHOT_ZONES_SQL = with_ctes("SELECT * FROM shot_zones", FIRST_SHOTS_SQL, SHOTS_GEO_SQL, SHOT_ZONES_SQL)

CLASSIFY_SHOTS_SQL = with_ctes("""
SELECT id, match_id, shot_id, edition_id, competition_id, competition_phase, player_id, team_id, club_id,
       quarter, seconds_remaining, play_type_id, is_made, shot_value
FROM classified_shots""", *SHOT_CTES)

SHOT_FACTS_SQL = with_ctes("SELECT * FROM shot_fact_rows", *SHOT_FACT_CTES)

# Creation flags: each shot event looks at the next three events of its match.
SHOT_CREATION_FLAGS_SQL = with_ctes("""
SELECT s.match_id, s.shot_id, e.event_order,
       coalesce(e.is_dunk, false) AS is_dunk, coalesce(e.is_assisted, false) AS is_assisted,
       coalesce(e.is_and_one, false) AS is_and_one
FROM classified_shots s
LEFT JOIN (
    SELECT match_id, quarter, player_id, team_id, seconds_remaining, play_type_id, event_order,
           play_type_id IN (100, 533) AS is_dunk,
           coalesce(n1 IN (107, 108), false) AS is_assisted,
           coalesce(n1 BETWEEN 160 AND 163 OR n2 BETWEEN 160 AND 163 OR n3 BETWEEN 160 AND 163, false)
               AS is_and_one
    FROM (SELECT *, lead(play_type_id, 1) OVER w AS n1, lead(play_type_id, 2) OVER w AS n2,
                 lead(play_type_id, 3) OVER w AS n3
          FROM resolved_events WINDOW w AS (PARTITION BY match_id ORDER BY event_order))
    WHERE play_type_id IN (92, 93, 94, 96, 97, 98, 100, 533)
) e ON s.match_id = e.match_id AND s.quarter = e.quarter AND s.player_id = e.player_id
   AND s.team_id = e.team_id AND s.seconds_remaining = e.seconds_remaining
   AND s.play_type_id = e.play_type_id""", *SHOT_CTES, *RESOLVED_EVENTS_CTES)
