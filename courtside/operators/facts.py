"""Fact tables: possessions, stints, team games and player games.

Interval joins (a possession inside a stint) are equi joins on match and
quarter with a range condition on the clock, so each join group is one
quarter of one match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.functions.rates import (
    BOX_COUNTS, RATING_BLOCK, SHOOTING_BLOCK, SHOOTING_COUNTS, efficiency_ratings, per_100,
    shooting_rates,
)
from courtside.operators.conform import CONFORMED_MATCHES_CTES, GAME_BOX_CTES
from courtside.operators.sequences import STINT_CTES
from courtside.operators.shots import SHOT_FACT_CTES
from courtside.sources.staging import with_ctes


def with_lineup(possessions: DataFrame, stints: DataFrame) -> DataFrame:
    """Possessions with the holder's stint in which they start (end < start <= stint start)."""
    p = possessions.alias("p")
    s = stints.alias("s")
    cond = ((F.col("p.match_id") == F.col("s.match_id")) & (F.col("p.quarter") == F.col("s.quarter"))
            & (F.col("p.team_id") == F.col("s.team_id"))
            & (F.col("s.end_time") < F.col("p.start_time")) & (F.col("p.start_time") <= F.col("s.start_time")))
    return p.join(s, cond, "left").select("p.*", "s.stint_id", "s.player_ids")


def possession_lineups(possessions: DataFrame, stints: DataFrame) -> DataFrame:
    return with_lineup(possessions, stints).select("match_id", "possession_id", "stint_id", "player_ids")


def home_teams(context: DataFrame) -> DataFrame:
    return context.select("match_id", F.col("home_team_id").alias("_home_team"))


def stint_possessions(stints: DataFrame, possessions: DataFrame, context: DataFrame) -> DataFrame:
    """Possessions wholly inside each stint, and their points for and against."""
    home = home_teams(context)
    p = (
        possessions.where(F.col("start_time") > F.col("end_time"))
        .join(home, "match_id", "left")
        .withColumn("_points", F.when(F.col("team_id") == F.col("_home_team"),
                                      F.col("score_h_end") - F.col("score_h_start"))
                    .otherwise(F.col("score_a_end") - F.col("score_a_start")))
        .select("match_id", "quarter", F.col("team_id").alias("p_team"),
                F.col("start_time").alias("p_start"), F.col("end_time").alias("p_end"), "_points")
    )
    s = stints.select("match_id", "quarter", "stint_id", "team_id", "start_time", "end_time")
    cond = ((s.match_id == p.match_id) & (s.quarter == p.quarter)
            & (p.p_start <= s.start_time) & (p.p_end >= s.end_time))
    j = s.join(p, cond, "left")
    own = F.col("p_team") == F.col("team_id")
    other = F.col("p_team") != F.col("team_id")
    return j.groupBy(s.match_id, s.stint_id, s.team_id).agg(
        F.count(F.when(own, 1)).cast("long").alias("offensive_possessions"),
        F.count(F.when(other, 1)).cast("long").alias("defensive_possessions"),
        F.coalesce(F.sum(F.when(own, F.col("_points"))), F.lit(0)).cast("long").alias("team_points"),
        F.coalesce(F.sum(F.when(other, F.col("_points"))), F.lit(0)).cast("long").alias("opp_points"),
    )


def _team_side(team_col: str, context: DataFrame) -> DataFrame:
    """Per match: home/away ids, clubs and names, to resolve a team's side."""
    return context.select(
        "match_id", F.col("ctx_edition_id").alias("edition_id"), "competition_id", "competition_phase",
        "home_team_id", "away_team_id", "home_club_id", "away_club_id", "home_full_name", "away_full_name")


def _side_scores(df: DataFrame, prefix_out: str = "score") -> DataFrame:
    home = F.col("team_id") == F.col("home_team_id")
    cols = {}
    for part in ("start", "end"):
        cols[f"{prefix_out}_team_{part}"] = F.when(home, F.col(f"score_h_{part}")).otherwise(F.col(f"score_a_{part}"))
        cols[f"{prefix_out}_opp_{part}"] = F.when(home, F.col(f"score_a_{part}")).otherwise(F.col(f"score_h_{part}"))
    return df.withColumns(cols)


def _holder_attributes(df: DataFrame) -> DataFrame:
    home = F.col("team_id") == F.col("home_team_id")
    away = F.col("team_id") == F.col("away_team_id")
    return df.withColumns({
        "club_id": F.when(home, F.col("home_club_id")).when(away, F.col("away_club_id")),
        "team_full_name": F.when(home, F.col("home_full_name")).when(away, F.col("away_full_name")),
    })


def possession_facts(possessions: DataFrame, stints: DataFrame, context: DataFrame,
                     play_types: DataFrame) -> DataFrame:
    names = play_types.select(
        F.col("play_type_id").alias("end_reason"), F.col("play_name").alias("end_reason_desc"))
    p = (
        with_lineup(possessions.where(F.col("start_time") > F.col("end_time")), stints)
        .join(_team_side("team_id", context), "match_id", "left")
    )
    p = _side_scores(_holder_attributes(p))
    p = p.join(names, "end_reason", "left")
    return p.select(
        "match_id", "possession_id", "edition_id", "competition_id", "competition_phase", "quarter",
        "team_id", "club_id", "team_full_name", "start_time", "end_time",
        (F.col("start_time") - F.col("end_time")).alias("duration_seconds"),
        "score_team_start", "score_team_end", "score_opp_start", "score_opp_end",
        ((F.col("score_team_end") - F.col("score_team_start"))
         - (F.col("score_opp_end") - F.col("score_opp_start"))).alias("plus_minus"),
        "stint_id", "player_ids", "end_reason", "end_reason_desc",
    )


def lineup_facts(stints: DataFrame, stint_poss: DataFrame, context: DataFrame) -> DataFrame:
    s = (
        stints.join(stint_poss.drop("team_id"), ["match_id", "stint_id"], "left")
        .join(_team_side("team_id", context), "match_id", "left")
    )
    s = _side_scores(_holder_attributes(s))
    counts = ["offensive_possessions", "defensive_possessions", "team_points", "opp_points"]
    s = s.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in counts})
    return s.select(
        "match_id", "stint_id", "edition_id", "competition_id", "competition_phase", "quarter",
        "team_id", "club_id", "team_full_name", "start_time", "end_time",
        (F.col("start_time") - F.col("end_time")).alias("duration_seconds"),
        "score_team_start", "score_team_end", "score_opp_start", "score_opp_end",
        ((F.col("score_team_end") - F.col("score_team_start"))
         - (F.col("score_opp_end") - F.col("score_opp_start"))).alias("plus_minus"),
        "offensive_possessions", "defensive_possessions",
        (F.col("offensive_possessions") + F.col("defensive_possessions")).alias("total_possessions"),
        "team_points", "opp_points", "player_ids",
    )


def team_possessions(poss_facts: DataFrame) -> DataFrame:
    """Possessions per match and team; the other team's count is the defensive count."""
    own = (poss_facts.groupBy("match_id", "team_id")
           .agg(F.count(F.lit(1)).alias("offensive_possessions")).alias("own"))
    other = own.select(F.col("match_id").alias("_m"), F.col("team_id").alias("_other"),
                       F.col("offensive_possessions").alias("defensive_possessions")).alias("other")
    j = own.join(other, (F.col("own.match_id") == F.col("_m")) & (F.col("own.team_id") != F.col("_other")), "left")
    return j.select(
        F.col("own.match_id").alias("match_id"), F.col("own.team_id").alias("team_id"),
        F.col("offensive_possessions").cast("long").alias("offensive_possessions"),
        F.col("defensive_possessions").cast("long").alias("defensive_possessions"),
        (F.col("offensive_possessions") + F.col("defensive_possessions")).cast("long").alias("possessions"),
    )


TEAM_BOX_COLUMNS = ["seconds", *SHOOTING_COUNTS, *BOX_COUNTS]


def team_boxscore(game_box: DataFrame) -> DataFrame:
    return game_box.groupBy("match_id", "team_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in TEAM_BOX_COLUMNS])


TEAM_GAME_COLUMNS = [
    "edition_id", "competition_id", "competition_phase", "match_id", "team_id", "club_id",
    "opponent_team_id", "opponent_club_id", "is_home", "points", "opponent_points", "seconds",
    *SHOOTING_BLOCK, *BOX_COUNTS, *RATING_BLOCK,
]


def team_game_facts(matches: DataFrame, team_box: DataFrame, team_poss: DataFrame) -> DataFrame:
    """Two rows per listed match, one per side, with box totals, rates and ratings."""
    def side(me: str, opp: str, is_home: bool):
        return F.struct(
            F.col(f"{me}_team_id").alias("team_id"), F.col(f"{me}_club_id").alias("club_id"),
            F.col(f"{opp}_team_id").alias("opponent_team_id"), F.col(f"{opp}_club_id").alias("opponent_club_id"),
            F.lit(is_home).alias("is_home"),
            F.col(f"{me}_score").cast("long").alias("points"),
            F.col(f"{opp}_score").cast("long").alias("opponent_points"),
        )
    sides = matches.select(
        "edition_id", "competition_id", "competition_phase", "match_id",
        F.inline(F.array(side("home", "away", True), side("away", "home", False))),
    )
    t = (sides.join(team_box, ["match_id", "team_id"], "left")
         .join(team_poss, ["match_id", "team_id"], "left"))
    t = efficiency_ratings(shooting_rates(t))
    return t.select(*TEAM_GAME_COLUMNS)


DOUBLE_DOUBLE_STATS = ["points", "total_rebounds", "assists", "steals", "blocks"]


def double_double_categories():
    return sum(F.when(F.col(c) >= 10, 1).otherwise(0) for c in DOUBLE_DOUBLE_STATS).cast("int")


def double_doubles(game_box: DataFrame) -> DataFrame:
    n = double_double_categories()
    return game_box.select(
        "match_id", "player_id", n.alias("double_double_categories"),
        (n >= 2).alias("is_double_double"), (n >= 3).alias("is_triple_double"))


ON_COURT = ["offensive_possessions", "defensive_possessions", "team_points", "opp_points"]


def player_on_court(lineup_f: DataFrame) -> DataFrame:
    """Possessions and points for and against while each player is on court, per match."""
    return (
        lineup_f.select("match_id", "team_id", F.explode("player_ids").alias("player_id"), *ON_COURT)
        .groupBy("match_id", "team_id", "player_id")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ON_COURT])
    )


def team_on_court_totals(lineup_f: DataFrame) -> DataFrame:
    return lineup_f.groupBy("match_id", "team_id").agg(
        *[F.sum(c).cast("long").alias(f"_team_{c}") for c in ON_COURT])


def on_off_ratings(df: DataFrame, on_prefix: str = "", off_prefix: str = "off_") -> DataFrame:
    """onoff_* ratings: on-court rating minus off-court rating."""
    on_o = per_100(f"{on_prefix}team_points", f"{on_prefix}offensive_possessions")
    on_d = per_100(f"{on_prefix}opp_points", f"{on_prefix}defensive_possessions")
    off_o = per_100(f"{off_prefix}team_points", f"{off_prefix}offensive_possessions")
    off_d = per_100(f"{off_prefix}opp_points", f"{off_prefix}defensive_possessions")
    return df.withColumns({
        "onoff_offensive_rating": on_o - off_o,
        "onoff_defensive_rating": on_d - off_d,
        "onoff_net_rating": (on_o - off_o) - (on_d - off_d),
    })


def player_on_off_full(lineup_f: DataFrame) -> DataFrame:
    """On-court sums, off-court sums and on-minus-off ratings per match, team and player."""
    on = player_on_court(lineup_f)
    tot = team_on_court_totals(lineup_f)
    j = on.join(tot, ["match_id", "team_id"], "left")
    j = j.withColumns({f"off_{c}": (F.col(f"_team_{c}") - F.col(c)).cast("long") for c in ON_COURT})
    return on_off_ratings(j)


def player_on_off(lineup_f: DataFrame) -> DataFrame:
    return player_on_off_full(lineup_f).select(
        "match_id", "team_id", "player_id", "off_offensive_possessions", "off_defensive_possessions",
        "off_team_points", "off_opp_points", "onoff_offensive_rating", "onoff_defensive_rating",
        "onoff_net_rating")


PLAYER_GAME_COLUMNS = [
    "edition_id", "competition_id", "competition_phase", "match_id", "player_id", "team_id", "club_id",
    "opponent_team_id", "is_home", "team_points", "opponent_points", "is_win", "player_game_role",
    "is_starter", "seconds", "points", "plus_minus", *SHOOTING_BLOCK, *BOX_COUNTS,
    "double_double_categories", "is_double_double", "is_triple_double",
    "offensive_possessions", "defensive_possessions", "lineup_team_points", "lineup_opp_points",
    "offensive_rating", "defensive_rating", "net_rating",
    "onoff_offensive_rating", "onoff_defensive_rating", "onoff_net_rating",
]
OFF_COURT = ["off_offensive_possessions", "off_defensive_possessions", "off_team_points", "off_opp_points"]


def player_game_facts_full(game_box: DataFrame, matches: DataFrame, lineup_f: DataFrame) -> DataFrame:
    """Player game lines with every reported column plus the off-court sums."""
    m = matches.select("match_id", "home_team_id", "away_team_id",
                       F.col("home_score").alias("_hs"), F.col("away_score").alias("_as"))
    onoff = player_on_off_full(lineup_f).select(
        "match_id", "team_id", "player_id", "offensive_possessions", "defensive_possessions",
        F.col("team_points").alias("lineup_team_points"), F.col("opp_points").alias("lineup_opp_points"),
        *OFF_COURT, "onoff_offensive_rating", "onoff_defensive_rating", "onoff_net_rating")
    g = game_box.join(m, "match_id", "left")
    home = F.coalesce(F.col("team_id") == F.col("home_team_id"), F.lit(False))
    team_points = F.when(home, F.col("_hs")).otherwise(F.col("_as")).cast("long")
    opponent_points = F.when(home, F.col("_as")).otherwise(F.col("_hs")).cast("long")
    dd = double_double_categories()
    g = g.withColumns({
        "is_home": home,
        "opponent_team_id": F.when(home, F.col("away_team_id")).otherwise(F.col("home_team_id")),
        "team_points": team_points,
        "opponent_points": opponent_points,
        "is_win": team_points > opponent_points,
        "player_game_role": F.col("game_role"),
        "double_double_categories": dd,
        "is_double_double": dd >= 2,
        "is_triple_double": dd >= 3,
        **{c: F.col(c).cast("long") for c in ["points", "plus_minus", *SHOOTING_COUNTS, *BOX_COUNTS]},
    })
    g = shooting_rates(g).join(onoff, ["match_id", "team_id", "player_id"], "left")
    return efficiency_ratings(g, points="lineup_team_points", opponent_points="lineup_opp_points")


def player_game_facts(game_box: DataFrame, matches: DataFrame, lineup_f: DataFrame) -> DataFrame:
    return player_game_facts_full(game_box, matches, lineup_f).select(*PLAYER_GAME_COLUMNS)


# ---------------------------------------------------------------- reference SQL
TEAM_BOX_SQL = ("team_box", """
    SELECT match_id, team_id, sum(seconds) AS seconds, sum(free_throws_made) AS free_throws_made,
           sum(free_throws_attempted) AS free_throws_attempted, sum(two_pointers_made) AS two_pointers_made,
           sum(two_pointers_attempted) AS two_pointers_attempted,
           sum(three_pointers_made) AS three_pointers_made,
           sum(three_pointers_attempted) AS three_pointers_attempted, sum(dunks) AS dunks,
           sum(assists) AS assists, sum(off_rebounds) AS off_rebounds, sum(def_rebounds) AS def_rebounds,
           sum(total_rebounds) AS total_rebounds, sum(steals) AS steals, sum(turnovers) AS turnovers,
           sum(blocks) AS blocks, sum(received_blocks) AS received_blocks,
           sum(personal_fouls) AS personal_fouls, sum(fouls_drawn) AS fouls_drawn, sum(rating) AS rating
    FROM game_box GROUP BY match_id, team_id""")

TEAM_BOXSCORE_SQL = with_ctes("SELECT * FROM team_box", *GAME_BOX_CTES, TEAM_BOX_SQL)

DOUBLE_DOUBLES_SQL = with_ctes("""
SELECT match_id, player_id, CAST(n AS INTEGER) AS double_double_categories, n >= 2 AS is_double_double,
       n >= 3 AS is_triple_double
FROM (SELECT match_id, player_id,
             coalesce(points >= 10, false)::INT + coalesce(total_rebounds >= 10, false)::INT
             + coalesce(assists >= 10, false)::INT + coalesce(steals >= 10, false)::INT
             + coalesce(blocks >= 10, false)::INT AS n
      FROM game_box)""", *GAME_BOX_CTES)


def ratio_sql(num: str, den: str) -> str:
    """A fraction in SQL; NULL on a zero or NULL denominator."""
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def shooting_sql(points: str = "points") -> str:
    """The shooting block's columns from the six shooting counts and points, in report order."""
    fgm, fga = "(two_pointers_made + three_pointers_made)", "(two_pointers_attempted + three_pointers_attempted)"
    return ", ".join([
        "free_throws_made", "free_throws_attempted",
        f"{ratio_sql('free_throws_made', 'free_throws_attempted')} AS free_throws_pct",
        "two_pointers_made", "two_pointers_attempted",
        f"{ratio_sql('two_pointers_made', 'two_pointers_attempted')} AS two_pointers_pct",
        "three_pointers_made", "three_pointers_attempted",
        f"{ratio_sql('three_pointers_made', 'three_pointers_attempted')} AS three_pointers_pct",
        f"{fgm} AS field_goals_made", f"{fga} AS field_goals_attempted",
        f"{ratio_sql(fgm, fga)} AS field_goals_pct",
        f"{ratio_sql('two_pointers_made + 1.5 * three_pointers_made', fga)} AS effective_field_goals_pct",
        f"{ratio_sql(points, f'2 * ({fga} + 0.44 * free_throws_attempted)')} AS true_shooting_pct",
    ])


def ratings_sql(points: str, opp_points: str, off: str, dfn: str) -> str:
    o, d = ratio_sql(f"100 * {points}", off), ratio_sql(f"100 * {opp_points}", dfn)
    return f"{o} AS offensive_rating, {d} AS defensive_rating, {o} - {d} AS net_rating"


BOX_COUNTS_SQL = ", ".join(BOX_COUNTS)

POSSESSION_LINEUPS_CTE = ("possession_lineup_rows", """
    SELECT p.match_id, p.possession_id, s.stint_id, s.player_ids
    FROM possessions p LEFT JOIN stints s
      ON p.match_id = s.match_id AND p.quarter = s.quarter AND p.team_id = s.team_id
     AND s.end_time < p.start_time AND p.start_time <= s.start_time""")

STINT_POSSESSIONS_CTE = ("stint_poss", """
    SELECT s.match_id, s.stint_id, s.team_id,
           count(p.pts) FILTER (WHERE p.team_id = s.team_id) AS offensive_possessions,
           count(p.pts) FILTER (WHERE p.team_id <> s.team_id) AS defensive_possessions,
           coalesce(sum(p.pts) FILTER (WHERE p.team_id = s.team_id), 0) AS team_points,
           coalesce(sum(p.pts) FILTER (WHERE p.team_id <> s.team_id), 0) AS opp_points
    FROM stints s LEFT JOIN (
        SELECT p.*, CASE WHEN p.team_id = c.home_team_id THEN p.score_h_end - p.score_h_start
                         ELSE p.score_a_end - p.score_a_start END AS pts
        FROM possessions p LEFT JOIN context c ON p.match_id = c.match_id
        WHERE p.start_time > p.end_time) p
      ON s.match_id = p.match_id AND s.quarter = p.quarter
     AND p.start_time <= s.start_time AND p.end_time >= s.end_time
    GROUP BY s.match_id, s.stint_id, s.team_id""")


def _side_sql(alias: str) -> str:
    """Holder-side attributes and scores of a possession or stint row."""
    home = f"{alias}.team_id = c.home_team_id"
    away = f"{alias}.team_id = c.away_team_id"
    return f"""c.ctx_edition_id AS edition_id, c.competition_id, c.competition_phase, {alias}.quarter,
           {alias}.team_id, CASE WHEN {home} THEN c.home_club_id WHEN {away} THEN c.away_club_id END AS club_id,
           CASE WHEN {home} THEN c.home_full_name WHEN {away} THEN c.away_full_name END AS team_full_name,
           {alias}.start_time, {alias}.end_time, {alias}.start_time - {alias}.end_time AS duration_seconds,
           CASE WHEN {home} THEN {alias}.score_h_start ELSE {alias}.score_a_start END AS score_team_start,
           CASE WHEN {home} THEN {alias}.score_h_end ELSE {alias}.score_a_end END AS score_team_end,
           CASE WHEN {home} THEN {alias}.score_a_start ELSE {alias}.score_h_start END AS score_opp_start,
           CASE WHEN {home} THEN {alias}.score_a_end ELSE {alias}.score_h_end END AS score_opp_end"""


_PLUS_MINUS = "(score_team_end - score_team_start) - (score_opp_end - score_opp_start) AS plus_minus"

POSSESSION_FACT_ROWS_SQL = ("possession_fact_rows", f"""
    SELECT match_id, possession_id, edition_id, competition_id, competition_phase, quarter, team_id, club_id,
           team_full_name, start_time, end_time, duration_seconds, score_team_start, score_team_end,
           score_opp_start, score_opp_end, {_PLUS_MINUS}, stint_id, player_ids, end_reason, end_reason_desc
    FROM (SELECT p.match_id, p.possession_id, {_side_sql("p")}, l.stint_id, l.player_ids, p.end_reason,
                 t.play_name AS end_reason_desc
          FROM possessions p
          LEFT JOIN possession_lineup_rows l ON p.match_id = l.match_id AND p.possession_id = l.possession_id
          LEFT JOIN context c ON p.match_id = c.match_id
          LEFT JOIN play_types t ON p.end_reason = t.play_type_id
          WHERE p.start_time > p.end_time)""")

LINEUP_FACT_ROWS_SQL = ("lineup_fact_rows", f"""
    SELECT match_id, stint_id, edition_id, competition_id, competition_phase, quarter, team_id, club_id,
           team_full_name, start_time, end_time, duration_seconds, score_team_start, score_team_end,
           score_opp_start, score_opp_end, {_PLUS_MINUS}, offensive_possessions, defensive_possessions,
           offensive_possessions + defensive_possessions AS total_possessions, team_points, opp_points,
           player_ids
    FROM (SELECT s.match_id, s.stint_id, {_side_sql("s")},
                 coalesce(sp.offensive_possessions, 0) AS offensive_possessions,
                 coalesce(sp.defensive_possessions, 0) AS defensive_possessions,
                 coalesce(sp.team_points, 0) AS team_points, coalesce(sp.opp_points, 0) AS opp_points,
                 s.player_ids
          FROM stints s
          LEFT JOIN stint_poss sp ON s.match_id = sp.match_id AND s.stint_id = sp.stint_id
          LEFT JOIN context c ON s.match_id = c.match_id)""")

TEAM_POSS_SQL = ("team_poss", """
    SELECT o.match_id, o.team_id, o.n AS offensive_possessions, d.n AS defensive_possessions,
           o.n + d.n AS possessions
    FROM (SELECT match_id, team_id, count(*) AS n FROM possession_fact_rows GROUP BY match_id, team_id) o
    LEFT JOIN (SELECT match_id, team_id, count(*) AS n FROM possession_fact_rows GROUP BY match_id, team_id) d
      ON o.match_id = d.match_id AND o.team_id <> d.team_id""")

ON_COURT_SQL = ("on_court", """
    SELECT match_id, team_id, player_id, sum(offensive_possessions) AS offensive_possessions,
           sum(defensive_possessions) AS defensive_possessions, sum(team_points) AS team_points,
           sum(opp_points) AS opp_points
    FROM (SELECT match_id, team_id, unnest(player_ids) AS player_id, offensive_possessions,
                 defensive_possessions, team_points, opp_points FROM lineup_fact_rows)
    GROUP BY match_id, team_id, player_id""")

ON_OFF_SQL = ("on_off", """
    SELECT *, on_o - off_o AS onoff_offensive_rating, on_d - off_d AS onoff_defensive_rating,
           (on_o - off_o) - (on_d - off_d) AS onoff_net_rating
    FROM (SELECT *, """ + ", ".join([
        ratio_sql("100 * team_points", "offensive_possessions") + " AS on_o",
        ratio_sql("100 * opp_points", "defensive_possessions") + " AS on_d",
        ratio_sql("100 * off_team_points", "off_offensive_possessions") + " AS off_o",
        ratio_sql("100 * off_opp_points", "off_defensive_possessions") + " AS off_d"]) + """
          FROM (SELECT p.*, t.o - p.offensive_possessions AS off_offensive_possessions,
                       t.d - p.defensive_possessions AS off_defensive_possessions,
                       t.tp - p.team_points AS off_team_points, t.op - p.opp_points AS off_opp_points
                FROM on_court p JOIN (
                    SELECT match_id, team_id, sum(offensive_possessions) AS o, sum(defensive_possessions) AS d,
                           sum(team_points) AS tp, sum(opp_points) AS op
                    FROM lineup_fact_rows GROUP BY match_id, team_id) t
                  ON p.match_id = t.match_id AND p.team_id = t.team_id))""")
FACT_CTES = (*STINT_CTES, *SHOT_FACT_CTES, POSSESSION_LINEUPS_CTE, STINT_POSSESSIONS_CTE,
             POSSESSION_FACT_ROWS_SQL, LINEUP_FACT_ROWS_SQL, TEAM_POSS_SQL, ON_COURT_SQL, ON_OFF_SQL)

TEAM_GAME_ROWS_SQL = ("team_game_rows", f"""
    SELECT edition_id, competition_id, competition_phase, match_id, team_id, club_id, opponent_team_id,
           opponent_club_id, is_home, points, opponent_points, seconds, {shooting_sql()}, {BOX_COUNTS_SQL},
           offensive_possessions, defensive_possessions, possessions,
           {ratings_sql("points", "opponent_points", "offensive_possessions", "defensive_possessions")}
    FROM (SELECT s.*, b.* EXCLUDE (match_id, team_id), tp.* EXCLUDE (match_id, team_id)
          FROM (SELECT edition_id, competition_id, competition_phase, match_id, home_team_id AS team_id,
                       home_club_id AS club_id, away_team_id AS opponent_team_id,
                       away_club_id AS opponent_club_id, true AS is_home, CAST(home_score AS BIGINT) AS points,
                       CAST(away_score AS BIGINT) AS opponent_points
                FROM conformed_matches
                UNION ALL
                SELECT edition_id, competition_id, competition_phase, match_id, away_team_id, away_club_id,
                       home_team_id, home_club_id, false, away_score, home_score
                FROM conformed_matches) s
          LEFT JOIN team_box b ON s.match_id = b.match_id AND s.team_id = b.team_id
          LEFT JOIN team_poss tp ON s.match_id = tp.match_id AND s.team_id = tp.team_id)""")

PLAYER_GAME_ROWS_SQL = ("player_game_rows", f"""
    SELECT edition_id, competition_id, competition_phase, match_id, player_id, team_id, club_id,
           opponent_team_id, is_home, team_points, opponent_points, team_points > opponent_points AS is_win,
           game_role AS player_game_role, is_starter, seconds, points, plus_minus,
           {shooting_sql()}, {BOX_COUNTS_SQL}, double_double_categories,
           double_double_categories >= 2 AS is_double_double, double_double_categories >= 3 AS is_triple_double,
           offensive_possessions, defensive_possessions, lineup_team_points, lineup_opp_points,
           {ratings_sql("lineup_team_points", "lineup_opp_points", "offensive_possessions",
                        "defensive_possessions")},
           onoff_offensive_rating, onoff_defensive_rating, onoff_net_rating,
           off_offensive_possessions, off_defensive_possessions, off_team_points, off_opp_points
    FROM (SELECT g.*, coalesce(g.team_id = m.home_team_id, false) AS is_home,
                 CASE WHEN g.team_id = m.home_team_id THEN m.away_team_id ELSE m.home_team_id END
                     AS opponent_team_id,
                 CAST(CASE WHEN g.team_id = m.home_team_id THEN m.home_score ELSE m.away_score END AS BIGINT)
                     AS team_points,
                 CAST(CASE WHEN g.team_id = m.home_team_id THEN m.away_score ELSE m.home_score END AS BIGINT)
                     AS opponent_points,
                 CAST(coalesce(g.points >= 10, false)::INT + coalesce(g.total_rebounds >= 10, false)::INT
                      + coalesce(g.assists >= 10, false)::INT + coalesce(g.steals >= 10, false)::INT
                      + coalesce(g.blocks >= 10, false)::INT AS INTEGER) AS double_double_categories,
                 o.offensive_possessions, o.defensive_possessions, o.team_points AS lineup_team_points,
                 o.opp_points AS lineup_opp_points, o.onoff_offensive_rating, o.onoff_defensive_rating,
                 o.onoff_net_rating, o.off_offensive_possessions, o.off_defensive_possessions,
                 o.off_team_points, o.off_opp_points
          FROM game_box g
          LEFT JOIN conformed_matches m ON g.match_id = m.match_id
          LEFT JOIN on_off o ON g.match_id = o.match_id AND g.team_id = o.team_id
                            AND g.player_id = o.player_id)""")
MART_CTES = (*FACT_CTES, *GAME_BOX_CTES, TEAM_BOX_SQL, *CONFORMED_MATCHES_CTES, TEAM_GAME_ROWS_SQL,
             PLAYER_GAME_ROWS_SQL)

POSSESSION_LINEUPS_SQL = with_ctes("SELECT * FROM possession_lineup_rows", *FACT_CTES)
STINT_POSSESSIONS_SQL = with_ctes("SELECT * FROM stint_poss", *FACT_CTES)
POSSESSION_FACTS_SQL = with_ctes("SELECT * FROM possession_fact_rows", *FACT_CTES)
LINEUP_FACTS_SQL = with_ctes("SELECT * FROM lineup_fact_rows", *FACT_CTES)
TEAM_POSSESSIONS_SQL = with_ctes("SELECT * FROM team_poss", *FACT_CTES)
PLAYER_ON_COURT_SQL = with_ctes("SELECT * FROM on_court", *FACT_CTES)
PLAYER_ON_OFF_SQL = with_ctes("""
SELECT match_id, team_id, player_id, off_offensive_possessions, off_defensive_possessions, off_team_points,
       off_opp_points, onoff_offensive_rating, onoff_defensive_rating, onoff_net_rating
FROM on_off""", *FACT_CTES)
TEAM_GAME_FACTS_SQL = with_ctes("SELECT * FROM team_game_rows", *MART_CTES)
PLAYER_GAME_FACTS_SQL = with_ctes(
    "SELECT * EXCLUDE (off_offensive_possessions, off_defensive_possessions, off_team_points, off_opp_points) "
    "FROM player_game_rows", *MART_CTES)
