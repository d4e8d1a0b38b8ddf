"""Season aggregates: player and team totals, shooting profiles, zones and lineups.

Ratios are always recomputed from summed counts, never averaged over games.
Grouping keys may be NULL (an undecided phase, an unplayed side); Spark
groups NULLs together, which is what the reports want.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.functions import codes
from courtside.functions.rates import (
    BOX_COUNTS, RATING_BLOCK, SHOOTING_BLOCK, SHOOTING_COUNTS, efficiency_ratings, per_100, rating_columns,
    ratio, shooting_rate_columns, shooting_rates,
)
from courtside.operators.facts import BOX_COUNTS_SQL, MART_CTES, ratings_sql, ratio_sql, shooting_sql
from courtside.operators.shots import SHOT_FACT_CTES
from courtside.sources.staging import with_ctes

ECP = ["edition_id", "competition_id", "competition_phase"]


def _sum_long(c: str) -> Column:
    return F.sum(c).cast("long").alias(c)


def _count_true(c: str) -> Column:
    return F.count(F.when(F.col(c), 1)).cast("long").alias(c)


PLAYER_TOTAL_KEY = [*ECP, "player_id", "team_id", "player_game_role"]
PLAYER_TOTAL_COLUMNS = [
    *PLAYER_TOTAL_KEY, "games", "games_started", "seconds", "points", "plus_minus", *SHOOTING_BLOCK,
    *BOX_COUNTS, "is_double_double", "is_triple_double", "team_points", "opp_points", *RATING_BLOCK,
    "onoff_offensive_rating", "onoff_defensive_rating", "onoff_net_rating",
]
OFF_SUMS = ["off_offensive_possessions", "off_defensive_possessions", "off_team_points", "off_opp_points"]


def _player_sums(player_games_full: DataFrame) -> DataFrame:
    return player_games_full.groupBy(*PLAYER_TOTAL_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("games"),
        _count_true("is_starter").alias("games_started"),
        *[_sum_long(c) for c in ["seconds", "points", "plus_minus", *SHOOTING_COUNTS, *BOX_COUNTS]],
        _count_true("is_double_double"), _count_true("is_triple_double"),
        F.sum("lineup_team_points").cast("long").alias("team_points"),
        F.sum("lineup_opp_points").cast("long").alias("opp_points"),
        *[_sum_long(c) for c in ["offensive_possessions", "defensive_possessions", *OFF_SUMS]],
    )


def player_totals(player_games_full: DataFrame) -> DataFrame:
    """Season totals per player, team and role.

    Season on/off keeps the established report formula: the off-court side is
    the summed off-court values minus the summed on-court values.
    """
    t = _player_sums(player_games_full)
    def adj(c):
        return F.col(f"off_{c}") - F.col(c)
    on_o, on_d = per_100("team_points", "offensive_possessions"), per_100("opp_points", "defensive_possessions")
    off_o = ratio(adj("team_points") * F.lit(100.0), adj("offensive_possessions"))
    off_d = ratio(adj("opp_points") * F.lit(100.0), adj("defensive_possessions"))
    t = t.withColumns({
        **shooting_rate_columns(),
        "possessions": F.col("offensive_possessions") + F.col("defensive_possessions"),
        **rating_columns(points="team_points", opponent_points="opp_points"),
        "onoff_offensive_rating": on_o - off_o,
        "onoff_defensive_rating": on_d - off_d,
        "onoff_net_rating": (on_o - on_d) - (off_o - off_d),
    })
    return t.select(*PLAYER_TOTAL_COLUMNS)


def season_on_off_corrected(player_games_full: DataFrame) -> DataFrame:
    """Season on/off with the per-game formula applied to summed on- and off-court values."""
    t = _player_sums(player_games_full)
    on_o, on_d = per_100("team_points", "offensive_possessions"), per_100("opp_points", "defensive_possessions")
    off_o = per_100("off_team_points", "off_offensive_possessions")
    off_d = per_100("off_opp_points", "off_defensive_possessions")
    return t.select(
        *PLAYER_TOTAL_KEY, (on_o - off_o).alias("onoff_offensive_rating"),
        (on_d - off_d).alias("onoff_defensive_rating"),
        ((on_o - off_o) - (on_d - off_d)).alias("onoff_net_rating"))


TEAM_TOTAL_KEY = [*ECP, "team_id"]
TEAM_TOTAL_COLUMNS = [
    *TEAM_TOTAL_KEY, "games", "seconds", "points", "opponent_points", *SHOOTING_BLOCK, *BOX_COUNTS,
    *RATING_BLOCK,
]


def team_totals(team_games: DataFrame) -> DataFrame:
    t = team_games.groupBy(*TEAM_TOTAL_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("games"),
        *[_sum_long(c) for c in ["seconds", "points", "opponent_points", *SHOOTING_COUNTS, *BOX_COUNTS,
                                 "offensive_possessions", "defensive_possessions", "possessions"]],
    )
    return efficiency_ratings(shooting_rates(t)).select(*TEAM_TOTAL_COLUMNS)


ZONE_LABELS = ["shot_zone_basic", "shot_zone_area", "shot_zone_range"]


def league_zone_averages(shot_f: DataFrame, court_zones: DataFrame) -> DataFrame:
    """League shooting per edition and zone, competitions and phases pooled."""
    labels = court_zones.select("zone_id", *ZONE_LABELS)
    a = shot_f.groupBy("edition_id", "zone_id").agg(
        F.count(F.lit(1)).cast("long").alias("field_goals_attempted"),
        F.count(F.when(F.col("is_made"), 1)).cast("long").alias("field_goals_made"))
    return a.join(labels, "zone_id", "left").select(
        "edition_id", "zone_id", *ZONE_LABELS, "field_goals_attempted", "field_goals_made",
        F.round(ratio("field_goals_made", "field_goals_attempted"), 4).alias("field_goals_pct"))


PLAYER_SHOT_KEY = [*ECP, "player_id", "team_id", "club_id"]


def player_shooting_zones(shot_f: DataFrame) -> DataFrame:
    """Per player, per zone 1-13: attempts, makes, accuracy and share of the player's attempts."""
    z = shot_f.where(F.col("zone_id").isNotNull() & (F.col("zone_id") != 14))
    a = z.groupBy(*PLAYER_SHOT_KEY, "zone_id", *ZONE_LABELS).agg(
        F.count(F.lit(1)).cast("long").alias("field_goals_attempted"),
        F.count(F.when(F.col("is_made"), 1)).cast("long").alias("field_goals_made"))
    w = Window.partitionBy(*PLAYER_SHOT_KEY)
    return a.select(
        *PLAYER_SHOT_KEY, "zone_id", *ZONE_LABELS, "field_goals_attempted", "field_goals_made",
        ratio("field_goals_made", "field_goals_attempted").alias("field_goals_pct"),
        ratio(F.col("field_goals_attempted"), F.sum("field_goals_attempted").over(w)).alias("field_goal_frequency"))


def player_zones_vs_league(player_zones: DataFrame, league: DataFrame) -> DataFrame:
    lg = league.select("edition_id", "zone_id", F.col("field_goals_pct").alias("league_field_goals_pct"))
    return player_zones.join(lg, ["edition_id", "zone_id"], "left").select(
        *ECP, "player_id", "team_id", "zone_id", "field_goals_attempted", "field_goals_made",
        "field_goals_pct", "league_field_goals_pct",
        (F.col("field_goals_pct") - F.col("league_field_goals_pct")).alias("pct_diff"))


TEAM_SHOT_KEY = [*ECP, "team_id", "club_id"]


def team_zones_vs_league(shot_f: DataFrame, league: DataFrame) -> DataFrame:
    """A team's season attempts, accuracy and share of attempts per court zone 1-13, next to the
    league's accuracy in that edition and zone (as a team shot chart shows it)."""
    z = shot_f.where(F.col("zone_id").isNotNull() & (F.col("zone_id") != 14))
    a = z.groupBy(*TEAM_SHOT_KEY, "zone_id", *ZONE_LABELS).agg(
        F.count(F.lit(1)).cast("long").alias("field_goals_attempted"),
        F.count(F.when(F.col("is_made"), 1)).cast("long").alias("field_goals_made"))
    w = Window.partitionBy(*TEAM_SHOT_KEY)
    lg = league.select("edition_id", "zone_id", F.col("field_goals_pct").alias("league_field_goals_pct"))
    pct = ratio("field_goals_made", "field_goals_attempted")
    return a.join(lg, ["edition_id", "zone_id"], "left").select(
        *TEAM_SHOT_KEY, "zone_id", *ZONE_LABELS, "field_goals_attempted", "field_goals_made",
        pct.alias("field_goals_pct"),
        ratio(F.col("field_goals_attempted"), F.sum("field_goals_attempted").over(w)).alias("field_goal_frequency"),
        "league_field_goals_pct", (pct - F.col("league_field_goals_pct")).alias("pct_diff"))


def clutch_shot_summary(shot_f: DataFrame) -> DataFrame:
    """Clutch and non-clutch field-goal shooting per player and season."""
    s = shot_f.where(F.col("shot_value") != 1)
    a = s.groupBy(*ECP, "player_id", "team_id", "is_clutch").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count(F.when(F.col("is_made"), 1)).cast("long").alias("makes"),
        F.coalesce(F.sum(F.when(F.col("is_made"), F.col("shot_value"))), F.lit(0)).cast("long").alias("points"))
    return a.withColumn("pct", ratio("makes", "attempts"))


# Zone groups of the shooting profile.
ZONE_GROUPS = [
    ("restricted", (1,)), ("paint", (2, 3, 4)), ("midrange", (5, 6, 7)),
    ("corner_three", (8, 9)), ("above_break_three", (10, 11, 12)), ("half_court", (13,)),
]


def _n(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def player_shooting_profile(flagged: DataFrame, creation_excludes_free_throws: bool = False) -> DataFrame:
    """29 shooting counters and 25 accuracies and shares per player season.

    flagged holds shot facts with is_dunk, is_assisted and is_and_one.  With
    creation_excludes_free_throws, free throws (worth one point) are kept out of the
    assisted, unassisted and and-one counters.
    """
    zone, made, value = F.col("zone_id"), F.col("is_made"), F.col("shot_value")
    dunk, assisted, and_one = F.col("is_dunk"), F.col("is_assisted"), F.col("is_and_one")
    created = made & (value != 1) if creation_excludes_free_throws else made
    counters = [
        _n(zone != 14).alias("field_goals_attempted"), _n((zone != 14) & made).alias("field_goals_made"),
        _n(zone == 14).alias("free_throws_attempted"), _n((zone == 14) & made).alias("free_throws_made"),
        _n(value == 2).alias("two_pointers_attempted"), _n((value == 2) & made).alias("two_pointers_made"),
        _n(value == 3).alias("three_pointers_attempted"), _n((value == 3) & made).alias("three_pointers_made"),
        _n(dunk).alias("dunks_attempted"), _n(dunk & made).alias("dunks_made"),
    ]
    for name, zones in ZONE_GROUPS:
        counters += [_n(zone.isin(*zones)).alias(f"{name}_attempted"),
                     _n(zone.isin(*zones) & made).alias(f"{name}_made")]
    counters += [
        _n(created & assisted).alias("assisted_field_goals_made"),
        _n(created & ~assisted).alias("unassisted_field_goals_made"),
        _n((value == 2) & made & assisted).alias("assisted_two_pointers_made"),
        _n((value == 3) & made & assisted).alias("assisted_three_pointers_made"),
        _n(dunk & made & assisted).alias("assisted_dunks"),
        _n(dunk & made & ~assisted).alias("unassisted_dunks"),
        _n(created & and_one).alias("and_ones"),
    ]
    t = flagged.groupBy(*PLAYER_SHOT_KEY).agg(*counters)
    rates = [
        ratio("field_goals_made", "field_goals_attempted").alias("field_goals_pct"),
        ratio("free_throws_made", "free_throws_attempted").alias("free_throws_pct"),
        ratio("two_pointers_made", "two_pointers_attempted").alias("two_pointers_pct"),
        ratio("three_pointers_made", "three_pointers_attempted").alias("three_pointers_pct"),
        ratio("dunks_made", "dunks_attempted").alias("dunks_pct"),
    ]
    rates += [ratio(f"{n}_made", f"{n}_attempted").alias(f"{n}_pct") for n, _ in ZONE_GROUPS]
    rates += [ratio(f"{n}_attempted", "field_goals_attempted").alias(f"{n}_frequency") for n, _ in ZONE_GROUPS]
    rates += [
        ratio("two_pointers_attempted", "field_goals_attempted").alias("two_pointers_frequency"),
        ratio("three_pointers_attempted", "field_goals_attempted").alias("three_pointers_frequency"),
        ratio("assisted_field_goals_made", "field_goals_made").alias("assisted_field_goals_pct"),
        ratio("unassisted_field_goals_made", "field_goals_made").alias("unassisted_field_goals_pct"),
        ratio("assisted_two_pointers_made", "two_pointers_made").alias("assisted_two_pointers_pct"),
        ratio("assisted_three_pointers_made", "three_pointers_made").alias("assisted_three_pointers_pct"),
        ratio("assisted_dunks", "dunks_made").alias("assisted_dunks_pct"),
        ratio("unassisted_dunks", "dunks_made").alias("unassisted_dunks_pct"),
    ]
    return t.select("*", *rates)


def flag_shots(shot_f: DataFrame, flags: DataFrame) -> DataFrame:
    """Shot facts joined to their creation flags (one row per shot and matching event)."""
    return shot_f.join(flags.drop("event_order"), ["match_id", "shot_id"], "left")


# ---------------------------------------------------------------- lineups

def _k_subsets(arr: str, n: str, k: int) -> str:
    """SQL for all sorted k-element subsets of a sorted array, by rising indices."""
    idx = f"CASE WHEN {n} > 0 THEN sequence(0, {n} - 1) ELSE array() END"
    names = [f"i{d}" for d in range(k)]
    body = f"array({', '.join(f'{arr}[{v}]' for v in names)})"
    expr = body
    for d in range(k - 1, -1, -1):
        src = idx if d == 0 else f"filter({idx}, x -> x > {names[d - 1]})"
        expr = f"transform({src}, {names[d]} -> {expr})"
        if d < k - 1:
            expr = f"flatten({expr})"
    return expr


def subset_structs(ids_col: str, sizes: Sequence[int] = (2, 3, 4)) -> Column:
    """Array of (player_count, player_ids) for every subset of the given sizes of a
    sorted lineup without repeats, plus the whole lineup labelled 5 whatever its size."""
    ids = ids_col
    n = f"size({ids})"
    parts = [f"transform({_k_subsets(ids, n, k)}, s -> named_struct('player_count', {k}, 'player_ids', s))"
             for k in sizes]
    parts.append(f"array(named_struct('player_count', 5, 'player_ids', {ids}))")
    return F.expr(f"concat({', '.join(parts)})")


def lineup_subsets(lineup_f: DataFrame, sizes: Sequence[int] = (2, 3, 4)) -> DataFrame:
    """Each stint's sorted pairs, trios and quartets, plus the whole lineup labelled 5."""
    return lineup_f.select("match_id", "stint_id", "team_id",
                           F.inline(subset_structs("player_ids", sizes))).select(
        "match_id", "stint_id", "team_id", F.col("player_count").cast("int").alias("player_count"),
        F.col("player_ids").cast("array<bigint>").alias("player_ids"))


COMBO_KEY = [*ECP, "club_id", "team_id", "player_count", "player_ids"]
COMBO_SUMS = ["seconds", "team_points", "opp_points", "plus_minus", "offensive_possessions",
              "defensive_possessions"]
COMBO_COLUMNS = [
    *COMBO_KEY, "games", "stints", "seconds", "minutes", "team_points", "opp_points", "plus_minus",
    *RATING_BLOCK,
]


def lineup_combinations(lineup_f: DataFrame, sizes: Sequence[int] = (2, 3, 4)) -> DataFrame:
    """Season results of every pair, trio, quartet and full unit.

    Stints are first summed per match and lineup, so each distinct lineup of a
    match is expanded to its subsets once; subsets are then summed per match
    (one row per match gives the game count without a distinct count) and
    finally per season.  sizes () leaves the full units alone.
    """
    per_lineup = lineup_f.groupBy(*ECP, "club_id", "team_id", "match_id", "player_ids").agg(
        F.count(F.lit(1)).alias("stints"),
        F.sum("duration_seconds").alias("seconds"),
        *[F.sum(c).alias(c) for c in COMBO_SUMS if c != "seconds"],
    )
    exploded = per_lineup.select(
        *ECP, "club_id", "team_id", "match_id", "stints", *COMBO_SUMS, F.inline(subset_structs("player_ids", sizes)))
    per_match = exploded.groupBy(*COMBO_KEY, "match_id").agg(
        F.sum("stints").alias("stints"), *[F.sum(c).alias(c) for c in COMBO_SUMS])
    season = per_match.groupBy(*COMBO_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("games"),
        F.sum("stints").cast("long").alias("stints"),
        *[F.sum(c).cast("long").alias(c) for c in COMBO_SUMS])
    season = season.withColumns({
        "player_count": F.col("player_count").cast("int"),
        "player_ids": F.col("player_ids").cast("array<bigint>"),
        "minutes": F.col("seconds") / F.lit(60.0),
        "possessions": F.col("offensive_possessions") + F.col("defensive_possessions"),
        **rating_columns(points="team_points", opponent_points="opp_points"),
    })
    return season.select(*COMBO_COLUMNS)


BEST_LINEUP_COLUMNS = [
    *ECP, "rank", "club_id", "team_id", "player_ids", "games", "possessions", "seconds", "plus_minus",
    "offensive_rating", "defensive_rating", "net_rating",
]


def best_net_rating_lineups(combos: DataFrame, k: int = 10, min_possessions: int = 0) -> DataFrame:
    """Top-k five-player units by net rating per edition, competition and phase.

    row_number() <= k lets Spark insert a per-partition group limit before the
    shuffle, so each task ships at most k candidates per group.
    """
    c = combos.where((F.col("player_count") == 5) & (F.col("possessions") >= min_possessions)
                     & F.col("net_rating").isNotNull())
    w = Window.partitionBy(*ECP).orderBy(F.col("net_rating").desc(), F.col("possessions").desc(),
                                         F.col("player_ids").asc())
    return (c.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select(*BEST_LINEUP_COLUMNS))


# ---------------------------------------------------------------- reference SQL
LEAGUE_ZONES_SQL = ("league_zones", """
    SELECT a.edition_id, a.zone_id, l.shot_zone_basic, l.shot_zone_area, l.shot_zone_range,
           a.attempts AS field_goals_attempted, a.makes AS field_goals_made,
           round(CASE WHEN a.attempts > 0 THEN a.makes / a.attempts END, 4) AS field_goals_pct
    FROM (SELECT edition_id, zone_id, count(*) AS attempts, count(*) FILTER (WHERE is_made) AS makes
          FROM shot_fact_rows GROUP BY edition_id, zone_id) a
    LEFT JOIN court_zones l ON a.zone_id = l.zone_id""")

PLAYER_ZONES_SQL = ("player_zones", """
    SELECT edition_id, competition_id, competition_phase, player_id, team_id, club_id, zone_id,
           shot_zone_basic, shot_zone_area, shot_zone_range, attempts AS field_goals_attempted,
           makes AS field_goals_made, makes / attempts AS field_goals_pct,
           attempts / sum(attempts) OVER (PARTITION BY edition_id, competition_id, competition_phase,
                                                       player_id, team_id, club_id) AS field_goal_frequency
    FROM (SELECT edition_id, competition_id, competition_phase, player_id, team_id, club_id, zone_id,
                 shot_zone_basic, shot_zone_area, shot_zone_range, count(*) AS attempts,
                 count(*) FILTER (WHERE is_made) AS makes
          FROM shot_fact_rows WHERE zone_id <> 14
          GROUP BY ALL)""")

LEAGUE_ZONE_AVERAGES_SQL = with_ctes("SELECT * FROM league_zones", *SHOT_FACT_CTES, LEAGUE_ZONES_SQL)

PLAYER_SHOOTING_ZONES_SQL = with_ctes("SELECT * FROM player_zones", *SHOT_FACT_CTES, PLAYER_ZONES_SQL)

PLAYER_ZONES_VS_LEAGUE_SQL = with_ctes("""
SELECT p.edition_id, p.competition_id, p.competition_phase, p.player_id, p.team_id, p.zone_id,
       p.field_goals_attempted, p.field_goals_made, p.field_goals_pct,
       l.field_goals_pct AS league_field_goals_pct, p.field_goals_pct - l.field_goals_pct AS pct_diff
FROM player_zones p
LEFT JOIN league_zones l ON p.edition_id = l.edition_id AND p.zone_id = l.zone_id""",
    *SHOT_FACT_CTES, LEAGUE_ZONES_SQL, PLAYER_ZONES_SQL)

CLUTCH_SHOT_SUMMARY_SQL = with_ctes("""
SELECT edition_id, competition_id, competition_phase, player_id, team_id, is_clutch,
       count(*) AS attempts, count(*) FILTER (WHERE is_made) AS makes,
       coalesce(sum(shot_value) FILTER (WHERE is_made), 0) AS points,
       count(*) FILTER (WHERE is_made) / count(*) AS pct
FROM shot_fact_rows WHERE shot_value <> 1
GROUP BY edition_id, competition_id, competition_phase, player_id, team_id, is_clutch""", *SHOT_FACT_CTES)

_PLAYER_KEY_SQL = "edition_id, competition_id, competition_phase, player_id, team_id, player_game_role"
_COUNT_SUMS_SQL = ", ".join(f"sum({c}) AS {c}" for c in
                            ["seconds", "points", "plus_minus", *SHOOTING_COUNTS, *BOX_COUNTS])

PLAYER_SUMS_SQL = ("player_sums", f"""
    SELECT {_PLAYER_KEY_SQL}, count(*) AS games, count(*) FILTER (WHERE is_starter) AS games_started,
           {_COUNT_SUMS_SQL}, count(*) FILTER (WHERE is_double_double) AS is_double_double,
           count(*) FILTER (WHERE is_triple_double) AS is_triple_double,
           sum(lineup_team_points) AS team_points, sum(lineup_opp_points) AS opp_points,
           sum(offensive_possessions) AS offensive_possessions,
           sum(defensive_possessions) AS defensive_possessions,
           sum(off_offensive_possessions) AS off_o, sum(off_defensive_possessions) AS off_d,
           sum(off_team_points) AS off_tp, sum(off_opp_points) AS off_op
    FROM player_game_rows GROUP BY {_PLAYER_KEY_SQL}""")

_ON_O = ratio_sql("100 * team_points", "offensive_possessions")
_ON_D = ratio_sql("100 * opp_points", "defensive_possessions")

PLAYER_TOTAL_ROWS_SQL = ("player_total_rows", f"""
    SELECT {_PLAYER_KEY_SQL}, games, games_started, seconds, points, plus_minus, {shooting_sql()},
           {BOX_COUNTS_SQL}, is_double_double, is_triple_double, team_points, opp_points,
           offensive_possessions, defensive_possessions, offensive_possessions + defensive_possessions
               AS possessions,
           {ratings_sql("team_points", "opp_points", "offensive_possessions", "defensive_possessions")},
           {_ON_O} - {ratio_sql("100 * (off_tp - team_points)", "off_o - offensive_possessions")}
               AS onoff_offensive_rating,
           {_ON_D} - {ratio_sql("100 * (off_op - opp_points)", "off_d - defensive_possessions")}
               AS onoff_defensive_rating,
           ({_ON_O} - {_ON_D})
           - ({ratio_sql("100 * (off_tp - team_points)", "off_o - offensive_possessions")}
              - {ratio_sql("100 * (off_op - opp_points)", "off_d - defensive_possessions")}) AS onoff_net_rating
    FROM player_sums""")

TEAM_TOTAL_ROWS_SQL = ("team_total_rows", f"""
    SELECT edition_id, competition_id, competition_phase, team_id, games, seconds, points, opponent_points,
           {shooting_sql()}, {BOX_COUNTS_SQL}, offensive_possessions, defensive_possessions, possessions,
           {ratings_sql("points", "opponent_points", "offensive_possessions", "defensive_possessions")}
    FROM (SELECT edition_id, competition_id, competition_phase, team_id, count(*) AS games,
                 sum(seconds) AS seconds, sum(points) AS points, sum(opponent_points) AS opponent_points,
                 {", ".join(f"sum({c}) AS {c}" for c in [*SHOOTING_COUNTS, *BOX_COUNTS])},
                 sum(offensive_possessions) AS offensive_possessions,
                 sum(defensive_possessions) AS defensive_possessions, sum(possessions) AS possessions
          FROM team_game_rows GROUP BY edition_id, competition_id, competition_phase, team_id)""")

# Sorted distinct lineup of each stint with 1-based positions, to build subsets by rising positions.
_LINEUP_POSITIONS_SQL = ("lineup_positions", """
    SELECT match_id, stint_id, team_id, ids, unnest(range(1, len(ids) + 1)) AS i
    FROM (SELECT match_id, stint_id, team_id, list_sort(list_distinct(player_ids)) AS ids
          FROM lineup_fact_rows)""")


def _subsets_sql(k: int) -> str:
    names = [f"p{d}" for d in range(k)]
    joins = " ".join(
        f"JOIN lineup_positions {b} ON {b}.match_id = {a}.match_id AND {b}.stint_id = {a}.stint_id "
        f"AND {b}.i > {a}.i" for a, b in zip(names, names[1:]))
    ids = ", ".join(f"p0.ids[{n}.i]" for n in names)
    return (f"SELECT p0.match_id, p0.stint_id, p0.team_id, {k} AS player_count, [{ids}] AS player_ids "
            f"FROM lineup_positions p0 {joins}")


LINEUP_SUBSET_ROWS_SQL = ("lineup_subset_rows", "\nUNION ALL\n".join(
    [_subsets_sql(k) for k in (2, 3, 4)]
    + ["SELECT match_id, stint_id, team_id, 5, list_sort(list_distinct(player_ids)) FROM lineup_fact_rows"]))

COMBINATIONS_SQL = ("combinations", f"""
    SELECT edition_id, competition_id, competition_phase, club_id, team_id, player_count, player_ids, games,
           stints, seconds, seconds / 60 AS minutes, team_points, opp_points, plus_minus,
           offensive_possessions, defensive_possessions, offensive_possessions + defensive_possessions
               AS possessions,
           {ratings_sql("team_points", "opp_points", "offensive_possessions", "defensive_possessions")}
    FROM (SELECT f.edition_id, f.competition_id, f.competition_phase, f.club_id, f.team_id,
                 CAST(s.player_count AS INTEGER) AS player_count, s.player_ids,
                 count(DISTINCT f.match_id) AS games, count(*) AS stints, sum(f.duration_seconds) AS seconds,
                 sum(f.team_points) AS team_points, sum(f.opp_points) AS opp_points,
                 sum(f.plus_minus) AS plus_minus, sum(f.offensive_possessions) AS offensive_possessions,
                 sum(f.defensive_possessions) AS defensive_possessions
          FROM lineup_subset_rows s
          JOIN lineup_fact_rows f ON s.match_id = f.match_id AND s.stint_id = f.stint_id
          GROUP BY ALL)""")
AGGREGATE_CTES = (*MART_CTES, PLAYER_SUMS_SQL, PLAYER_TOTAL_ROWS_SQL, TEAM_TOTAL_ROWS_SQL,
                  _LINEUP_POSITIONS_SQL, LINEUP_SUBSET_ROWS_SQL, COMBINATIONS_SQL)

PLAYER_TOTALS_SQL = with_ctes("SELECT * FROM player_total_rows", *AGGREGATE_CTES)
TEAM_TOTALS_SQL = with_ctes("SELECT * FROM team_total_rows", *AGGREGATE_CTES)
SEASON_ON_OFF_CORRECTED_SQL = with_ctes(f"""
SELECT {_PLAYER_KEY_SQL},
       {_ON_O} - {ratio_sql("100 * off_tp", "off_o")} AS onoff_offensive_rating,
       {_ON_D} - {ratio_sql("100 * off_op", "off_d")} AS onoff_defensive_rating,
       ({_ON_O} - {ratio_sql("100 * off_tp", "off_o")}) - ({_ON_D} - {ratio_sql("100 * off_op", "off_d")})
           AS onoff_net_rating
FROM player_sums""", *AGGREGATE_CTES)
LINEUP_SUBSETS_SQL = with_ctes("SELECT * FROM lineup_subset_rows", *AGGREGATE_CTES)
LINEUP_COMBINATIONS_SQL = with_ctes("SELECT * FROM combinations", *AGGREGATE_CTES)

# Default parameters: the ten best units, no possession floor.
BEST_NET_RATING_LINEUPS_SQL = with_ctes("""
SELECT edition_id, competition_id, competition_phase, rank, club_id, team_id, player_ids, games, possessions,
       seconds, plus_minus, offensive_rating, defensive_rating, net_rating
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY edition_id, competition_id, competition_phase
                                        ORDER BY net_rating DESC, possessions DESC, player_ids ASC) AS INTEGER)
                    AS rank
      FROM combinations WHERE player_count = 5 AND possessions >= 0 AND net_rating IS NOT NULL)
WHERE rank <= 10""", *AGGREGATE_CTES)


def _profile_sql(flags_cte: str, creation_excludes_free_throws: bool) -> str:
    made_fg = "is_made AND shot_value <> 1" if creation_excludes_free_throws else "is_made"
    counters = [
        ("field_goals_attempted", "zone_id <> 14"), ("field_goals_made", "zone_id <> 14 AND is_made"),
        ("free_throws_attempted", "zone_id = 14"), ("free_throws_made", "zone_id = 14 AND is_made"),
        ("two_pointers_attempted", "shot_value = 2"), ("two_pointers_made", "shot_value = 2 AND is_made"),
        ("three_pointers_attempted", "shot_value = 3"), ("three_pointers_made", "shot_value = 3 AND is_made"),
        ("dunks_attempted", "is_dunk"), ("dunks_made", "is_dunk AND is_made"),
    ]
    for name, zones in ZONE_GROUPS:
        z = ", ".join(str(i) for i in zones)
        counters += [(f"{name}_attempted", f"zone_id IN ({z})"), (f"{name}_made", f"zone_id IN ({z}) AND is_made")]
    counters += [
        ("assisted_field_goals_made", f"{made_fg} AND is_assisted"),
        ("unassisted_field_goals_made", f"{made_fg} AND NOT is_assisted"),
        ("assisted_two_pointers_made", "shot_value = 2 AND is_made AND is_assisted"),
        ("assisted_three_pointers_made", "shot_value = 3 AND is_made AND is_assisted"),
        ("assisted_dunks", "is_dunk AND is_made AND is_assisted"),
        ("unassisted_dunks", "is_dunk AND is_made AND NOT is_assisted"),
        ("and_ones", f"{made_fg} AND is_and_one"),
    ]
    rates = [(f"{n}_pct", f"{n}_made", f"{n}_attempted")
             for n in ("field_goals", "free_throws", "two_pointers", "three_pointers", "dunks")]
    rates += [(f"{n}_pct", f"{n}_made", f"{n}_attempted") for n, _ in ZONE_GROUPS]
    rates += [(f"{n}_frequency", f"{n}_attempted", "field_goals_attempted") for n, _ in ZONE_GROUPS]
    rates += [
        ("two_pointers_frequency", "two_pointers_attempted", "field_goals_attempted"),
        ("three_pointers_frequency", "three_pointers_attempted", "field_goals_attempted"),
        ("assisted_field_goals_pct", "assisted_field_goals_made", "field_goals_made"),
        ("unassisted_field_goals_pct", "unassisted_field_goals_made", "field_goals_made"),
        ("assisted_two_pointers_pct", "assisted_two_pointers_made", "two_pointers_made"),
        ("assisted_three_pointers_pct", "assisted_three_pointers_made", "three_pointers_made"),
        ("assisted_dunks_pct", "assisted_dunks", "dunks_made"),
        ("unassisted_dunks_pct", "unassisted_dunks", "dunks_made"),
    ]
    key = "edition_id, competition_id, competition_phase, player_id, team_id, club_id"
    return f"""
    SELECT *, {", ".join(f"{ratio_sql(n, d)} AS {name}" for name, n, d in rates)}
    FROM (SELECT {key}, {", ".join(f"count(*) FILTER (WHERE {c}) AS {name}" for name, c in counters)}
          FROM (SELECT f.*, coalesce(x.is_dunk, false) AS is_dunk, coalesce(x.is_assisted, false) AS is_assisted,
                       coalesce(x.is_and_one, false) AS is_and_one
                FROM shot_fact_rows f
                LEFT JOIN {flags_cte} x ON f.match_id = x.match_id AND f.shot_id = x.shot_id)
          GROUP BY {key})"""


# Look-ahead of every event: the next three play types of its match.
_LOOKAHEAD_SQL = ("lookahead", """
    SELECT *, play_type_id IN (100, 533) AS ev_dunk, coalesce(n1 IN (107, 108), false) AS ev_assisted,
           coalesce(n1 BETWEEN 160 AND 163 OR n2 BETWEEN 160 AND 163 OR n3 BETWEEN 160 AND 163, false)
               AS ev_and_one
    FROM (SELECT *, lead(play_type_id, 1) OVER w AS n1, lead(play_type_id, 2) OVER w AS n2,
                 lead(play_type_id, 3) OVER w AS n3
          FROM resolved_events WINDOW w AS (PARTITION BY match_id ORDER BY event_order))""")

# The profile's established match: same match, quarter, player, team and clock, any event type.
_CLOCK_FLAGS_SQL = ("clock_flags", """
    SELECT s.match_id, s.shot_id, e.ev_dunk AS is_dunk, e.ev_assisted AS is_assisted, e.ev_and_one AS is_and_one
    FROM classified_shots s JOIN lookahead e
      ON s.match_id = e.match_id AND s.quarter = e.quarter AND s.player_id = e.player_id
     AND s.team_id = e.team_id AND s.seconds_remaining = e.seconds_remaining""")

# The corrected match: also the play type, pairing shots and shot events by rank within that group.
_ORDINAL_FLAGS_SQL = ("ordinal_flags", """
    SELECT s.match_id, s.shot_id, e.ev_dunk AS is_dunk, e.ev_assisted AS is_assisted, e.ev_and_one AS is_and_one
    FROM (SELECT *, row_number() OVER (PARTITION BY match_id, quarter, player_id, team_id, seconds_remaining,
                                                    play_type_id ORDER BY length(shot_id), shot_id) AS k
          FROM classified_shots) s
    JOIN (SELECT *, row_number() OVER (PARTITION BY match_id, quarter, player_id, team_id, seconds_remaining,
                                                    play_type_id ORDER BY event_order) AS k
          FROM lookahead WHERE play_type_id IN (92, 93, 94, 96, 97, 98, 100, 533)) e
      ON s.match_id = e.match_id AND s.quarter = e.quarter AND s.player_id = e.player_id
     AND s.team_id = e.team_id AND s.seconds_remaining = e.seconds_remaining
     AND s.play_type_id = e.play_type_id AND s.k = e.k""")
_PROFILE_CTES = (*AGGREGATE_CTES, _LOOKAHEAD_SQL, _CLOCK_FLAGS_SQL, _ORDINAL_FLAGS_SQL)

PROFILE_ROWS_SQL = ("profile_rows", _profile_sql("clock_flags", creation_excludes_free_throws=False))
PROFILE_CTES = (*_PROFILE_CTES, PROFILE_ROWS_SQL)

PLAYER_SHOOTING_PROFILE_SQL = with_ctes("SELECT * FROM profile_rows", *PROFILE_CTES)
PLAYER_SHOOTING_CORRECTED_SQL = with_ctes(
    _profile_sql("ordinal_flags", creation_excludes_free_throws=True), *_PROFILE_CTES)

TEAM_ZONES_VS_LEAGUE_SQL = with_ctes("""
SELECT t.edition_id, t.competition_id, t.competition_phase, t.team_id, t.club_id, t.zone_id, t.shot_zone_basic,
       t.shot_zone_area, t.shot_zone_range, t.attempts AS field_goals_attempted, t.makes AS field_goals_made,
       t.makes / t.attempts AS field_goals_pct,
       t.attempts / sum(t.attempts) OVER (PARTITION BY t.edition_id, t.competition_id, t.competition_phase,
                                                       t.team_id, t.club_id) AS field_goal_frequency,
       l.field_goals_pct AS league_field_goals_pct, t.makes / t.attempts - l.field_goals_pct AS pct_diff
FROM (SELECT edition_id, competition_id, competition_phase, team_id, club_id, zone_id, shot_zone_basic,
             shot_zone_area, shot_zone_range, count(*) AS attempts, count(*) FILTER (WHERE is_made) AS makes
      FROM shot_fact_rows WHERE zone_id <> 14 GROUP BY ALL) t
LEFT JOIN league_zones l ON t.edition_id = l.edition_id AND t.zone_id = l.zone_id""",
    *SHOT_FACT_CTES, LEAGUE_ZONES_SQL)
