"""What happened in matches: game flow, win chances, who assists whom, and whether the feeds agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.shots import with_value

PHASE = ["edition_id", "competition_id", "competition_phase"]


def reconcile_scores(headers: DataFrame, box: DataFrame, plays: DataFrame, shots: DataFrame) -> DataFrame:
    """Both sides' points in every finished match, as each of the four feeds has them.

    A feed without rows for the match gives NULL; disagreeing counts the others that differ
    from the header.  All inputs are staged.
    """
    side = lambda home, name: F.struct(
        F.lit(home).alias("is_home"), F.col(f"{name}_team_id").alias("team_id"), F.col(f"{name}_score").cast("bigint").alias("points"))
    sides = headers.where("match_status = 'FINALIZED'").select(
        "match_id", "edition_id", F.explode(F.array(side(True, "home"), side(False, "away"))).alias("side")).select(
        "match_id", "side.is_home", "edition_id", "side.team_id", F.col("side.points").alias("header_points"))
    boxes = box.where("quarter = 0").groupBy("match_id", "team_id").agg(F.sum("points").alias("box_points"))
    last = plays.groupBy("match_id").agg(F.max_by(F.struct("score_home", "score_away"), "event_order").alias("last"))
    local, value = F.coalesce("is_local", F.lit(False)), F.when(F.col("is_made"), F.col("shot_value"))
    shot = with_value(shots).groupBy("match_id").agg(*[
        F.coalesce(F.sum(F.when(local == home, value)), F.lit(0)).cast("bigint").alias(name)
        for home, name in ((True, "home_shots"), (False, "away_shots"))])
    found = sides.join(boxes, ["match_id", "team_id"], "left").join(last, "match_id", "left").join(shot, "match_id", "left")
    by_side = lambda home, away: F.when(F.col("is_home"), F.col(home)).otherwise(F.col(away)).cast("bigint")
    found = found.withColumns({"play_points": by_side("last.score_home", "last.score_away"),
                               "shot_points": by_side("home_shots", "away_shots")})
    differs = [F.coalesce(F.col(c) != F.col("header_points"), F.lit(False)).cast("int")
               for c in ("box_points", "play_points", "shot_points")]
    return found.select("match_id", "is_home", "edition_id", "team_id", "header_points", "box_points", "play_points",
                        "shot_points", reduce(Column.__add__, differs).alias("disagreeing"))


def win_chances(headers: DataFrame, plays: DataFrame) -> DataFrame:
    """How often the home side won from each margin, with 39 to 0 full minutes left in regular time.

    The margin at a minute is that of the last event before it; a match without one is left
    out there.  Overtime decides a win, but has no minutes of its own.
    """
    left = 600 * (4 - F.col("quarter")) + 60 * F.col("minute") + F.col("second")
    state = F.struct("event_order", (F.col("score_home") - F.col("score_away")).alias("margin"))
    minutes = plays.where("quarter between 1 and 4").groupBy(
        "match_id", F.least(F.floor(left / 60), F.lit(39)).alias("minute")).agg(F.max(state).alias("state"))
    # The last event so far holds for all minutes down to the next one that has events.
    order = Window.partitionBy("match_id").orderBy(F.desc("minute"))
    held = minutes.select("match_id", F.max("state").over(order).alias("state"), F.sequence(
        "minute", F.coalesce(F.lead("minute").over(order) + 1, F.lit(0)), F.lit(-1)).alias("minutes"))
    finished = headers.where("match_status = 'FINALIZED'").select(
        "match_id", F.coalesce(F.col("home_score") > F.col("away_score"), F.lit(False)).alias("home_won"))
    states = held.join(finished, "match_id").select(
        F.explode("minutes").alias("minutes_left"), F.col("state.margin").alias("home_margin"), "home_won")
    states = states.withColumn("minutes_left", F.col("minutes_left").cast("int"))
    return states.groupBy("minutes_left", "home_margin").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if("home_won").alias("home_wins")).withColumn(
        "home_win_pct", F.col("home_wins") / F.col("matches"))


def game_flow(plays: DataFrame) -> DataFrame:
    """Lead changes, ties, largest leads, longest runs and time in front of each match.

    The score is 0-0 before the first event.  Scores and clocks count as they stand, even
    where they jump back.
    """
    match = Window.partitionBy("match_id").orderBy("event_order")
    margin = F.col("score_home") - F.col("score_away")
    clock = 60 * F.col("minute") + F.col("second")
    before = lambda c: F.lag(c, 1, 0).over(match)
    events = plays.withColumns({
        "leader": F.signum(margin).cast("int"),
        "home_before": before("score_home"), "away_before": before("score_away"),
    })
    earlier = F.last(F.expr("nullif(leader, 0)"), ignorenulls=True).over(match.rowsBetween(Window.unboundedPreceding, -1))
    changes = lambda side: F.sum((F.col(f"score_{side}") != F.col(f"{side}_before")).cast("int")).over(match)
    events = events.withColumns({"last_leader": earlier, "home_changes": changes("home"), "away_changes": changes("away")})
    events = events.withColumn(
        "seconds", clock - F.lead(clock, 1, 0).over(Window.partitionBy("match_id", "quarter").orderBy("event_order")))

    def run(side: str, other: str) -> Column:
        """Points since the lowest score in the stretch of events that leave the other side's score as it is."""
        quiet = F.col(f"score_{other}") == F.col(f"{other}_before")
        stretch = Window.partitionBy("match_id", f"{other}_changes").orderBy("event_order")
        return F.when(quiet, F.col(f"score_{side}") - F.min(F.when(quiet, F.col(f"{side}_before"))).over(stretch))

    events = events.withColumn("home_run", run("home", "away")).withColumn("away_run", run("away", "home"))
    highest = lambda value, name: F.greatest(F.max(value), F.lit(0)).cast("int").alias(name)
    led = lambda leader, name: F.coalesce(F.sum(F.when(F.col("leader") == leader, F.col("seconds"))), F.lit(0)).cast("bigint").alias(name)
    return events.groupBy("match_id").agg(
        F.min_by("edition_id", "event_order").alias("edition_id"),
        F.count_if((F.col("leader") != 0) & (F.col("leader") == -F.col("last_leader"))).alias("lead_changes"),
        F.count_if((F.col("leader") == 0) & (F.col("home_before") != F.col("away_before"))).alias("times_tied"),
        highest(margin, "home_largest_lead"), highest(-margin, "away_largest_lead"),
        highest(F.col("home_run"), "home_longest_run"), highest(F.col("away_run"), "away_longest_run"),
        led(1, "home_seconds_led"), led(-1, "away_seconds_led"), led(0, "seconds_tied"))


#: Codes of made baskets (the second is worth three points) and of the assists that may follow them.
BASKETS, THREE, ASSISTS = (93, 94, 100), 94, (107, 108)


def assist_network(events: DataFrame) -> DataFrame:
    """Baskets and points of each passer and scorer pair of a team in a phase, with the share of the scorer's baskets.

    A basket is assisted if the very next event is an assist by another player of the team.
    """
    following = F.lead(F.struct("play_type_id", "player_id", "team_id")).over(
        Window.partitionBy("match_id").orderBy("event_order"))
    shots = events.withColumn("next", following).where(F.col("play_type_id").isin(*BASKETS) & F.col("player_id").isNotNull())
    assisted = (F.col("next.play_type_id").isin(*ASSISTS) & (F.col("next.player_id") != F.col("player_id"))
                & (F.col("next.team_id") == F.col("team_id")))
    pairs = shots.groupBy(*PHASE, "team_id", F.when(assisted, F.col("next.player_id")).alias("passer_id"),
                          F.col("player_id").alias("scorer_id")).agg(
        F.count(F.lit(1)).alias("assists"), F.sum(F.when(F.col("play_type_id") == THREE, 3).otherwise(2)).alias("points"))
    baskets = F.sum("assists").over(Window.partitionBy(*PHASE, "team_id", "scorer_id"))
    return pairs.withColumn("scorer_share", F.col("assists") / baskets).where("passer_id is not null")
