"""League tables after every round."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

TABLE = ["edition_id", "competition_id", "competition_phase"]


def standings_by_round(fixtures: DataFrame, headers: DataFrame) -> DataFrame:
    """Games, wins, losses, points and rank of each team in its phase after each round.

    fixtures and headers are the staged ones.  Finished matches count.  A team keeps its
    row in rounds without a match of its own; a NULL phase is a phase of its own.
    """
    played = fixtures.select("match_id", *TABLE, "round_number").join(
        headers.where("match_status = 'FINALIZED'").select(
            "match_id", "home_team_id", "away_team_id", "home_score", "away_score"), "match_id")
    side = lambda team, own, other: F.struct(
        F.col(team).alias("team_id"), F.col(own).cast("bigint").alias("points"), F.col(other).cast("bigint").alias("opponent_points"))
    sides = F.array(side("home_team_id", "home_score", "away_score"), side("away_team_id", "away_score", "home_score"))
    own = played.select(*TABLE, "round_number", F.explode(sides).alias("side")).groupBy(
        *TABLE, "round_number", "side.team_id").agg(
        F.count("*").alias("games"), F.count_if(F.col("side.points") > F.col("side.opponent_points")).alias("wins"),
        F.count_if(F.col("side.points") < F.col("side.opponent_points")).alias("losses"),
        F.sum("side.points").alias("points"), F.sum("side.opponent_points").alias("opponent_points"))
    # Each team's sums hold from its round up to the one before its next.
    rounds = own.groupBy(*TABLE).agg(F.sort_array(F.collect_set("round_number")).alias("rounds"))
    team = Window.partitionBy(*TABLE, "team_id").orderBy("round_number")
    sums = {c: F.sum(c).over(team) for c in ("games", "wins", "losses", "points", "opponent_points")}
    so_far = own.withColumns({**sums, "next_round": F.lead("round_number").over(team)})
    same_table = [so_far[c].eqNullSafe(rounds[c]) for c in TABLE]
    rows = so_far.join(rounds, same_table).select(
        *[so_far[c] for c in TABLE], "team_id", *sums, F.explode(F.filter("rounds", lambda r: (
            r >= F.col("round_number")) & (F.col("next_round").isNull() | (r < F.col("next_round"))))).alias("round"))
    rows = rows.withColumn("win_pct", F.col("wins") / F.col("games"))
    order = Window.partitionBy(*TABLE, "round").orderBy(F.desc("win_pct"), F.desc(F.col("points") - F.col("opponent_points")))
    return rows.select(*TABLE, F.col("round").cast("int").alias("round_number"), "team_id", *sums, "win_pct",
                       F.rank().over(order).cast("bigint").alias("rank"))
