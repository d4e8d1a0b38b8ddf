"""Adjusted player impact: what each player adds to scoring, whoever else is on court.

Every possession is an equation: its points are a base, plus what the attackers add,
minus what the defenders prevent.  A penalty on large effects makes the least-squares
solution of a season unique.  Spark sums the season's normal equations, at most one
number for each two players who met; their size depends on the league's players, not on
its possessions.  Each season is then solved in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE, ATTACK, DEFENCE, POINTS = range(4)


def lineup_matchups(possessions: DataFrame, stints: DataFrame) -> DataFrame:
    """Possessions and points per season for every two lineups that faced each other."""
    p = possessions.where("player_ids is not null").alias("p")
    s = stints.select("match_id", "quarter", "team_id", "start_time", "end_time", "player_ids").alias("s")
    met = p.join(s, (F.col("p.match_id") == F.col("s.match_id")) & (F.col("p.quarter") == F.col("s.quarter"))
                 & (F.col("p.team_id") != F.col("s.team_id"))
                 & (F.col("s.end_time") < F.col("p.start_time")) & (F.col("p.start_time") <= F.col("s.start_time")))
    return met.groupBy(
        "p.edition_id", F.col("p.player_ids").alias("attackers"), F.col("s.player_ids").alias("defenders"),
    ).agg(F.count(F.lit(1)).alias("possessions"),
          F.sum(F.col("score_team_end") - F.col("score_team_start")).alias("points"))


def normal_equations(matchups: DataFrame) -> DataFrame:
    """The summed equations: a row for each unknown, with its coefficient for another one or the points."""
    def terms(kind: int, players: str, factor: int):
        return F.transform(players, lambda x: F.struct(
            F.lit(kind).alias("kind"), x.alias("player_id"), F.lit(factor).cast("bigint").alias("factor")))

    def single(kind: int, factor):
        return F.array(F.struct(F.lit(kind).alias("kind"), F.lit(0).cast("bigint").alias("player_id"),
                                factor.cast("bigint").alias("factor")))

    unknowns = F.concat(single(BASE, F.lit(1)), terms(ATTACK, "attackers", 1), terms(DEFENCE, "defenders", -1))
    scaled = F.transform("unknowns", lambda t: t.withField("factor", t["factor"] * F.col("possessions")))
    rows = matchups.withColumn("unknowns", unknowns).select(
        "edition_id", F.explode("unknowns").alias("a"), F.concat(scaled, single(POINTS, F.col("points"))).alias("others"))
    pairs = rows.select("edition_id", "a", F.explode("others").alias("b"))
    return pairs.groupBy(
        "edition_id", F.col("a.kind").alias("kind"), F.col("a.player_id").alias("player_id"),
        F.col("b.kind").alias("other_kind"), F.col("b.player_id").alias("other_id"),
    ).agg(F.sum(F.col("a.factor") * F.col("b.factor")).alias("value"))


def conjugate_gradient(times: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves a symmetric positive system that is given by its product with a vector."""
    x, rest = np.zeros(len(right)), right.astype(float)
    step = scaled = rest / diagonal
    for _ in range(20 * len(right)):
        if np.linalg.norm(rest) <= 1e-13 * np.linalg.norm(right):
            break
        moved = times(step)
        size = rest @ scaled
        x, rest = x + size / (step @ moved) * step, rest - size / (step @ moved) * moved
        scaled = rest / diagonal
        step = scaled + (rest @ scaled) / size * step
    return x


def adjusted_player_impact(possessions: DataFrame, stints: DataFrame, penalty: float = 1000.0) -> DataFrame:
    """Each player's effect on points per 100 possessions in a season; positive is good at both ends.

    Counts possessions whose attacking and defending lineups are both known.  A larger
    penalty pulls players with few possessions closer to zero.
    """
    def solved(table: pa.Table) -> pa.Table:
        column = {name: table.column(name).to_numpy() for name in table.column_names if name != "edition_id"}
        unknowns, number = np.unique(
            np.concatenate([np.stack([column["kind"], column["player_id"]], 1),
                            np.stack([column["other_kind"], column["other_id"]], 1)]), axis=0, return_inverse=True)
        row, other = number.reshape(2, -1)
        is_points = column["other_kind"] == POINTS
        size = len(unknowns) - 1  # the points sort last and are no unknown
        right = np.bincount(row[is_points], column["value"][is_points], size)
        row, other, value = row[~is_points], other[~is_points], column["value"][~is_points].astype(float)
        kind, player = unknowns[:size].T
        counts = np.bincount(row[row == other], value[row == other], size)
        extra = np.where(kind == BASE, 0, penalty)
        found = conjugate_gradient(
            lambda x: np.bincount(row, value * x[other], size) + extra * x, counts + extra, right)
        players = np.unique(player[kind != BASE])
        sides = []
        for side in (ATTACK, DEFENCE):
            at = np.searchsorted(players, player[kind == side])
            for values in (counts, 100 * found):
                held = np.zeros(len(players))
                held[at] = values[kind == side]
                sides.append(held)
        edition = pa.array([table.column("edition_id")[0].as_py()] * len(players), pa.int64())
        return pa.table([edition, players, sides[0].astype(np.int64), sides[2].astype(np.int64), sides[1], sides[3],
                         sides[1] + sides[3]],
                        ["edition_id", "player_id", "offensive_possessions", "defensive_possessions",
                         "offensive_impact", "defensive_impact", "impact"])

    return normal_equations(lineup_matchups(possessions, stints)).groupBy("edition_id").applyInArrow(
        solved, "edition_id bigint, player_id bigint, offensive_possessions bigint, defensive_possessions bigint,"
                " offensive_impact double, defensive_impact double, impact double")
