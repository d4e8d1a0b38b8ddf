"""Ratios used by the facts and aggregates.

All ratios are fractions computed on doubles; a zero or NULL denominator
gives NULL rather than an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column | str, den: Column | str) -> Column:
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def per_100(points: str, possessions: str) -> Column:
    return ratio(F.col(points) * F.lit(100.0), F.col(possessions))


def counts_as_long(names: list[str]) -> list[Column]:
    return [F.col(n).cast("long").alias(n) for n in names]


def shooting_rate_columns() -> dict[str, Column]:
    """Made/attempted percentages, field goals, effective FG% and true shooting.

    Expects free_throws_*, two_pointers_*, three_pointers_* and points.
    """
    fgm = F.col("two_pointers_made") + F.col("three_pointers_made")
    fga = F.col("two_pointers_attempted") + F.col("three_pointers_attempted")
    return {
        "free_throws_pct": ratio("free_throws_made", "free_throws_attempted"),
        "two_pointers_pct": ratio("two_pointers_made", "two_pointers_attempted"),
        "three_pointers_pct": ratio("three_pointers_made", "three_pointers_attempted"),
        "field_goals_made": fgm,
        "field_goals_attempted": fga,
        "field_goals_pct": ratio(fgm, fga),
        "effective_field_goals_pct": ratio(
            F.col("two_pointers_made") + F.lit(1.5) * F.col("three_pointers_made"), fga),
        "true_shooting_pct": ratio(
            F.col("points"), F.lit(2.0) * (fga + F.lit(0.44) * F.col("free_throws_attempted"))),
    }


def shooting_rates(df):
    return df.withColumns(shooting_rate_columns())


def rating_columns(points="points", opponent_points="opponent_points",
                   offensive="offensive_possessions", defensive="defensive_possessions") -> dict[str, Column]:
    """Offensive, defensive and net points per 100 possessions."""
    o, d = per_100(points, offensive), per_100(opponent_points, defensive)
    return {"offensive_rating": o, "defensive_rating": d, "net_rating": o - d}


def efficiency_ratings(df, points="points", opponent_points="opponent_points",
                       offensive="offensive_possessions", defensive="defensive_possessions"):
    return df.withColumns(rating_columns(points, opponent_points, offensive, defensive))


# Counting columns of a box-score line, in report order.
SHOOTING_COUNTS = [
    "free_throws_made", "free_throws_attempted",
    "two_pointers_made", "two_pointers_attempted",
    "three_pointers_made", "three_pointers_attempted",
]
BOX_COUNTS = [
    "dunks", "assists", "off_rebounds", "def_rebounds", "total_rebounds", "steals",
    "turnovers", "blocks", "received_blocks", "personal_fouls", "fouls_drawn", "rating",
]
# Shooting block of a report: counts and rates in display order.
SHOOTING_BLOCK = [
    "free_throws_made", "free_throws_attempted", "free_throws_pct",
    "two_pointers_made", "two_pointers_attempted", "two_pointers_pct",
    "three_pointers_made", "three_pointers_attempted", "three_pointers_pct",
    "field_goals_made", "field_goals_attempted", "field_goals_pct",
    "effective_field_goals_pct", "true_shooting_pct",
]
RATING_BLOCK = [
    "offensive_possessions", "defensive_possessions", "possessions",
    "offensive_rating", "defensive_rating", "net_rating",
]
