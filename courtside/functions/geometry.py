"""Shot coordinates: old-grid rescaling, distance and angle from the basket."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Editions before this one publish positions on a 0-100 grid.
FIRST_MILLIMETRE_EDITION = 85


def court_x(edition: str = "edition_id", pos_x: str = "pos_x") -> Column:
    return F.when(F.col(edition) < FIRST_MILLIMETRE_EDITION, F.col(pos_x) * 280.0).otherwise(F.col(pos_x))


def court_y(edition: str = "edition_id", pos_y: str = "pos_y") -> Column:
    return F.when(F.col(edition) < FIRST_MILLIMETRE_EDITION, F.col(pos_y) * 150.0 - 7500.0).otherwise(F.col(pos_y))


def distance(px: Column, py: Column) -> Column:
    return F.sqrt(px * px + py * py)


def angle(px: Column, py: Column) -> Column:
    """Degrees from the basket's axis, within +-90."""
    return F.degrees(F.atan2(py, F.abs(px)))
