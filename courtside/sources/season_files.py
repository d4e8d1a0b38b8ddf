"""Season catalogue and fixture lists from nested JSON files.

competition/comp_<competition>.json holds a competition's editions with their weeks;
matchlist/ed_<edition>_rnd_<round>.json holds the matches of one round.  The ids in the
names are not repeated in the text.  Values are read one by one, as in match files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtside.sources.landing_files import elements, number, parse_object, text

DATASETS = ("competition", "matchlist")

#: Fixture columns and where a match of a list has them.
MATCH_NUMBERS = {
    "match_id": ("id", "bigint"), "competition_id": ("competitionId", "bigint"), "round_id": ("roundId", "bigint"),
    "round_number": ("roundNumber", "int"), "group_id": ("groupId", "bigint"), "subphase_id": ("subphaseId", "bigint"),
    "subphase_number": ("subphaseNumber", "int"), "week_id": ("weekId", "bigint"), "home_club_id": ("homeClubId", "bigint"),
    "away_club_id": ("awayClubId", "bigint"), "home_team_id": ("homeTeam.id", "bigint"),
    "away_team_id": ("awayTeam.id", "bigint"), "home_wins": ("homeCurrentWins", "int"),
    "home_losses": ("homeCurrentLosses", "int"), "away_wins": ("awayCurrentWins", "int"),
    "away_losses": ("awayCurrentLosses", "int"),
}
MATCH_TEXTS = {"competition_phase": "roundType", "match_status": "matchStatus", "serie_data": "serieData"}


def read_files(files: DataFrame) -> DataFrame:
    """Each file with dataset, competition_id, edition_id, round_id and json; NULL where its name or text lacks them."""
    def named(pattern: str, group: int) -> Column:
        return F.when(F.col("file_path").rlike(pattern), F.regexp_extract("file_path", pattern, group).try_cast("bigint"))

    dataset = F.substring_index("file_path", "/", 1)
    of_round = r"ed_([0-9]+)_rnd_([0-9]+)"
    return parse_object(files).select(
        "file_path", "fetched_at", dataset.alias("dataset"), named(r"comp_([0-9]+)", 1).alias("competition_id"),
        named(of_round, 1).alias("edition_id"), named(of_round, 2).alias("round_id"),
        F.when(dataset.isin(*DATASETS), F.col("json")).alias("json"))


def season_weeks(read: DataFrame) -> DataFrame:
    """One row per edition and week of the competition files; a NULL week has its row, with NULLs."""
    files = read.where("dataset = 'competition'").select(
        "file_path", "competition_id", number("json", "currentEditionId", "bigint").alias("current_edition_id"),
        F.explode(elements(F.col("json"), "competitions")).alias("competition"))
    editions = files.withColumn("edition", F.explode(elements(F.col("competition"), "editions")))
    weeks = editions.withColumn("week", F.explode(elements(F.col("edition"), "weeks")))
    return weeks.select(
        "file_path", "competition_id", number("edition", "id", "bigint").alias("edition_id"),
        number("edition", "seasonStartYear", "int").alias("season_start_year"),
        number("edition", "seasonEndYear", "int").alias("season_end_year"), "current_edition_id",
        number("week", "id", "bigint").alias("week_id"), text("week", "description").alias("week_description"),
        text("week", "startDate").try_cast("date").alias("week_start_date"))


def round_matches(read: DataFrame) -> DataFrame:
    """One row per match of the round files, played or not."""
    rows = read.where("dataset = 'matchlist'").select(
        "file_path", "edition_id", "fetched_at", F.explode(elements(F.col("json"), "matches")).alias("match"))
    return rows.select(
        "file_path", "edition_id", *[number("match", path, kind).alias(c) for c, (path, kind) in MATCH_NUMBERS.items()],
        *[text("match", path).alias(c) for c, path in MATCH_TEXTS.items()], "fetched_at")


def load_files(files: DataFrame, target: str) -> DataFrame:
    """Writes the typed rows of both datasets under target; returns each file with its ids and number of rows."""
    read = read_files(files)
    counts = []
    for name, lines in (("competition", season_weeks), ("matchlist", round_matches)):
        rows = lines(read)
        rows.write.parquet(f"{target}/{name}")
        counts.append(files.sparkSession.read.schema(rows.schema).parquet(f"{target}/{name}").groupBy("file_path").count())
    found = read.join(counts[0].union(counts[1]), "file_path", "left")
    return found.select("file_path", "dataset", "competition_id", "edition_id", "round_id",
                        F.coalesce("count", F.lit(0)).cast("bigint").alias("rows"))
